"""Streaming jobs: status commands, order requests, signups and catalog uploads.

Every job returns its final result after processing what the source holds
now (``availableNow``); pointed at the same ``out_dir`` again it resumes from
its checkpoint. ``source`` may be any streaming DataFrame with the input's
columns; by default the input table under ``root`` is watched.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import orders as ords
from cartwheel.operators.intake import ORDER_CHECKS_SQL, order_validate
from cartwheel.operators.lifecycle import COMMAND_CTES_SQL
from cartwheel.operators.statistics import units_per_product
from cartwheel.plans.accounts import register_users
from cartwheel.plans.catalog import import_in_order
from cartwheel.plans.orders import apply_status_commands, take_orders
from cartwheel.schema import DELIVER, PICK_UP
from cartwheel.session import run_dir
from cartwheel.sources.store import load_store
from cartwheel.sources.tables import Change, TableStore
from cartwheel.streaming.runner import input_stream, run_to_end


def _setup(spark: SparkSession, root: str, job: str, out_dir: str | None):
    out_dir = out_dir or run_dir(spark, job)
    return out_dir, TableStore(spark, f"{out_dir}/store", initial=root)


def _appending(store: TableStore, work: Callable[[Change, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Handler that does ``work`` on each batch, adds its outcomes and keeps the number of folders small."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.change(batch_id + 1) as change:
            change.append("outcomes", work(change, batch))
        store.merge_appends()

    return handle


def _command_stream(spark, root, out_dir, source, job, on_applied=None) -> TableStore:
    """Apply the status command stream to the orders; returns the store."""
    out_dir, store = _setup(spark, root, job, out_dir)
    source = source if source is not None else input_stream(spark, root, "status_commands")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.change(batch_id + 1) as change:
            outcomes = apply_status_commands(change, batch)
            if on_applied is not None:
                on_applied(change, outcomes, batch)
            change.append("outcomes", outcomes)
        store.merge_appends()

    run_to_end(source, handle, f"{out_dir}/checkpoint", "seq")
    return store


def order_status_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Keep the orders table current from the stream of status commands.

    One orders snapshot and one set of per-command outcomes is written per
    batch; returns the orders after the whole stream.
    """
    store = _command_stream(spark, root, out_dir, source, "order_status_stream")
    return store.read("shop_orders")


def _succeeded(outcomes: DataFrame, action: str) -> DataFrame:
    return outcomes.where((F.col("action") == action) & F.col("error").isNull()).select("order_id")


def delivery_queue_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Keep the courier queue (orders awaiting pick-up) current from the command stream.

    The queue is kept as its own table: each batch removes the orders it
    picked up, without rescanning all orders.
    """

    def update_queue(change: Change, outcomes: DataFrame, batch: DataFrame) -> None:
        queue = change.read_any("queue")
        if queue is None:
            queue = ords.orders_to_deliver(load_store(spark, root))
        picked = _succeeded(outcomes, PICK_UP).withColumnRenamed("order_id", "id")
        change.replace("queue", queue.join(picked, "id", "left_anti"))

    store = _command_stream(spark, root, out_dir, source, "delivery_queue_stream", update_queue)
    queue = store.read_any("queue")
    return queue if queue is not None else ords.orders_to_deliver(load_store(spark, root))


def product_statistics_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Keep units sold and waiting per product current from the command stream.

    Only a delivery moves units: each batch adds the lines of the orders it
    delivered to ``sold`` and takes them from ``waiting``, so a batch costs a
    join of its delivered orders with their lines, not a pass over all lines.
    """
    base = load_store(spark, root)

    def update_statistics(change: Change, outcomes: DataFrame, batch: DataFrame) -> None:
        current = change.read_any("statistics")
        if current is None:
            current = units_per_product(base)
        delivered = _succeeded(outcomes, DELIVER)
        moved = (
            base.order_lines.join(delivered, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("moved"))
        )
        updated = current.join(moved, "product_id", "left").select(
            "product_id",
            (F.col("sold") + F.coalesce(F.col("moved"), F.lit(0))).alias("sold"),
            (F.col("waiting") - F.coalesce(F.col("moved"), F.lit(0))).alias("waiting"),
        )
        change.replace("statistics", updated)

    store = _command_stream(
        spark, root, out_dir, source, "product_statistics_stream", update_statistics
    )
    current = store.read_any("statistics")
    if current is None:
        current = units_per_product(base)
    return current.join(base.products.select("product_id", "name"), "product_id").select(
        "name", "sold", "waiting"
    )


def order_intake_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Create orders from the stream of order requests; returns every outcome."""
    out_dir, store = _setup(spark, root, "order_intake_stream", out_dir)
    source = source if source is not None else input_stream(spark, root, "order_requests")

    run_to_end(source, _appending(store, take_orders), f"{out_dir}/checkpoint", "seq")
    return _outcomes(store, "seq BIGINT, order_id BIGINT, error STRING")


def signup_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Register users from the stream of signups; returns every outcome."""
    out_dir, store = _setup(spark, root, "signup_stream", out_dir)
    source = source if source is not None else input_stream(spark, root, "signups")

    run_to_end(source, _appending(store, register_users), f"{out_dir}/checkpoint", "seq")
    return _outcomes(store, "seq BIGINT, user_id BIGINT, error STRING")


def catalog_import_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Load catalog files as they are uploaded, each seeing what earlier files loaded."""
    out_dir, store = _setup(spark, root, "catalog_import_stream", out_dir)
    source = source if source is not None else input_stream(spark, root, "catalog_uploads")

    run_to_end(source, _appending(store, import_in_order), f"{out_dir}/checkpoint", "upload_id")
    return _outcomes(
        store, "upload_id BIGINT, accepted BOOLEAN, error STRING, new_products BIGINT"
    )


def order_traffic_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Keep order requests, rejections and units ordered per hour current from the request stream.

    A request counts in the hour it was received, however late it comes. Each
    batch adds its own few hours to the totals.
    """
    out_dir, store = _setup(spark, root, "order_traffic_stream", out_dir)
    source = source if source is not None else input_stream(spark, root, "order_requests")
    products = load_store(spark, root).products
    empty = spark.createDataFrame([], "hour TIMESTAMP_NTZ, requests BIGINT, rejected BIGINT, units BIGINT")

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = F.aggregate("items", F.lit(0).cast("long"), lambda total, i: total + i["quantity"])
        new = order_validate(batch, products).select(
            F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"), F.lit(1).alias("requests"),
            F.col("error").isNotNull().cast("long").alias("rejected"), F.coalesce(units, F.lit(0)).alias("units"))
        with store.change(batch_id + 1) as change:
            known = change.read_any("traffic")
            every = new if known is None else new.unionByName(known)
            change.replace("traffic", every.groupBy("hour").agg(
                *[F.sum(c).alias(c) for c in ("requests", "rejected", "units")]))

    run_to_end(source, handle, f"{out_dir}/checkpoint", "seq")
    traffic = store.read_any("traffic")
    return traffic if traffic is not None else empty


ORDER_TRAFFIC_SQL = ORDER_CHECKS_SQL + """, units AS (
    SELECT c.seq, SUM(l.quantity) AS units FROM created c JOIN created_lines l ON l.order_id = c.order_id GROUP BY 1
)
SELECT date_trunc('hour', k.received_at) AS hour, COUNT(*) AS requests, COUNT(k.error) AS rejected,
       COALESCE(SUM(u.units), 0) AS units
FROM checked k LEFT JOIN units u ON u.seq = k.seq GROUP BY 1
"""


def overdue_deliveries_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, source: DataFrame | None = None,
    allowed: timedelta = timedelta(days=1),
) -> DataFrame:
    """Keep the list of orders whose delivery was not confirmed in time current from the command stream.

    Time is what the latest command of all says, so an order becomes overdue
    even if no further command names it. A confirmation that was sent in time
    takes the order off the list, however late it arrives. Returns (order_id,
    user_email, picked_up_at, delivered_at).
    """

    def update(change: Change, outcomes: DataFrame, batch: DataFrame) -> None:
        moved = outcomes.where(F.col("error").isNull()).join(batch.select("seq", "sent_at"), "seq")

        def sent(action: str, name: str) -> DataFrame:
            return moved.where(F.col("action") == action).select("order_id", F.col("sent_at").alias(name))

        latest, open_orders = change.read_any("latest"), change.read_any("picked_up")
        newest = batch.agg(F.max("sent_at").alias("sent_at"))
        if latest is not None:
            newest = newest.union(latest).agg(F.max("sent_at").alias("sent_at"))
        change.replace("latest", newest)
        picked = sent(PICK_UP, "picked_up_at").withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
        if open_orders is not None:
            picked = picked.unionByName(open_orders)
        late = F.col("delivered_at") > F.col("picked_up_at") + F.lit(allowed)
        # Orders delivered in time need no more attention.
        change.replace("picked_up", picked.join(sent(DELIVER, "now"), "order_id", "left").select(
            "order_id", "picked_up_at", F.coalesce("delivered_at", "now").alias("delivered_at")
        ).where(F.col("delivered_at").isNull() | late))
        now = change.read_any("latest").first()[0]
        change.replace("overdue", change.read_any("picked_up").where(
            late | (F.col("delivered_at").isNull() & (F.lit(now) > F.col("picked_up_at") + F.lit(allowed)))))

    store = _command_stream(spark, root, out_dir, source, "overdue_deliveries_stream", update)
    overdue = store.read_any("overdue")
    if overdue is None:
        overdue = spark.createDataFrame(
            [], "order_id BIGINT, picked_up_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ")
    return overdue.join(load_store(spark, root).orders.select("order_id", "user_email"), "order_id").select(
        "order_id", "user_email", "picked_up_at", "delivered_at")


OVERDUE_DELIVERIES_SQL = "WITH " + COMMAND_CTES_SQL.format(action_filter="", orders="shop_orders") + """
SELECT o.order_id, o.user_email, a.sent_at AS picked_up_at, b.sent_at AS delivered_at
FROM wins w JOIN shop_orders o ON o.order_id = w.order_id
JOIN q a ON a.seq = w.p LEFT JOIN q b ON b.seq = w.d
WHERE COALESCE(b.sent_at, (SELECT MAX(sent_at) FROM status_commands)) > a.sent_at + INTERVAL 1 DAY
"""


def _outcomes(store: TableStore, schema: str) -> DataFrame:
    found = store.read_any("outcomes")
    if found is None:
        return store.spark.createDataFrame([], schema)
    return found
