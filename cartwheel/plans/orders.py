"""Customer and courier jobs: order intake, status commands, histories and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import analytics, intake, lifecycle
from cartwheel.operators import orders as ords
from cartwheel.operators import statistics as stats
from cartwheel.session import materialize, run_dir
from cartwheel.sources import reports
from cartwheel.sources.store import load_store, read_table
from cartwheel.sources.tables import Change, TableStore


# Read-side views -----------------------------------------------------------

def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total price of every order at current product prices."""
    return ords.order_totals(load_store(spark, root))


def order_history(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Orders of one user (all users by default) with products nested."""
    return ords.order_history(load_store(spark, root), user_id)


def orders_to_deliver(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Courier queue: orders waiting for pick-up with the buyer's email.

    The queue is also written as the document ``{"orders": [...]}`` under
    ``out_dir`` (a new run folder by default), in part files that follow each
    other.
    """
    queue = ords.orders_to_deliver(load_store(spark, root))
    out_dir = out_dir or run_dir(spark, "orders_to_deliver")
    reports.write_json_document(queue, "orders", out_dir)
    return queue


def orders_of_removed_users(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose buyer no longer has a user record."""
    return ords.orders_of_removed_users(load_store(spark, root))


def product_category_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each categorized product's category names."""
    return ords.product_category_lists(load_store(spark, root))


# Analytics -------------------------------------------------------------------

def daily_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units per calendar day of creation and status."""
    return analytics.daily_order_volume(load_store(spark, root))


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product per month of order creation, COMPLETE orders only."""
    return analytics.monthly_product_sales(load_store(spark, root))


def unordered_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that no order line has ever included."""
    return analytics.unordered_products(load_store(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each category."""
    return analytics.top_products_per_category(load_store(spark, root))


def distinct_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per product over COMPLETE orders (counted exactly)."""
    return analytics.distinct_buyers(load_store(spark, root))


def order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return analytics.order_total_quantiles(load_store(spark, root))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of all units sold, with their share."""
    return analytics.heavy_hitter_products(load_store(spark, root))


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: orders, completed orders, money spent and last order time."""
    return analytics.user_order_summary(load_store(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Units and orders by month, category and status, with every subtotal."""
    return analytics.sales_cube(load_store(spark, root))


# Order intake ----------------------------------------------------------------

def _validated(spark: SparkSession, root: str) -> DataFrame:
    return intake.order_validate(
        read_table(spark, root, "order_requests"), read_table(spark, root, "products")
    )


def order_validate(spark: SparkSession, root: str) -> DataFrame:
    """(seq, items, error) for every distinct order request."""
    return _validated(spark, root).select("seq", "items", "error")


def intake_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each kind of order-request error occurs."""
    return intake.intake_error_summary(_validated(spark, root))


def _created(spark: SparkSession, root: str) -> DataFrame:
    # Numbering reads its rows twice: once for their ranges, once to deal them out.
    return intake.order_create(materialize(_validated(spark, root)), read_table(spark, root, "shop_orders"))


def order_create(spark: SparkSession, root: str) -> DataFrame:
    """New CREATED orders of the valid requests."""
    return intake.new_orders(_created(spark, root))


def order_create_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the valid requests."""
    return intake.new_order_lines(_created(spark, root))


def take_orders(change: Change, requests: DataFrame) -> DataFrame:
    """Validate ``requests``, append new orders and lines to the store; return outcomes."""
    # Validated requests feed the orders, the lines and the outcomes: keep them.
    validated = materialize(intake.order_validate(requests, change.read("products")))
    created = intake.order_create(validated, change.read("shop_orders"))
    change.append("shop_orders", intake.new_orders(created))
    change.append("order_lines", intake.new_order_lines(created))
    return intake.intake_outcomes(validated, created)


def order_intake(
    spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Turn a batch of raw order requests into orders and lines; one outcome per seq.

    See ``TableStore.run`` for ``run_id``.
    """
    store = TableStore(spark, out_dir or run_dir(spark, "order_intake"), initial=root)
    return store.run(lambda change: take_orders(change, read_table(spark, root, "order_requests")), run_id)


# Status commands -------------------------------------------------------------

def _commands(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "shop_orders"), read_table(spark, root, "status_commands")


def order_pick_up(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every courier pick-up applied alone."""
    return lifecycle.order_pick_up(*_commands(spark, root))


def order_deliver(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every delivery confirmation applied alone."""
    return lifecycle.order_deliver(*_commands(spark, root))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The orders snapshot after the whole mixed command log."""
    return lifecycle.order_lifecycle(*_commands(spark, root))


def delivery_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time from creation to confirmed delivery for orders the log delivers."""
    return lifecycle.delivery_durations(*_commands(spark, root))


def apply_status_commands(change: Change, commands: DataFrame) -> DataFrame:
    """Apply ``commands`` to the store's orders; write a new snapshot, return outcomes."""
    snapshot, outcomes = lifecycle.apply_commands(change.read("shop_orders"), commands)
    change.replace("shop_orders", snapshot)
    return outcomes


def order_status_update(
    spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Apply a day's status commands: new orders snapshot plus one outcome per seq.

    See ``TableStore.run`` for ``run_id``.
    """
    store = TableStore(spark, out_dir or run_dir(spark, "order_status_update"), initial=root)
    return store.run(
        lambda change: apply_status_commands(change, read_table(spark, root, "status_commands")), run_id)


# Replays: a day's requests, then its commands -------------------------------

def replay_day(spark: SparkSession, root: str, out_dir: str | None = None) -> TableStore:
    """Apply the order requests, then the status commands, to the store under ``root``."""
    out_dir = out_dir or run_dir(spark, "replay")
    store = TableStore(spark, out_dir, initial=root)
    with store.change() as change:
        take_orders(change, read_table(spark, root, "order_requests"))
        apply_status_commands(change, read_table(spark, root, "status_commands"))
    return store


def _replayed_store(spark: SparkSession, root: str):
    store = replay_day(spark, root)
    return load_store(spark, root).replace(
        orders=store.read("shop_orders"), order_lines=store.read("order_lines")
    )


def orders_after_replay(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after the day's requests and commands."""
    return _replayed_store(spark, root).orders


def statistics_after_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Units sold and waiting per product after the day's requests and commands.

    The updated orders and lines and the statistics are written under
    ``out_dir`` (a new run folder by default).
    """
    out_dir = out_dir or run_dir(spark, "statistics_after_replay")
    store = replay_day(spark, root, out_dir)
    replayed = load_store(spark, root).replace(
        orders=store.read("shop_orders"), order_lines=store.read("order_lines")
    )
    store.replace("statistics", stats.product_statistics(replayed), store.next_version())
    return store.read_any("statistics")


def category_statistics_after_replay(spark: SparkSession, root: str) -> DataFrame:
    """Category ranking after the day's requests and commands."""
    return stats.category_statistics(_replayed_store(spark, root))


def courier_workload(spark: SparkSession, root: str) -> DataFrame:
    """Status commands per day and action, split into succeeded and failed."""
    return lifecycle.courier_workload(*_commands(spark, root))
