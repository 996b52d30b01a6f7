"""Sales analytics over a store snapshot: volumes, rankings and distributions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.orders import order_totals
from cartwheel.operators.statistics import is_complete, sold_per_product
from cartwheel.schema import Store
from cartwheel.session import materialize

# Top-k per group runs in two steps: first within (group, salt) slices, then
# over the few survivors per group, so a group holding a third of all rows is
# ranked by many tasks instead of one.
TOP_K_SALTS = 32


def top_k_per_group(
    df: DataFrame, group: str, order: list, k: int, tiebreak_col: str, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (unique within a group)."""
    salt = F.pmod(F.xxhash64(F.col(tiebreak_col)), F.lit(TOP_K_SALTS))
    salted = df.withColumn("__salt", salt)
    first = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy(group, "__salt").orderBy(*order))
    ).where(F.col("__r") <= k)
    final = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return final.where(F.col(rank_col) <= k).drop("__salt", "__r")


def daily_order_volume(store: Store) -> DataFrame:
    """(day, status, orders, units) for every day and status with an order."""
    units = store.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    per_order = store.orders.select(
        "order_id", F.to_date("created_at").alias("day"), "status"
    ).join(units, "order_id", "left")
    return per_order.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
    )


def monthly_product_sales(store: Store) -> DataFrame:
    """(product_id, month, units) over lines of COMPLETE orders, by creation month."""
    orders = store.orders.where(is_complete()).select(
        "order_id", F.trunc(F.to_date("created_at"), "month").alias("month")
    )
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    return (
        lines.join(orders, "order_id", "inner")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )


def unordered_products(store: Store) -> DataFrame:
    """(product_id, name) of products on no order line at all."""
    return store.products.join(
        store.order_lines.select("product_id").distinct(), "product_id", "left_anti"
    ).select("product_id", "name")


def top_products_per_category(store: Store, k: int = 3) -> DataFrame:
    """(category_id, rank, product_id, sold): best sellers per category, sold > 0."""
    links = store.product_categories.select("category_id", "product_id").distinct()
    sold = sold_per_product(store).where(F.col("sold") > 0)
    ranked = top_k_per_group(
        links.join(sold, "product_id", "inner"),
        "category_id",
        [F.desc("sold"), F.asc("product_id")],
        k,
        "product_id",
    )
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "sold")


def distinct_buyers(store: Store) -> DataFrame:
    """(product_id, buyers): distinct buyers per product over COMPLETE orders.

    Computed exactly: (product, buyer) pairs are deduplicated map-side first,
    so a product bought by everyone is still counted by many tasks.
    """
    orders = store.orders.where(is_complete()).select("order_id", "user_id")
    pairs = (
        store.order_lines.select("order_id", "product_id")
        .join(orders, "order_id", "inner")
        .select("product_id", "user_id")
        .distinct()
    )
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("buyers"))


def order_total_quantiles(store: Store, accuracy: int = 10000) -> DataFrame:
    """(p50, p90, p99) of order totals; rank error at most n / ``accuracy``."""
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return order_totals(store).agg(q.alias("q")).select(
        *[F.col("q")[i].cast("decimal(38,4)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitter_products(store: Store, threshold: float = 0.01) -> DataFrame:
    """(product_id, share) of products holding at least ``threshold`` of units sold."""
    sold = materialize(sold_per_product(store))
    total = sold.agg(F.sum("sold")).first()[0] or 0
    if total == 0:
        return sold.select("product_id", F.lit(0.0).alias("share")).limit(0)
    # Compare in exact decimals so a product right at the threshold is kept.
    bound = Decimal(str(threshold)) * Decimal(total)
    return sold.where(F.col("sold").cast("decimal(38,0)") >= F.lit(bound)).select(
        "product_id", (F.col("sold") / F.lit(float(total))).alias("share")
    )


def user_order_summary(store: Store) -> DataFrame:
    """(user_id, orders, completed, spent, last_order_at) per buyer in the orders."""
    totals = order_totals(store)
    done = is_complete()
    return (
        store.orders.select("order_id", "user_id", "status", "created_at")
        .join(totals, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(done, F.lit(1))).alias("completed"),
            F.coalesce(F.sum(F.when(done, F.col("price"))), F.lit(0))
            .cast("decimal(38,4)")
            .alias("spent"),
            F.max("created_at").alias("last_order_at"),
        )
    )


DAILY_ORDER_VOLUME_SQL = """
WITH u AS (SELECT order_id, SUM(quantity) AS units FROM order_lines GROUP BY order_id)
SELECT CAST(o.created_at AS DATE) AS day, o.status, COUNT(*) AS orders,
       CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units
FROM shop_orders o LEFT JOIN u ON u.order_id = o.order_id
GROUP BY 1, 2
"""

MONTHLY_PRODUCT_SALES_SQL = """
SELECT l.product_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       CAST(SUM(l.quantity) AS BIGINT) AS units
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
GROUP BY 1, 2
"""

UNORDERED_PRODUCTS_SQL = """
SELECT p.product_id, p.name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH sold AS (
    SELECT l.product_id, SUM(l.quantity) AS sold
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
    GROUP BY 1
), links AS (SELECT DISTINCT category_id, product_id FROM product_categories),
ranked AS (
    SELECT k.category_id, k.product_id, s.sold,
           ROW_NUMBER() OVER (PARTITION BY k.category_id ORDER BY s.sold DESC, k.product_id) AS rank
    FROM links k JOIN sold s ON s.product_id = k.product_id WHERE s.sold > 0
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(sold AS BIGINT) AS sold
FROM ranked WHERE rank <= 3
"""

DISTINCT_BUYERS_SQL = """
SELECT l.product_id, CAST(COUNT(DISTINCT o.user_id) AS DOUBLE) AS buyers
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
GROUP BY 1
"""

USER_ORDER_SUMMARY_SQL = """
WITH t AS (
    SELECT o.order_id, o.user_id, o.status, o.created_at,
           COALESCE(SUM(p.price * l.quantity), 0) AS price
    FROM shop_orders o
    LEFT JOIN order_lines l ON l.order_id = o.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    GROUP BY 1, 2, 3, 4
)
SELECT user_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'COMPLETE') AS completed,
       CAST(COALESCE(SUM(price) FILTER (WHERE status = 'COMPLETE'), 0) AS DECIMAL(38,4)) AS spent,
       MAX(created_at) AS last_order_at
FROM t GROUP BY user_id
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH s AS (
    SELECT l.product_id, SUM(l.quantity) AS sold
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
    GROUP BY 1
), t AS (SELECT SUM(sold) AS total FROM s)
SELECT s.product_id, CAST(s.sold AS DOUBLE) / t.total AS share
FROM s, t WHERE s.sold >= 0.01 * t.total
"""


def sales_cube(store: Store) -> DataFrame:
    """(month, category_id, status, units, orders) with every subtotal; null means all.

    A line counts in full in each category of its product, but once where no
    category is named, so those levels are summed apart. Lines are first added
    up per order (and category), which leaves orders to count and not to tell
    apart again on every level.
    """
    dated = store.orders.select("order_id", F.trunc("created_at", "month").alias("month"), "status")
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("units")).join(dated, "order_id")
    per_category = (
        lines.join(store.product_categories, "product_id")
        .groupBy("order_id", "category_id").agg(F.sum("quantity").alias("units")).join(dated, "order_id")
    )
    month, category, status = F.col("month"), F.col("category_id"), F.col("status")
    totals = [F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders")]
    everything = per_order.cube(month, status).agg(*totals).withColumn("category_id", F.lit(None).cast("long"))
    levels = [[category, month, status], [category, month], [category, status], [category]]
    by_category = per_category.groupingSets(levels, category, month, status).agg(*totals)
    return by_category.unionByName(everything).select("month", "category_id", "status", "units", "orders")


SALES_CUBE_SQL = """
WITH l AS (
    SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.status, o.order_id, l.product_id, l.quantity
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
)
SELECT month, category_id, status, SUM(quantity) AS units, COUNT(DISTINCT order_id) AS orders
FROM l JOIN product_categories pc ON pc.product_id = l.product_id
GROUP BY GROUPING SETS ((category_id, month, status), (category_id, month), (category_id, status), (category_id))
UNION ALL
SELECT month, NULL, status, SUM(quantity), COUNT(DISTINCT order_id) FROM l GROUP BY CUBE (month, status)
"""
