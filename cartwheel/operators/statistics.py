"""Owner reports: units sold and waiting per product, categories ranked by sales.

Every aggregate is computed per product first (Spark combines it map-side,
so a product on a tenth of all lines costs nothing extra) and only then joined
to names, links or categories, which are far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numbering import number_rows
from cartwheel.schema import COMPLETE, Store


def is_complete(status: str | Column = "status") -> Column:
    """Exact, case-sensitive ``status = 'COMPLETE'``; a null status is not complete."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(COMPLETE), F.lit(False))


def lines_with_status(store: Store) -> DataFrame:
    """Order lines with their order's status: (order_id, product_id, quantity, status)."""
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    orders = store.orders.select("order_id", "status")
    return lines.join(orders, "order_id", "inner")


def units_per_product(store: Store) -> DataFrame:
    """(product_id, sold, waiting) for every product on at least one order line."""
    done = is_complete()
    return lines_with_status(store).groupBy("product_id").agg(
        F.sum(F.when(done, F.col("quantity")).otherwise(0)).cast("long").alias("sold"),
        F.sum(F.when(~done, F.col("quantity")).otherwise(0)).cast("long").alias("waiting"),
    )


def sold_per_product(store: Store) -> DataFrame:
    """(product_id, sold) over lines of COMPLETE orders only."""
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    orders = store.orders.where(is_complete()).select("order_id")
    return (
        lines.join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("sold"))
    )


def _with_names(per_product: DataFrame, store: Store) -> DataFrame:
    return per_product.join(store.products.select("product_id", "name"), "product_id", "inner")


def product_statistics(store: Store) -> DataFrame:
    """(name, sold, waiting) for every ordered product; 0 for a missing side."""
    return _with_names(units_per_product(store), store).select("name", "sold", "waiting")


def product_sold(store: Store) -> DataFrame:
    """(name, sold) for products with at least one line of a COMPLETE order."""
    return _with_names(sold_per_product(store), store).select("name", "sold")


def product_waiting(store: Store) -> DataFrame:
    """(name, waiting) for products on lines of orders that are not COMPLETE."""
    lines = store.order_lines.select("order_id", "product_id", "quantity")
    orders = store.orders.where(~is_complete()).select("order_id")
    per = (
        lines.join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("waiting"))
    )
    return _with_names(per, store).select("name", "waiting")


def category_units(store: Store, per_product: DataFrame, value: str) -> DataFrame:
    """Sum ``value`` of ``per_product`` into every category; 0 for categories without.

    A product counts in full in each of its categories, and a link present
    twice counts twice.
    """
    links = store.product_categories.select("product_id", "category_id")
    per_category = (
        links.join(per_product.select("product_id", value), "product_id", "inner")
        .groupBy("category_id")
        .agg(F.sum(value).alias(value))
    )
    return store.categories.select("category_id", "category_name").join(
        per_category, "category_id", "left"
    )


def category_statistics(store: Store) -> DataFrame:
    """(rank, category_name, sold): every category by sold desc, then name in byte order."""
    totals = category_units(store, sold_per_product(store), "sold").select(
        "category_name", F.coalesce(F.col("sold"), F.lit(0)).cast("long").alias("sold")
    )
    ranked = number_rows(totals, [F.desc("sold"), F.asc("category_name")], "rank")
    return ranked.select(F.col("rank").cast("int"), "category_name", "sold")


def category_revenue(store: Store) -> DataFrame:
    """(category_name, revenue): price times units of COMPLETE lines, per category."""
    money = sold_per_product(store).join(
        store.products.select("product_id", "price"), "product_id", "inner"
    ).select("product_id", (F.col("price") * F.col("sold")).alias("revenue"))
    per = category_units(store, money, "revenue")
    return per.select(
        "category_name",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )


# Expected-result SQL (DuckDB dialect, store tables as views) stating what each
# report returns; the tests compare the operators above with it.
PRODUCT_STATISTICS_SQL = """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

PRODUCT_SOLD_SQL = """
SELECT p.name, CAST(SUM(l.quantity) AS BIGINT) AS sold
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

PRODUCT_WAITING_SQL = """
SELECT p.name, CAST(SUM(l.quantity) AS BIGINT) AS waiting
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id AND o.status <> 'COMPLETE'
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

CATEGORY_STATISTICS_SQL = """
WITH sold AS (
    SELECT pc.category_id, SUM(l.quantity) AS sold
    FROM product_categories pc
    JOIN order_lines l ON l.product_id = pc.product_id
    JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
    GROUP BY pc.category_id
), totals AS (
    SELECT c.category_name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
    FROM categories c LEFT JOIN sold s ON s.category_id = c.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, encode(category_name) ASC) AS INTEGER) AS rank,
       category_name, sold
FROM totals
"""

CATEGORY_REVENUE_SQL = """
WITH rev AS (
    SELECT pc.category_id, SUM(p.price * l.quantity) AS revenue
    FROM product_categories pc
    JOIN products p ON p.product_id = pc.product_id
    JOIN order_lines l ON l.product_id = pc.product_id
    JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
    GROUP BY pc.category_id
)
SELECT c.category_name, CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM categories c LEFT JOIN rev r ON r.category_id = c.category_id
"""
