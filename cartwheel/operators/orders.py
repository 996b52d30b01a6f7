"""Read-side order queries: totals, nested histories, the courier queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schema import CREATED, Store


def line_totals(store: Store, lines: DataFrame | None = None) -> DataFrame:
    """(order_id, price) summed over the order's lines at current prices."""
    lines = store.order_lines if lines is None else lines
    priced = lines.select("order_id", "product_id", "quantity").join(
        store.products.select("product_id", "price"), "product_id", "inner"
    )
    return priced.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("price")
    )


def order_totals(store: Store) -> DataFrame:
    """(order_id, price) for every order; 0 for an order without lines."""
    return store.orders.select("order_id").join(line_totals(store), "order_id", "left").select(
        "order_id", F.coalesce(F.col("price"), F.lit(0).cast("decimal(38,4)")).alias("price")
    )


def product_category_lists(store: Store) -> DataFrame:
    """(product_id, categories): each linked category name once, in byte order."""
    named = store.product_categories.select("product_id", "category_id").join(
        store.categories.select("category_id", "category_name"), "category_id", "inner"
    )
    return named.groupBy("product_id").agg(
        F.sort_array(F.collect_set("category_name")).alias("categories")
    )


def order_history(store: Store, user_id: int | None = None) -> DataFrame:
    """A user's orders (every user's when ``user_id`` is None), products nested.

    Columns: user_id, order_id, products (one struct per line in line_no
    order: categories, name, price, quantity), price, status, timestamp.
    """
    orders = store.orders
    lines = store.order_lines.select("order_id", "line_no", "product_id", "quantity")
    if user_id is not None:
        orders = orders.where(F.col("user_id") == F.lit(user_id))
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    products = store.products.select("product_id", "name", "price").join(
        product_category_lists(store), "product_id", "left"
    )
    detailed = lines.join(products, "product_id", "inner").select(
        "order_id",
        F.struct(
            F.col("line_no"),
            F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
            F.col("name"),
            F.col("price"),
            F.col("quantity"),
        ).alias("line"),
    )
    # Few lines of an order lie together before this shuffle, so lists begun there would only add to it.
    nested = detailed.repartition("order_id").groupBy("order_id").agg(
        F.transform(
            F.array_sort(F.collect_list("line")),
            lambda e: F.struct(
                e["categories"].alias("categories"),
                e["name"].alias("name"),
                e["price"].alias("price"),
                e["quantity"].alias("quantity"),
            ),
        ).alias("products"),
        F.sum(F.col("line.price") * F.col("line.quantity")).cast("decimal(38,4)").alias("price"),
    )
    empty = F.array().cast(
        "array<struct<categories:array<string>,name:string,price:decimal(18,4),quantity:int>>"
    )
    return orders.join(nested, "order_id", "left").select(
        "user_id",
        "order_id",
        F.coalesce(F.col("products"), empty).alias("products"),
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(38,4)")).alias("price"),
        "status",
        F.col("created_at").alias("timestamp"),
    )


def orders_to_deliver(store: Store) -> DataFrame:
    """(id, email) of orders whose status is exactly CREATED."""
    return store.orders.where(F.col("status") == F.lit(CREATED)).select(
        F.col("order_id").alias("id"), F.col("user_email").alias("email")
    )


def orders_of_removed_users(store: Store) -> DataFrame:
    """Orders whose user_id has no row in the users table (compared by id only)."""
    return store.orders.join(store.users.select("user_id"), "user_id", "left_anti").select(
        "order_id", "user_id", "user_email", "status"
    )


ORDER_TOTALS_SQL = """
SELECT o.order_id,
       CAST(COALESCE(SUM(p.price * l.quantity), 0) AS DECIMAL(38,4)) AS price
FROM shop_orders o
LEFT JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY o.order_id
"""

PRODUCT_CATEGORY_LISTS_SQL = """
SELECT pc.product_id,
       list_sort(list_distinct(list(c.category_name)), 'ASC') AS categories
FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
GROUP BY pc.product_id
"""

ORDERS_TO_DELIVER_SQL = """
SELECT order_id AS id, user_email AS email FROM shop_orders WHERE status = 'CREATED'
"""

ORDERS_OF_REMOVED_USERS_SQL = """
SELECT o.order_id, o.user_id, o.user_email, o.status
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
"""
