"""Constraint checks over a store snapshot: one row per violation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import name_key
from cartwheel.schema import ROLES, STATUSES, Store


def _key_text(*cols: str) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def _row_rules(df: DataFrame, table: str, keys: tuple[str, ...], **bad: Column) -> DataFrame:
    """Rules that single rows break, in one pass: no nulls, and ``bad`` (``bad_price=...``) not true."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    rules = {"null": any_null} | {name.replace("_", " "): fails for name, fails in bad.items()}
    broken = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in rules.items()]))
    return df.select(
        F.lit(table).alias("tbl"), _key_text(*keys).alias("row_key"), F.explode(broken).alias("rule")
    )


def _duplicate_keys(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    repeated = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
    )
    return repeated.select(
        F.lit(table).alias("tbl"), _key_text(*keys).alias("row_key"), F.lit("duplicate key").alias("rule")
    )


def _duplicate_names(df: DataFrame, table: str, key: str, name: str) -> DataFrame:
    keyed = df.where(F.col(name).isNotNull()).withColumn("__k", name_key(name))
    shared = keyed.groupBy("__k").count().where(F.col("count") > 1).select("__k")
    return keyed.join(shared, "__k", "left_semi").select(
        F.lit(table).alias("tbl"), _key_text(key).alias("row_key"), F.lit("duplicate name").alias("rule")
    )


def _unknown(df: DataFrame, table: str, keys: tuple[str, ...], ref: str, target: DataFrame, rule: str):
    missing = df.where(F.col(ref).isNotNull()).join(
        target.select(ref).where(F.col(ref).isNotNull()), ref, "left_anti"
    )
    return missing.select(
        F.lit(table).alias("tbl"), _key_text(*keys).alias("row_key"), F.lit(rule).alias("rule")
    )


def store_validate(store: Store) -> DataFrame:
    """(tbl, row_key, rule) for every broken constraint; empty for a valid store."""
    p, c, pc = store.products, store.categories, store.product_categories
    o, ol, u = store.orders, store.order_lines, store.users
    parts = [
        _row_rules(p, "products", ("product_id",), bad_price=F.col("price") < 0),
        _row_rules(c, "categories", ("category_id",)),
        _row_rules(pc, "product_categories", ("product_id", "category_id")),
        _row_rules(o, "shop_orders", ("order_id",), bad_status=~F.col("status").isin(*STATUSES)),
        _row_rules(ol, "order_lines", ("order_id", "line_no"), bad_quantity=F.col("quantity") < 1),
        _row_rules(u, "shop_users", ("user_id",), bad_role=~F.col("role").isin(*ROLES)),
        _duplicate_keys(p, "products", ("product_id",)),
        _duplicate_keys(c, "categories", ("category_id",)),
        _duplicate_keys(o, "shop_orders", ("order_id",)),
        _duplicate_keys(ol, "order_lines", ("order_id", "line_no")),
        _duplicate_keys(u, "shop_users", ("user_id",)),
        _duplicate_names(p, "products", "product_id", "name"),
        _duplicate_names(c, "categories", "category_id", "category_name"),
        _duplicate_names(u, "shop_users", "user_id", "email"),
        _unknown(pc, "product_categories", ("product_id", "category_id"), "product_id", p,
                 "unknown product"),
        _unknown(pc, "product_categories", ("product_id", "category_id"), "category_id", c,
                 "unknown category"),
        _unknown(ol, "order_lines", ("order_id", "line_no"), "product_id", p, "unknown product"),
        _unknown(ol, "order_lines", ("order_id", "line_no"), "order_id", o, "unknown order"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# Expected-result SQL (DuckDB dialect). Names are compared on
# lower(strip_accents(...)), which agrees with the collation on these tables.
STORE_VALIDATE_SQL = """
WITH v AS (
    SELECT 'products' AS tbl, COALESCE(CAST(product_id AS VARCHAR), 'null') AS row_key, 'null' AS rule
    FROM products WHERE product_id IS NULL OR name IS NULL OR price IS NULL
    UNION ALL SELECT 'categories', COALESCE(CAST(category_id AS VARCHAR), 'null'), 'null'
    FROM categories WHERE category_id IS NULL OR category_name IS NULL
    UNION ALL SELECT 'product_categories',
        COALESCE(CAST(product_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(category_id AS VARCHAR), 'null'), 'null'
    FROM product_categories WHERE product_id IS NULL OR category_id IS NULL
    UNION ALL SELECT 'shop_orders', COALESCE(CAST(order_id AS VARCHAR), 'null'), 'null'
    FROM shop_orders WHERE order_id IS NULL OR user_id IS NULL OR status IS NULL
        OR created_at IS NULL OR user_email IS NULL
    UNION ALL SELECT 'order_lines',
        COALESCE(CAST(order_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(line_no AS VARCHAR), 'null'), 'null'
    FROM order_lines WHERE order_id IS NULL OR line_no IS NULL OR product_id IS NULL OR quantity IS NULL
    UNION ALL SELECT 'shop_users', COALESCE(CAST(user_id AS VARCHAR), 'null'), 'null'
    FROM shop_users WHERE user_id IS NULL OR forename IS NULL OR surname IS NULL
        OR email IS NULL OR role IS NULL
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'duplicate key'
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), 'duplicate key'
    FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'duplicate key'
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'order_lines', CAST(order_id AS VARCHAR) || ',' || CAST(line_no AS VARCHAR), 'duplicate key'
    FROM order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    GROUP BY order_id, line_no HAVING COUNT(*) > 1
    UNION ALL SELECT 'shop_users', CAST(user_id AS VARCHAR), 'duplicate key'
    FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'products', COALESCE(CAST(product_id AS VARCHAR), 'null'), 'duplicate name'
    FROM products WHERE lower(strip_accents(name)) IN (
        SELECT lower(strip_accents(name)) FROM products WHERE name IS NOT NULL
        GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'categories', COALESCE(CAST(category_id AS VARCHAR), 'null'), 'duplicate name'
    FROM categories WHERE lower(strip_accents(category_name)) IN (
        SELECT lower(strip_accents(category_name)) FROM categories WHERE category_name IS NOT NULL
        GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'shop_users', COALESCE(CAST(user_id AS VARCHAR), 'null'), 'duplicate name'
    FROM shop_users WHERE lower(strip_accents(email)) IN (
        SELECT lower(strip_accents(email)) FROM shop_users WHERE email IS NOT NULL
        GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'product_categories',
        CAST(product_id AS VARCHAR) || ',' || COALESCE(CAST(category_id AS VARCHAR), 'null'), 'unknown product'
    FROM product_categories WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'product_categories',
        COALESCE(CAST(product_id AS VARCHAR), 'null') || ',' || CAST(category_id AS VARCHAR), 'unknown category'
    FROM product_categories WHERE category_id IS NOT NULL
        AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'order_lines',
        COALESCE(CAST(order_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(line_no AS VARCHAR), 'null'), 'unknown product'
    FROM order_lines WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'order_lines',
        CAST(order_id AS VARCHAR) || ',' || COALESCE(CAST(line_no AS VARCHAR), 'null'), 'unknown order'
    FROM order_lines WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'shop_orders', COALESCE(CAST(order_id AS VARCHAR), 'null'), 'bad status'
    FROM shop_orders WHERE status NOT IN ('CREATED', 'PENDING', 'COMPLETE')
    UNION ALL SELECT 'products', COALESCE(CAST(product_id AS VARCHAR), 'null'), 'bad price'
    FROM products WHERE price < 0
    UNION ALL SELECT 'order_lines',
        COALESCE(CAST(order_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(line_no AS VARCHAR), 'null'), 'bad quantity'
    FROM order_lines WHERE quantity < 1
    UNION ALL SELECT 'shop_users', COALESCE(CAST(user_id AS VARCHAR), 'null'), 'bad role'
    FROM shop_users WHERE role NOT IN (0, 1, 2)
)
SELECT DISTINCT tbl, row_key, rule FROM v
"""
