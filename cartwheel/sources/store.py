"""Reading store tables and raw inputs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.schema import SCHEMAS, STORE_SCHEMAS, Store

# Key column of each store table, used to split a database scan into ranges.
TABLE_KEYS = {
    "products": "product_id",
    "categories": "category_id",
    "product_categories": "product_id",
    "shop_orders": "order_id",
    "order_lines": "order_id",
    "shop_users": "user_id",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of table ``name`` in declared order."""
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table under ``root`` with its declared schema.

    Parquet splits the scan by row groups, and only the columns a plan uses
    are read; filters on them reach the scan.
    """
    return conform(spark.read.parquet(table_path(root, name)), name)


def load_store(spark: SparkSession, root: str) -> Store:
    """The six store tables under ``root`` as one ``Store`` snapshot."""
    return Store(
        products=read_table(spark, root, "products"),
        categories=read_table(spark, root, "categories"),
        product_categories=read_table(spark, root, "product_categories"),
        orders=read_table(spark, root, "shop_orders"),
        order_lines=read_table(spark, root, "order_lines"),
        users=read_table(spark, root, "shop_users"),
    )


def from_source(
    df: DataFrame, name: str, columns: dict[str, str] | None = None, line_key: str | None = None
) -> DataFrame:
    """Store table ``name`` from a source table whose columns have other names.

    ``columns`` gives the source's name for each declared column that is called
    something else there. A source of order lines without line numbers needs
    ``line_key``, the column in whose order the lines of an order were added;
    lines are numbered from 0.
    """
    columns = columns or {}
    if line_key is not None:
        order = F.col(columns.get("order_id", "order_id"))
        lines = Window.partitionBy(order).orderBy(line_key)
        df = df.withColumn("line_no", F.row_number().over(lines) - 1)
    fields = [f.name for f in SCHEMAS[name].fields]
    return conform(df.select(*[F.col(columns.get(f, f)).alias(f) for f in fields]), name)


def to_source(df: DataFrame, name: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Rows of store table ``name`` under the source's column names, to be appended there.

    ``columns`` is that of ``from_source``. A column it maps to '' has no
    counterpart and is left out.
    """
    columns = columns or {}
    names = {f.name: columns.get(f.name, f.name) for f in SCHEMAS[name].fields}
    return conform(df, name).select(*[F.col(own).alias(theirs) for own, theirs in names.items() if theirs])


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    num_partitions: int = 16,
    properties: dict[str, str] | None = None,
    columns: dict[str, str] | None = None,
    line_key: str | None = None,
) -> DataFrame:
    """Read a store table from the shop's SQL database in parallel key ranges.

    The key bounds come from one ``min``/``max`` query; Spark then issues
    ``num_partitions`` range queries on the table's key column instead of
    reading the table in a single task. ``name`` is the store table whose
    schema and key apply; ``columns`` and ``line_key`` are those of
    ``from_source``.
    """
    key = (columns or {}).get(TABLE_KEYS[name], TABLE_KEYS[name])
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is not None and bounds[0] is not None:
        reader = reader.options(
            partitionColumn=key,
            lowerBound=str(bounds[0]),
            upperBound=str(int(bounds[1]) + 1),
            numPartitions=str(num_partitions),
        )
    return from_source(reader.load(), name, columns, line_key)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    columns: dict[str, str] | None = None,
) -> None:
    """Append rows of store table ``name`` to a table of the shop's SQL database.

    Each task inserts its partition in batches within its own transaction,
    so a retried task can insert its rows again: write to a staging table
    and move the rows in one statement where that matters. ``num_partitions``
    caps the number of concurrent connections. ``columns`` is that of ``to_source``.
    """
    rows = to_source(df, name, columns)
    if num_partitions is not None:
        rows = rows.coalesce(num_partitions)
    rows.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def store_table_scan(spark: SparkSession, root: str, name: str = "shop_orders") -> DataFrame:
    """Whole store table ``name`` with its declared names and types, unfiltered."""
    if name not in STORE_SCHEMAS:
        raise ValueError(f"not a store table: {name}")
    return read_table(spark, root, name)


# Expected-result SQL: the orders table scanned whole with its declared columns.
ORDERS_TABLE_SCAN_SQL = """
SELECT order_id, user_id, status, created_at, user_email FROM shop_orders
"""
