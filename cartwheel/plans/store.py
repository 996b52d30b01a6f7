"""Store maintenance jobs: typed scans, constraint checks, appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.store_checks import store_validate as check_store
from cartwheel.plans.catalog import new_products
from cartwheel.session import run_dir
from cartwheel.sources.store import load_store, read_table, store_table_scan
from cartwheel.sources.tables import TableStore


def orders_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole orders table with its declared schema."""
    return store_table_scan(spark, root, "shop_orders")


def store_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every violated constraint of the store under ``root``."""
    return check_store(load_store(spark, root))


def table_append(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the new products of the accepted uploads and read the table back.

    Uploads are judged by the products the store holds, so running the job
    again on the same ``out_dir`` adds nothing.
    """
    out_dir = out_dir or run_dir(spark, "table_append")
    store = TableStore(spark, out_dir, initial=root)
    version = store.next_version()
    new = new_products(read_table(spark, root, "catalog_uploads"), store.read("products", upto=version))
    store.append("products", new, version)
    return store.read("products")
