"""Customer search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import search as srch
from cartwheel.sources.store import load_store, read_table


def search_categories(
    spark: SparkSession, root: str, name: str | None = "", category: str | None = ""
) -> DataFrame:
    """Categories matching ``category`` that hold a product matching ``name``."""
    return srch.search_categories(load_store(spark, root), name, category)


def search_products(
    spark: SparkSession, root: str, name: str | None = "", category: str | None = ""
) -> DataFrame:
    """Products matching ``name`` in a category matching ``category``."""
    return srch.search_products(load_store(spark, root), name, category)


def search_demand(spark: SparkSession, root: str) -> DataFrame:
    """What customers search for, how often, and how much the catalog offers them."""
    return srch.search_demand(read_table(spark, root, "search_requests"), load_store(spark, root))
