"""Reports on buyers for the owner."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import buyers, recommend
from cartwheel.operators.intake import order_validate
from cartwheel.sources.store import load_store, read_table


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each month's newcomers order again in the months after."""
    return buyers.buyer_retention(read_table(spark, root, "shop_orders"))


def buyer_sessions(spark: SparkSession, root: str, gap: timedelta = buyers.SESSION_GAP) -> DataFrame:
    """Each buyer's order requests in sessions, and whether a rejected buyer succeeded in the end."""
    validated = order_validate(read_table(spark, root, "order_requests"), read_table(spark, root, "products"))
    return buyers.buyer_sessions(validated, gap)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buyer to order next, learned from what all buyers ordered."""
    return recommend.product_recommendations(load_store(spark, root))
