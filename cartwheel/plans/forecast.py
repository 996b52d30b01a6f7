"""Forecasts for the owner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import forecast
from cartwheel.sources.store import read_table


def demand_forecast(spark: SparkSession, root: str, start: date | None = None) -> DataFrame:
    """Units of each product that customers are expected to order in the 28 days from ``start``."""
    return forecast.demand_forecast(*(read_table(spark, root, t) for t in ("shop_orders", "order_lines", "products")), start)
