"""Forecast of the units that customers will order of each product.

Known orders are added up per product and period of 28 days before the start.
A forecast is a share of the average of a product's latest periods. How many
periods and which share is learned: the latest known periods are forecast from
the ones before them, and the choice with the least error over all products
is used. A share below 1 suits products that are ordered rarely, whose usual
period is below their average.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize

PERIOD = 28
#: Periods that count, a year of them, and how many of the latest are forecast to learn from.
HISTORY, TRIALS = 13, 3
WINDOWS = (1, 2, 3, 6, 12)
SHARES = (0.7, 0.8, 0.9, 1.0, 1.1)


def default_start(orders: DataFrame) -> date:
    """The first of the last 28 days that have orders; today if there are none."""
    last = orders.agg(F.to_date(F.max("created_at"))).first()[0]
    return (last or date.today()) - timedelta(days=PERIOD - 1)


def period_units(orders: DataFrame, lines: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """(product_id, units): units ordered in each period before ``start``, the latest first."""
    begin = F.lit(start)
    known = orders.where(
        (F.col("created_at") < begin.cast("timestamp_ntz"))
        & (F.col("created_at") >= F.lit(start - timedelta(days=PERIOD * HISTORY)).cast("timestamp_ntz"))
    ).select("order_id", F.floor((F.datediff(begin, F.to_date("created_at")) - 1) / PERIOD).alias("ago"))
    sums = [F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("quantity"))), F.lit(0)) for i in range(HISTORY)]
    sold = lines.join(known, "order_id").groupBy("product_id").agg(F.array(*sums).alias("units"))
    nothing = F.array_repeat(F.lit(0).cast("long"), HISTORY)
    return products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("units", nothing).alias("units"))


def _forecast(first: int, window: int, share: float, periods: int) -> Column:
    """A share of the average of up to ``window`` known periods from the ``first`` on."""
    held = range(first, max(first + 1, min(first + window, periods)))
    return sum((F.col("units")[i] for i in held), F.lit(0)) * F.lit(share / len(held))


def demand_forecast(
    orders: DataFrame, lines: DataFrame, products: DataFrame, start: date | None = None
) -> DataFrame:
    """(product_id, units) for the 28 days from ``start``, one row per product.

    Only orders created before ``start`` are looked at. With less than two
    periods of them there is nothing to learn from, and the latest is repeated.
    """
    start = start or default_start(orders)
    history = materialize(period_units(orders, lines, products, start))
    seen = history.agg(*[F.sum(F.col("units")[i]) for i in range(HISTORY)]).first()
    # Whole periods only: the earliest with orders may have begun before the first order.
    periods = max((i for i in range(HISTORY) if seen[i]), default=0)
    trials = range(min(TRIALS, periods - 1))
    choices = [(w, s) for w in WINDOWS for s in SHARES]
    best = (1, 1.0)
    if trials:
        errors = history.agg(*[
            F.sum(sum((F.abs(_forecast(t + 1, *c, periods) - F.col("units")[t]) for t in trials), F.lit(0.0)))
            for c in choices]).first()
        best = min(zip(errors, choices))[1]
    return history.select("product_id", _forecast(0, *best, max(1, periods)).cast("double").alias("units"))
