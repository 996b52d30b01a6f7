"""What buyers do over time: whether they come back, and how their order requests go."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.intake import ORDER_CHECKS_SQL

SESSION_GAP = timedelta(hours=6)


def buyer_retention(orders: DataFrame) -> DataFrame:
    """(cohort, months_after, buyers, share) per month of first order and month after it.

    Orders are reduced to one row per buyer and month before anything is
    brought together per buyer, so a buyer with very many orders costs a task
    no more than one with an order every month.
    """
    months = orders.select("user_id", F.trunc("created_at", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    after = (F.months_between("month", "cohort")).cast("int")
    active = months.withColumn("cohort", first).groupBy("cohort", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("buyers"))
    # Every buyer of a cohort ordered in its own month.
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_after", "buyers", (F.col("buyers") / everyone).alias("share"))


BUYER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS month FROM shop_orders),
c AS (SELECT user_id, MIN(month) AS cohort FROM m GROUP BY user_id),
n AS (SELECT cohort, COUNT(*) AS everyone FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_after,
       COUNT(*) AS buyers, COUNT(*) / ANY_VALUE(n.everyone) AS share
FROM m JOIN c ON c.user_id = m.user_id JOIN n ON n.cohort = c.cohort GROUP BY c.cohort, 2
"""


def _sessions(rows: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Merge ``rows``, which are sessions, where less than ``gap`` lies between them within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "first_seq")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") - before >= F.lit(gap), F.lit(True)).cast("int")
    return (
        rows.withColumn("__starts", starts)
        .withColumn("__session", F.sum("__starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "__session")
        .agg(F.min("started_at").alias("started_at"), F.min("first_seq").alias("first_seq"),
             F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
             F.sum("rejected").alias("rejected"), F.min("first_rejected").alias("first_rejected"),
             F.max("last_accepted").alias("last_accepted"))
    )


def buyer_sessions(validated: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of each buyer's order requests, given with their ``error``.

    A request at least ``gap`` after the one before starts a new session.
    Returns (user_id, started_at, ended_at, requests, rejected, recovered);
    ``recovered`` tells whether an accepted request followed a rejected one.

    Requests are first merged per buyer and day. A day holds only a few
    sessions, however many requests a buyer sends, and these are merged again.
    """
    place = F.struct("received_at", "seq")
    single = validated.select(
        "user_id", F.to_date("received_at").alias("day"), F.col("received_at").alias("started_at"),
        F.col("seq").alias("first_seq"), F.col("received_at").alias("ended_at"), F.lit(1).alias("requests"),
        F.col("error").isNotNull().cast("int").alias("rejected"),
        F.when(F.col("error").isNotNull(), place).alias("first_rejected"),
        F.when(F.col("error").isNull(), place).alias("last_accepted"))
    found = _sessions(_sessions(single, ["user_id", "day"], gap), ["user_id"], gap)
    return found.select(
        "user_id", "started_at", "ended_at", "requests", "rejected",
        F.coalesce(F.col("first_rejected") < F.col("last_accepted"), F.lit(False)).alias("recovered"))


BUYER_SESSIONS_SQL = ORDER_CHECKS_SQL + """, gaps AS (
    SELECT *, COALESCE(received_at - LAG(received_at) OVER w >= INTERVAL 6 HOUR, true) AS starts
    FROM checked WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq)
), placed AS (
    SELECT *, SUM(CAST(starts AS INTEGER)) OVER w AS session, ROW_NUMBER() OVER w AS place
    FROM gaps WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq)
)
SELECT user_id, MIN(received_at) AS started_at, MAX(received_at) AS ended_at, COUNT(*) AS requests,
       COUNT(error) AS rejected,
       COALESCE(MIN(CASE WHEN error IS NOT NULL THEN place END)
                < MAX(CASE WHEN error IS NULL THEN place END), false) AS recovered
FROM placed GROUP BY user_id, session
"""
