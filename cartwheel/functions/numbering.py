"""Dense, ordered id assignment without funnelling rows through one task.

A global ``row_number()`` window runs in a single task. Here rows are range
partitioned on the ordering key, numbered within each partition by position,
and shifted by the row counts of all earlier partitions. Only one small row
per partition (its count) is brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from cartwheel.session import materialize

_PART = "__part"
_POS = "__pos"


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str,
    base: int | Column = 0,
) -> DataFrame:
    """Add ``out_col`` = base + 1, base + 2, ... following ``order``.

    ``order`` must be unique per row, so the numbering is deterministic and a
    recomputed partition gets the same ids. The ranged, sorted rows are
    checkpointed to the session's checkpoint directory, which both pins the
    range boundaries between the counting pass and the numbering pass and cuts
    the lineage for recovery.
    """
    n = _partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__offset"),
    )
    start = base if isinstance(base, Column) else F.lit(base)
    # offsets holds one row per partition of the range shuffle, so it is bounded.
    numbered = ranged.join(F.broadcast(offsets), _PART, "inner")
    return numbered.withColumn(
        out_col,
        start.cast("long") + F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_POS) + 1,
    ).drop(_PART, _POS, "__offset")


def max_or_zero(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table); a single scalar."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
