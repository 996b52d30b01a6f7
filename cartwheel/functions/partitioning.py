"""Spreading raw inputs over tasks before CPU-heavy parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into ``spark.sql.shuffle.partitions`` parts.

    Raw inputs (JSON bodies, CSV files) are small on disk but costly to
    parse; a fixed partition count keeps adaptive execution from merging
    them back into one task. Deduplicating on ``key`` afterwards needs no
    further shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, key)


def distinct_on(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (redelivered copies dropped), spread over tasks."""
    return spread(df, key).dropDuplicates([key])
