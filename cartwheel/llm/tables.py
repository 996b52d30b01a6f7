"""Intermediate tables and graph components shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import run_dir


def batched(returns: str) -> Callable[[Callable], Callable[..., Column]]:
    """Make a function of pandas Series one of columns, run on Arrow batches.

    The return type is parsed at the call, when there is a session; tasks
    import the module without one.
    """

    def of_columns(function: Callable) -> Callable[..., Column]:
        def call(*columns) -> Column:
            return F.pandas_udf(function, returns)(*columns)

        call.__doc__ = function.__doc__
        return call

    return of_columns


class Scratch:
    """Intermediate tables that ``stored`` writes inside a ``with`` block, to be deleted once unused.

    A result is often read from such tables when it is written itself, so only
    the caller knows when they have served: it then calls ``delete``.
    """

    _open: list[Scratch] = []

    def __init__(self) -> None:
        self.paths: list[str] = []

    def __enter__(self) -> Scratch:
        self._open.append(self)
        return self

    def __exit__(self, *_) -> None:
        self._open.pop()

    def delete(self, spark: SparkSession) -> None:
        """Delete the tables collected so far."""
        for path in self.paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths.clear()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    The copy survives the loss of executors and cuts the lineage. Its size on
    disk is known, so Spark broadcasts it in a join only where that size is
    under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{run_dir(df.sparkSession, 'corpus')}/{uuid.uuid4().hex}"
    if Scratch._open:
        Scratch._open[-1].paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``node, component``. Each round takes the least label among a
    node's neighbours and then the label of that label, so chains shorten by
    half or more per round; stars are done in the first. Labels stay in
    tables, only their sum comes to the driver to see whether any changed.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("component"))
    )
    total = _label_sum(labels)
    while total is not None:
        near = (
            edges.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("step")
        )
        ahead = labels.select(F.col("node").alias("at"), F.col("component").alias("ahead"))
        labels = stored(
            step.join(ahead, F.col("step") == F.col("at"))
            .select("node", F.least("step", "ahead").alias("component"))
        )
        before, total = total, _label_sum(labels)
        if total == before:
            break
    return labels


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
