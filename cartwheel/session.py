"""Where jobs keep their own intermediate and output folders.

Jobs never pick a machine-local folder: they work under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Taken from ``spark.checkpoint.dir`` (which also becomes the context's
    checkpoint folder if none is set yet), else from a checkpoint folder set
    on the context with ``setCheckpointDir``, else under Hadoop's temporary
    folder on the cluster's default file system.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    # A folder on the cluster's own file system, which is the local one only without a cluster.
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(hadoop.get("hadoop.tmp.dir"), "cartwheel")
    shared = jvm.org.apache.hadoop.fs.FileSystem.get(hadoop).makeQualified(folder).toString()
    spark.sparkContext.setCheckpointDir(shared)
    return shared


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate feeds several outputs or rounds: it is
    computed once, survives the loss of executors, and cuts the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Session settings for large clusters reading terabytes: adaptive execution
# re-plans joins from measured sizes, merges small shuffle partitions and
# splits skewed ones (a product on a tenth of all lines, a buyer with 4% of
# orders); partitions of about 256 MB keep tasks in executor memory.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streams keep the keys they have seen (to drop redeliveries) in state;
    # RocksDB keeps that state on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder, settings: dict[str, str] | None = None):
    """Apply ``settings`` (default ``LARGE_CLUSTER_SETTINGS``) to a session builder."""
    for key, value in (settings or LARGE_CLUSTER_SETTINGS).items():
        builder = builder.config(key, value)
    return builder
