"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import INPUT_SCHEMAS
from cartwheel.session import materialize


def input_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the raw input ``name`` under ``root`` (a folder of Parquet files).

    A single ``name.parquet`` file is watched through a glob that matches just
    that file, since a file stream needs a folder or a pattern.
    """
    path = os.path.join(root, f"{name}.parquet")
    if os.path.isfile(path):
        path = path[:-1] + "[t]"
    elif not os.path.exists(path) and "://" not in root:
        path = os.path.join(root, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    key: str,
) -> None:
    """Process everything the source has now, batch by batch, then stop.

    Rows repeating an earlier ``key`` are dropped first (redelivered
    requests repeat their whole row). The checkpoint records which batches
    are committed and the keys seen, so running again after a stop resumes
    after the last committed batch.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        # A batch feeds several writes; each would read and deduplicate it again.
        handle(materialize(batch), batch_id)

    query = (
        source.dropDuplicates([key])
        .writeStream.foreachBatch(once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

