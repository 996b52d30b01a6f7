"""The change feed: what a job changed in the store, for copies of the store to follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.changes import ROW_KEYS, apply_changes, summary, table_changes
from cartwheel.plans.nightly import nightly_store_update
from cartwheel.session import run_dir
from cartwheel.sources.tables import TableStore


def write_feed(store: TableStore, older: int, newer: int, path: str) -> None:
    """Write the changes of every store table between two versions under ``path``.

    A version number stands for the store just before it was written. Files
    that both versions hold are not read, so a table that was only appended
    to costs no more than its new rows. Writing a feed again replaces it.
    """
    for name in ROW_KEYS:
        table_changes(*store.read_apart(name, older, newer), name).write.mode("overwrite").parquet(f"{path}/{name}")


def read_feed(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The feed of each store table under ``path``."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in ROW_KEYS}


def follow(copy: TableStore, path: str, run_id: str | None = None) -> None:
    """Bring a copy of the store up to date with the feed under ``path``, as one change.

    Under a ``run_id``, a feed that has been applied before is not applied again.
    """
    if copy.version_of(run_id) is None:
        with copy.change(run_id=run_id) as change:
            for name, feed in read_feed(copy.spark, path).items():
                change.replace(name, apply_changes(change.read(name), feed, name))


def store_changes(
    spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Run the nightly job and list every row that it added, removed or changed.

    The store is kept in ``out_dir/store`` and the feed with the new values in
    ``out_dir/feed``. A run started again under its ``run_id`` writes the same feed.
    """
    folder = out_dir or run_dir(spark, "store_changes")
    nightly_store_update(spark, root, f"{folder}/store", run_id)
    store = TableStore(spark, f"{folder}/store", initial=root)
    version = store.version_of(run_id) or store.next_version() - 1
    write_feed(store, version, version + 1, f"{folder}/feed")
    feeds = read_feed(spark, f"{folder}/feed")
    return reduce(DataFrame.unionByName, [summary(feed, name) for name, feed in feeds.items()])
