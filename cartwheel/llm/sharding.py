"""Dealing documents into shards of nearly equal size, equal texts together.

Groups of equal texts are scheduled by longest processing time first: in
order of falling size, each goes to the shard that holds least so far. To
keep the schedule small at any number of documents, groups below a fixed
fraction of all bytes are first bundled by hash, so there are never more than
about twice ``BUNDLES`` items to place and none of them is large.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

#: Bundles of small groups; a group of over 1 / BUNDLES of all bytes is placed by itself.
BUNDLES = 10_000
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def document_size(text: Column) -> Column:
    """UTF-8 bytes of ``text`` (0 for null) plus what a document takes besides."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def schedule(items: list[tuple[str, int]], n_shards: int) -> list[tuple[str, int]]:
    """Place ``(item, size)`` longest first, each on the least loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = []
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(
    docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Shard and place within it of every row of ``docs``.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0 in
    each shard without gaps. Rows with equal texts share a shard, and a null
    text equals an empty one. Repeated rows get slots of their own. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = stored(
        docs.select(F.col(doc_id).alias("doc_id"), document_size(F.col(text)).alias("size"),
                    F.crc32(whole).alias("text_crc32"), F.md5(whole).alias("group"))
    )
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("string")
    groups = stored(sized.groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * BUNDLES > total
    items = (
        groups.groupBy(F.when(large, F.col("group")).otherwise(bundle).alias("item"))
        .agg(F.sum("size").alias("size"))
    )
    # At most 2 * BUNDLES items: fewer than BUNDLES groups can be large.
    placed = schedule([(r["item"], r["size"]) for r in items.collect()], n_shards)
    plan = spark.createDataFrame(placed, "item string, shard int")
    large_plan = F.broadcast(plan.where(F.length("item") == 32).withColumnsRenamed(
        {"item": "group", "shard": "own"}))
    bundle_plan = F.broadcast(plan.withColumnsRenamed({"item": "bundle", "shard": "shared"}))
    dealt = (
        sized.withColumn("bundle", bundle)
        .join(large_plan, "group", "left").join(bundle_plan, "bundle", "left")
        .withColumn("shard", F.coalesce("own", "shared"))
    )
    return _slots(dealt).select("doc_id", "size", "text_crc32", "shard", "slot")


def _slots(dealt: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, part by part, so that no task needs a whole shard."""
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(dealt.select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"),
    ))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        dealt.groupBy("shard", "part").count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return dealt.withColumn("place", inside).join(starts, ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1
    )
