"""A manifest of hash trees that proves which rows a dataset holds.

Every row is a leaf. The leaves of a group, in the order of their ids, are
hashed together sixteen at a time until one digest is left, and the groups'
digests are hashed together in the same way to the root. A row's path, the
digests of its siblings on the way up, lets anyone who knows the root check
that row alone.

A level is one equijoin: the first node of each run computes the indices of
its siblings, meets them by index, and emits the parent. Paths are then handed
down from the root, run by run, so no row's path is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numbering import number_rows
from cartwheel.llm.tables import stored

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Hex SHA-256 of the siblings on ``path``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _climb(nodes: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, from the leaves up, and the ``tree, digest`` of every root.

    ``nodes`` has ``tree, at, width, digest, row``: the place of a node in its
    level, which is ``width`` nodes wide. ``row`` is what a leaf carries along.
    """
    runs, roots = [], nodes.where("width = 1").select("tree", "digest")
    while widest > 1:
        siblings = nodes.where((F.col("at") % FANOUT == 0) & (F.col("width") > 1)).select(
            "tree", "width", F.col("at").alias("first"),
            F.explode(F.sequence("at", F.least(F.col("at") + FANOUT, F.col("width")) - 1)).alias("at"))
        runs.append(stored(
            siblings.join(nodes.select("tree", "at", "digest", "row"), ["tree", "at"])
            .groupBy("tree", (F.col("first") / FANOUT).cast("long").alias("at"),
                     F.ceil(F.col("width") / FANOUT).alias("width"))
            # At most ``FANOUT`` nodes.
            .agg(F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), "digest", "row")))
                 .alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256))
        ))
        nodes = runs[-1].select("tree", "at", "width", "digest", F.lit(None).alias("row"))
        roots = roots.union(nodes.where("width = 1").select("tree", "digest"))
        widest = -(-widest // FANOUT)
    return runs, roots


def _descend(runs: list[DataFrame], nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``tree, at, digest, row, subroot, path`` of every leaf, given ``tree, subroot, path`` of every root."""
    found = None
    for level in reversed(range(-1, len(runs))):
        here = runs[level] if level >= 0 else nodes
        # A tree's root is the one node of the level that is a single node wide.
        columns = ["tree", "at", "digest", *(["row"] if level < 0 else []), "subroot", "path"]
        roots = here.where("width = 1").join(tops, "tree").select(columns)
        if found is None:
            found = roots
            continue
        digests = F.col("children.digest")
        place = F.col("slot")
        step = F.struct(
            F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
            F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("after"))
        below = (
            runs[level + 1].select("tree", "at", "children")
            .join(found.select("tree", "at", "subroot", "path"), ["tree", "at"])
            .select("tree", "subroot", "path", "children", F.posexplode("children").alias("slot", "child"))
            .select("tree", F.col("child.place").alias("at"), F.col("child.digest").alias("digest"),
                    F.col("child.row").alias("row"), "subroot",
                    F.concat(F.array(step), "path").cast(_STEPS).alias("path"))
        )
        found = below.select(columns).union(roots)
    return found


def merkle_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, doc_id: str = "doc_id", group: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Leaf, group digest, root and path of every row of ``docs``.

    Returns ``doc_id, leaf, subroot, root, path`` and the columns of ``keep``.
    ``fields`` are hashed into the leaf, and no other column counts. ``path``
    lists the siblings before and after the row's own node on each level. Rows
    of one group are ordered by id, nulls first, then by leaf, so repeated rows
    are leaves of their own side by side. A null group comes first. An empty
    table gives an empty result.
    """
    leaves = docs.select(
        F.col(group).alias("group"), F.col(doc_id).alias("id"),
        row_digest(*[F.col(f"`{f}`") for f in fields]).alias("digest"),
        F.struct(F.col(doc_id).alias("doc_id"), *[F.col(f"`{c}`") for c in keep]).alias("row"))
    numbered = stored(number_rows(leaves, ["group", "id", "digest"], "n"))
    groups = stored(number_rows(
        numbered.groupBy("group").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("width")),
        ["group"], "tree"))
    nodes = numbered.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    nodes = stored(nodes.select("tree", (F.col("n") - F.col("first")).alias("at"), "width", "digest", "row"))
    count, widest = groups.agg(F.count(F.lit(1)), F.max("width")).first()
    runs, roots = _climb(nodes, widest or 0)

    top = stored(roots.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(count).alias("width"), "digest",
        F.lit(None).alias("row")))
    top_runs, whole = _climb(top, count)
    root = whole.first()
    ends = whole.select("tree", F.col("digest").alias("subroot"), F.array().cast(_STEPS).alias("path"))
    tops = stored(_descend(top_runs, top, ends).select(
        (F.col("at") + 1).alias("tree"), F.col("digest").alias("subroot"), "path"))
    return _descend(runs, nodes, tops).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"), "path",
        *[F.col(f"row.`{c}`") for c in keep])
