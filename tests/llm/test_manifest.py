"""The manifest against a plain Python version of the tree.

All texts are made up for the tests.
"""

import hashlib

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.merkle import FANOUT, FIELDS, fold, merkle_manifest, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, `a.b` string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The root above ``nodes`` and each node's siblings, level by level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at - at % FANOUT
            paths[leaf] += [n for i, n in enumerate(nodes[first:first + FANOUT], first) if i != at]
        nodes = [sha(*nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        above = [at // FANOUT for at in above]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted(groups[name]) for name in names]
    grown = [grow([leaf for _, _, leaf in tree]) for tree in trees]
    root, tops = grow([subroot for subroot, _ in grown])
    return sorted(
        (doc_id or -1, leaf, subroot, root, sha(*path, *top))
        for tree, (subroot, paths), top in zip(trees, grown, tops)
        for (_, doc_id, leaf), path in zip(tree, paths))


@pytest.mark.parametrize("sizes", [[1], [2, 1], [16, 17, 1], [300, 1, 33], [1] * 20])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [
        (i * 7 % 1009, None if g == 0 else f"s{g}é", "en" if i % 3 else None, i, f"text {i}" * (i % 4), 1, "x")
        for g, size in enumerate(sizes) for i in range(g * 1000, g * 1000 + size)]
    rows += [rows[0], (5000, "s1é", None, None, None, 2, "y"), (5001, "s1é", "", 0, "long " * 20_000, 2, "y")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), keep=("a.b", "tree"))
    got = found.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")),
                       (fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"), "tree").collect()
    assert sorted((r.doc_id or -1, *r[1:5]) for r in got) == expected(rows)
    assert all(r.ok for r in got)
    assert sum(r.tree == 2 for r in got) == 2


def test_an_altered_leaf_misses_the_root(spark):
    rows = [(i, f"s{i % 3}", "en", 1, f"t{i}", 1, "x") for i in range(50)]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA))
    assert found.where(fold(F.sha2(F.col("leaf"), 256), F.col("path")) == F.col("root")).count() == 0


def test_rows_with_null_ids_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None, None)] * 2 + [(1, None, "en", 1, "a", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest(docs, FIELDS).collect()
    assert len(found) == 3 and len({r.root for r in found}) == 1 and len({r.leaf for r in found}) == 2
    assert merkle_manifest(docs.where("false")).collect() == []
