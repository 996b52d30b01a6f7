"""Groups of vectors that point almost the same way, found block by block.

Unit vectors are rotated and cut into ``BLOCKS`` blocks of coordinates. If two
vectors are within a squared distance of each other, then in at least one block
they are within that block's proportional part of it. Each block is joined on
the range of its first coordinate, and pairs that meet a block's part are
compared exactly on all coordinates. Equal vectors are compared as one, with
their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched, connected_components, stored

MIN_COSINE = 0.95
BLOCKS = 4
#: Vectors on one side of a tile, the unit of work in a range; larger ranges are cut into several tiles.
TILE = 8192
#: Vectors of a tile that are compared with the others at a time, which bounds a task's memory.
STRIP = 256
#: Above the rounding errors of single precision.
_SLACK = 1e-5


def _rotation(size: int) -> np.ndarray:
    """The same random rotation of ``size`` coordinates in every task."""
    return np.linalg.qr(np.random.default_rng(20240229).normal(size=(size, size)))[0]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _starts(size: int) -> list[int]:
    """First coordinate of each block; short vectors have empty blocks at the end."""
    return [min(size, math.ceil(size / BLOCKS) * b) for b in range(BLOCKS + 1)]


def _part(size: int, min_cosine: float) -> float:
    """Squared distance that linked vectors of ``size`` coordinates keep to in at least one block."""
    filled = sum(s < size for s in _starts(size)[:-1])
    return (2 - 2 * min_cosine) / filled


@batched("binary")
def _packed(vectors: pd.Series) -> pd.Series:
    """A vector's components as bytes; null where it can't have a direction."""
    packed = []
    for v in vectors:
        x = None if v is None else np.asarray(v, np.float64)
        usable = x is not None and len(x) and np.isfinite(x).all() and x.any()
        packed.append(x.tobytes() if usable else None)
    return pd.Series(packed, dtype=object)


def _slab_finder(min_cosine: float):
    @batched("array<int>")
    def slabs(vectors: pd.Series) -> pd.Series:
        """Per block, the number of the range that the block's first coordinate is in."""
        found: list = [None] * len(vectors)
        for size, same in vectors.reset_index(drop=True).groupby(vectors.str.len().to_numpy()):
            rows = _unit(np.frombuffer(b"".join(same), np.float64).reshape(len(same), -1))
            # Two vectors at the limit differ by at most this much in some block.
            width = math.sqrt(_part(size // 8, min_cosine)) + _SLACK
            firsts = [s for s in _starts(size // 8)[:-1] if s < size // 8]
            slab = np.floor(rows @ _rotation(size // 8)[:, firsts] / width).astype(np.int32)
            for i, s in zip(same.index, slab):
                found[i] = s
        return pd.Series(found, dtype=object)

    return slabs


def _tile_finder(pieces: dict[tuple[int, int, int], int]):
    """``pieces``: into how many pieces each (vector size, block, slab) is cut."""

    @batched("array<string>")
    def tiles(ids: pd.Series, sizes: pd.Series, slabs: pd.Series) -> pd.Series:
        """The tiles a vector takes part in; L and R say on which side."""
        found = []
        for piece, size, own in zip(ids, sizes, slabs):
            names = []
            for block, slab in enumerate(own):
                n = pieces[size, block, slab]
                i = piece % n
                at = f"{size} {block} {slab}"
                names += [f"L{at} = {i} {j}" for j in range(i, n)]
                names += [f"R{at} = {j} {i}" for j in range(i)]
                names += [f"L{at} + {i} {j}" for j in range(pieces.get((size, block, slab + 1), 0))]
                below = pieces.get((size, block, slab - 1), 0)
                names += [f"R{size} {block} {slab - 1} + {j} {i}" for j in range(below)]
            found.append(names)
        return pd.Series(found, dtype=object)

    return tiles


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the least position in each one's group) once the groups of ``a`` and ``b`` are joined."""
    while True:
        low, high = np.sort([root[a], root[b]], axis=0)
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _tile_joiner(min_cosine: float):
    def join(tile: pd.DataFrame) -> pd.DataFrame:
        """Links of one tile that belong to its block: per vector their number and a smallest id."""
        tile = tile.sort_values("vec_id", ignore_index=True)
        size, block, _, kind, i, j = tile["tile"].iloc[0].split(" ")
        size, block = int(size), int(block)
        budget = _part(size, min_cosine) + _SLACK
        left = (tile["side"] == "L").to_numpy()
        ids, copies = tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
        rows = _unit(np.frombuffer(b"".join(tile["vector"]), np.float64).reshape(len(tile), -1))
        turned = rows @ _rotation(size)
        starts = _starts(size)
        part = turned[:, starts[block]: starts[block + 1]].astype(np.float32)
        norm = (part * part).sum(axis=1)
        own = np.flatnonzero(left)
        alone = kind == "=" and i == j
        other = own if alone else np.flatnonzero(~left)
        count, root = np.zeros(len(tile), np.int64), np.arange(len(tile))
        for at in range(0, len(own), STRIP):
            some = own[at: at + STRIP]
            apart = norm[some, None] + norm[other] - 2 * (part[some] @ part[other].T)
            a, b = np.nonzero(apart <= budget)
            a, b = some[a], other[b]
            if alone:
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 100_000):
                x, y = a[k: k + 100_000], b[k: k + 100_000]
                near = (rows[x] * rows[y]).sum(axis=1) >= min_cosine
                x, y = x[near], y[near]
                # A pair belongs to the block in which it is closest, so it counts once.
                gaps = (turned[x] - turned[y]) ** 2
                closest = np.argmin(
                    [gaps[:, s:e].sum(axis=1) if e > s else np.full(len(x), np.inf)
                     for s, e in zip(starts, starts[1:])], axis=0)
                x, y = x[closest == block], y[closest == block]
                np.add.at(count, x, copies[y])
                np.add.at(count, y, copies[x])
                root = _joined(root, x, y)
        some = count > 0
        return pd.DataFrame({"vec_id": ids[some], "n_links": count[some], "root": ids[root[some]]})

    return join


def link_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Direct links and group of every row of ``vectors``.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors
    have a cosine of at least ``min_cosine`` with it in double precision, the
    smallest id that links lead to, and whether that is its own. Vectors that
    are null, empty or zero or hold null or non-finite components link with
    nothing, and so do vectors of different sizes. Rows that repeat an id count as one
    vector, the least by its bytes; rows with a null id link with nothing. An
    empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        _packed(F.transform(F.col(embedding), lambda x: x.cast("double"))).alias("vector"),
    )
    single = stored(
        rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .withColumn("digest", F.unhex(F.sha2("vector", 256)))
    )
    # One row per different vector, under the least id that has it.
    placed = stored(
        single.groupBy("vector", "digest").agg(
            F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", (F.octet_length("vector") / 8).cast("int"))
        .withColumn("slabs", _slab_finder(min_cosine)("vector"))
    )
    # A unit vector's coordinates are in -1 to 1, so there are few slabs of each size.
    counts = placed.select("size", F.posexplode("slabs").alias("block", "slab")).groupBy(
        "size", "block", "slab").count().collect()
    pieces = {(r["size"], r["block"], r["slab"]): math.ceil(r["count"] / TILE) for r in counts}
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    tiles = placed.select(
        "vec_id", "vector", "copies", F.explode(_tile_finder(pieces)(piece, "size", "slabs")).alias("name")
    ).select("vec_id", "vector", "copies", F.substring("name", 1, 1).alias("side"),
             F.expr("substring(name, 2)").alias("tile"))
    found = stored(
        tiles.groupBy("tile")
        .applyInPandas(_tile_joiner(min_cosine), "vec_id long, n_links long, root long")
    )
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(
        found.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
    )
    linked = (
        placed.select("vec_id", "digest", "copies").join(links, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component"))
    )
    return (
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"))
        .join(single.select("vec_id", "digest").join(linked, "digest"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"),
                (F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))
    )
