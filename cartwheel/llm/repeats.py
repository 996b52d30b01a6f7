"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it also starts anywhere else. The
starts in a text are dealt into short runs by an anchor, the place of the least
hash among the next ``REACH`` bytes, which equal strings have in common. All
strings of a run hold the same core, the bytes after the anchor that fit into
each of them, so only runs whose core is found twice matter.

Runs that are equal as a whole repeat in all their strings. Where runs share a
core but differ around it, their bytes on both sides go into a suffix array,
with the core as one symbol: strings that are equal are neighbours there. A
core with very many different runs is spread over several arrays, and Spark
brings together what each of them leaves open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.suffixes import suffix_order
from cartwheel.llm.tables import batched, stored
from cartwheel.llm.words import chunks, mix

LENGTH = 400
#: Bytes in which a string's anchor is looked for. A power of two.
REACH = 64
#: Symbols in a suffix array, and different runs of one core in it, which bound a task's memory.
ARRAY_SYMBOLS, ARRAY_RUNS = 200_000, 1000
_BASE = 0x9E3779B97F4A7C15
_RUN_SCHEMA = "row long, at int, strings int, before int, core long, whole long"


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, np.uint64(base))
    powers[0] = 1
    return np.cumprod(powers, out=powers)


class _Hashes:
    """Hashes of any stretches of ``data``."""

    def __init__(self, data: np.ndarray):
        bits = len(data).bit_length()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(_BASE, bits)[: len(data)], out=self._sums[1:])
        self._inverse = _powers(pow(_BASE, -1, 1 << 64), bits)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])


def anchored_runs(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of starts that share an anchor, over all ``texts``.

    ``text`` and ``at`` tell where a run starts, ``strings`` how many strings
    of ``length`` start in it, ``before`` how far behind its start the anchor
    is. ``core`` hashes what all its strings share, ``whole`` all they cover.
    """
    joined = b"".join(texts)
    n = len(joined)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    # Hashes of eight bytes from each place on, with the place itself in the lower half.
    eight = np.ndarray(n, "<u8", joined + bytes(REACH + 8), strides=(1,))
    least = (eight * np.uint64(_BASE)) & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
    step = 1
    while step < REACH:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(n, bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[first[sizes > 0]] = True
    at = np.flatnonzero(new)
    text = np.searchsorted(first, at, "right") - 1
    stop = np.minimum(np.append(at[1:], n), (first + sizes)[text] - length + 1)
    some = stop > at
    at, text, stop = at[some], text[some], stop[some]
    anchor, strings = anchor[at], stop - at
    hashes = _Hashes(np.frombuffer(joined, np.uint8))
    shape = mix(((anchor - at) << 32 | strings).astype(np.uint64))
    return {
        "text": text, "at": at - first[text], "strings": strings, "before": anchor - at,
        "core": hashes.between(anchor, anchor + length - REACH + 1),
        "whole": hashes.between(at, stop - 1 + length) ^ shape,
    }


def _runs(rows: DataFrame, length: int) -> DataFrame:
    schema = pa.schema([
        ("row", pa.int64()), ("at", pa.int32()), ("strings", pa.int32()), ("before", pa.int32()),
        ("core", pa.int64()), ("whole", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch["row"].to_numpy()
            for start, held in chunks(batch["text"].to_pylist()):
                found = anchored_runs(held, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row[start + found["text"]]),
                    *(pa.array(found[c].astype(np.int32)) for c in ("at", "strings", "before")),
                    *(pa.array(found[c].view(np.int64)) for c in ("core", "whole"))], schema=schema)

    return rows.mapInArrow(find, _RUN_SCHEMA)


def repeated_strings(sides: list[bytes], before: np.ndarray, core: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which strings of some runs are equal to others, by a suffix array.

    Each run is given as the bytes ``before`` its core and after it, and its
    core's number. Returns the run and start of every string and the number of
    its class of equal strings; a string is ``REACH`` symbols long.
    """
    sizes = np.fromiter(map(len, sides), np.int64, len(sides)) + 2  # a core and an end for each
    first = np.cumsum(sizes) - sizes
    symbols = np.ones(sizes.sum() + 1, np.int64)
    symbols[-1] = 0
    places = np.arange(len(symbols) - 1) - np.repeat(first, sizes)
    edge = np.repeat(before, sizes)
    symbols[:-1][(places != edge) & (places < np.repeat(sizes, sizes) - 1)] = (
        np.frombuffer(b"".join(sides), np.uint8) + np.int64(2))
    symbols[first + before] = core + 258
    order = np.array(suffix_order(symbols.tolist()))
    # A string fits in if it ends before the end of its run.
    fits = np.zeros(len(symbols), bool)
    fits[:-1] = places + REACH < np.repeat(sizes, sizes)
    order = order[fits[order]]
    views = np.lib.stride_tricks.sliding_window_view(symbols, REACH)
    other = np.ones(len(order), bool)
    for i in range(1, len(order), 20_000):
        j = min(i + 20_000, len(order))
        other[i:j] = (views[order[i:j]] != views[order[i - 1: j - 1]]).any(axis=1)
    run = np.searchsorted(first, order, "right") - 1
    return run, order - first[run], np.cumsum(other) - 1


_FOUND_SCHEMA = "row long, at int, strings int, core long, key binary, open boolean"


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings of runs that share cores; the runs of one array come in a row."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        size = held["sides"].str.len().cumsum().to_numpy()
        while len(held) and size[-1] > ARRAY_SYMBOLS:
            # The last array may go on in the next batch.
            changes = (held["core"].diff() != 0) | (held["array"].diff() != 0)
            ends = np.flatnonzero(changes.to_numpy())[1:]
            if not len(ends):
                break
            cut = ends[max(np.searchsorted(size[ends - 1], ARRAY_SYMBOLS, "right") - 1, 0)]
            yield _judged(held.iloc[:cut])
            held = held.iloc[cut:].reset_index(drop=True)
            size = size[cut:] - size[cut - 1]
    if held is not None and len(held):
        yield _judged(held)


def _judged(runs: pd.DataFrame) -> pd.DataFrame:
    """Stretches of repeated strings in ``runs``, and what is left to compare.

    The former have no ``key``. Of a core that is spread over several arrays,
    each different string also comes once with a key, and is ``open`` if it was
    found only once here.
    """
    row, at, copies, before = (runs[c].to_numpy() for c in ("row", "at", "copies", "before"))
    sides, core = runs["sides"].tolist(), runs["core"].to_numpy()
    run, start, kind = repeated_strings(sides, before, np.unique(core, return_inverse=True)[1])
    again = np.bincount(kind, copies[run])[kind] > 1
    # Runs with copies are known to repeat.
    known = np.flatnonzero(again & (copies[run] == 1))
    known = known[np.lexsort((start[known], run[known]))]
    new = np.ones(len(known), bool)
    new[1:] = (np.diff(run[known]) != 0) | (np.diff(start[known]) != 1)
    first = np.flatnonzero(new)
    stretch = known[first]
    found = pd.DataFrame({
        "row": row[run[stretch]], "at": at[run[stretch]] + start[stretch],
        "strings": np.diff(np.append(first, len(known))), "core": core[run[stretch]], "key": None, "open": False})
    once = np.zeros(len(kind), bool)
    once[np.unique(kind, return_index=True)[1]] = True
    told = np.flatnonzero(once & (runs["arrays"].to_numpy()[run] > 1))
    if not len(told):
        return found
    # A string's bytes around the core, after how many of them come before it.
    keys = [
        xxhash.xxh3_128_digest(bytes([before[r] - s]) + sides[r][s: s + REACH - 1])
        for r, s in zip(run[told], start[told])]
    return pd.concat([found, pd.DataFrame({
        "row": row[run[told]], "at": at[run[told]] + start[told], "strings": 1, "core": core[run[told]],
        "key": keys, "open": ~again[told]})])


def _compared(mixed: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """Stretches ``row, at, strings`` of repeated strings in runs that share cores but differ."""
    kinds = stored(mixed.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "at", "strings", "before")).alias("one")))
    # Thousands of copies may hold the same run; a merge join lets Spark split them.
    copied = mixed.join(
        kinds.where("copies > 1").select("core", "whole").hint("merge"), ["core", "whole"], "left_semi")
    arrays = kinds.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / ARRAY_RUNS).cast("int").alias("arrays"))
    wanted = kinds.join(arrays, "core").select(
        "core", "copies", "arrays", F.pmod("whole", "arrays").cast("int").alias("array"), "one.*")
    of_row = wanted.groupBy("row").agg(F.collect_list(F.struct(
        "at", "strings", "before", "core", "copies", "arrays", "array")).alias("runs"))
    core = length - REACH + 1
    piece = rows.join(of_row, "row").select(
        "row", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run")
    ).select("row", "run.*", F.concat(
        F.substring("data", F.col("run.at") + 1, F.col("run.before")),
        F.substring("data", F.col("run.at") + F.col("run.before") + core + 1,
                    F.col("run.strings") - 1 + length - core - F.col("run.before"))).alias("sides"))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = stored(
        piece.repartition(n, "core", "array").sortWithinPartitions("core", "array")
        .mapInPandas(_judge, _FOUND_SCHEMA))
    # At most one row per array a core is spread over.
    same = F.count(F.lit(1)).over(Window.partitionBy("core", "key"))
    left = judged.where("key IS NOT NULL").withColumn("same", same).where("open AND same > 1")
    columns = ["row", "at", "strings"]
    return copied.select(columns).union(judged.where("key IS NULL").select(columns)).union(left.select(columns))


@batched("n_bytes long, n_removed long, n_spans long, kept binary")
def _cut(texts: pd.Series, stretches: pd.Series, length: pd.Series) -> pd.DataFrame:
    """Each text's bytes without those of the repeated strings, given as (start, number of starts) in turn."""
    found = []
    for text, flat, size in zip(texts, stretches, length):
        data = text.encode() if isinstance(text, str) else b""
        if flat is None or not len(flat):
            found.append((len(data), 0, 0, data))
            continue
        start, strings = np.asarray(flat, np.int64).reshape(-1, 2).T
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + strings - 1 + size, -1)
        gone = np.cumsum(edges)[:-1] > 0
        spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        found.append((len(data), len(data) - len(kept), spans, kept))
    return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """Every text without the bytes that strings found twice in ``docs`` cover.

    A string is any ``length`` bytes (at least twice ``REACH``) of one text's
    UTF-8; it is repeated if an equal one starts anywhere else, in the same
    text or another, overlapping or not. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the bytes left,
    which may begin or end inside a character. A null text counts as empty.
    Each row is a text of its own, so repeated rows repeat each other, whatever
    their ids. An empty table gives an empty result.
    """
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH}")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        # Equal rows share a key, and lose the same bytes.
        F.xxhash64(F.col(doc_id), F.col(text), F.length(text)).alias("row"))
    long = rows.where(F.octet_length("text") >= length).select("row", "text")
    shared = stored(
        _runs(long, length).groupBy("core")
        .agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1").select("core", (F.col("low") < F.col("high")).alias("mixed")))
    found = stored(_runs(long, length).join(shared, "core"))
    compared = _compared(found.where("mixed"), long, length)
    stretches = (
        found.where("NOT mixed").select("row", "at", "strings").union(compared)
        .groupBy("row").agg(F.flatten(F.collect_list(F.array("at", "strings"))).alias("stretches")))
    return (
        rows.join(stored(stretches).hint("merge"), "row", "left")
        .select("doc_id", _cut("text", "stretches", F.lit(length)).alias("cut")).select("doc_id", "cut.*")
    )
