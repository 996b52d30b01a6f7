"""Near-duplicate documents by weighted minwise hashing of word runs.

A text is the multiset of its runs of five words. Each run has Poisson
processes over its count, one per doubling of it, whose points fall on the
signature's registers; a register keeps the earliest point below the count.
Two texts agree in a register with a probability equal to their weighted
Jaccard similarity. Bands of registers propose pairs, and the texts of the
proposed pairs are then compared run by run.

Pairs within a group of copies are never listed: equal texts are reduced to
one, the members of a band are first compared with one hub, and only members
that end up in different groups are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched, connected_components, stored
from cartwheel.llm.words import Words, chunks, mix

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 7
REGISTERS = BANDS * ROWS
#: Four bits of each of the first 192 registers, as 12 longs. Texts at the
#: similarity limit differ in 36 of them on average, with a deviation of 5.4.
SKETCH_LONGS = 12
#: Most differences of likely pairs. They are compared before the others, as
#: each link found makes other pairs needless.
LIKELY = 39
#: Longs of a text's parity sketch: a bit for each of 1024 classes of runs, set
#: if the text has an odd number of runs in it. Texts differ in at least as many
#: runs as their sketches do in bits, which rules out pairs without a doubt.
PARITY_LONGS = 16
#: Runs of texts that a task remembers while it compares pairs.
REMEMBERED_RUNS = 2_000_000


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64 random bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(text_of: np.ndarray, value: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` weighted sets given as (text, run hash, count), one row per text.

    Level 0 of a run covers counts up to 1 and level k those from 2^(k-1) to
    2^k. A level's points come at a rate equal to the counts it covers, each
    at a random count, and matter only below the run's own. A higher count
    thus adds points and never moves those of a lower one.
    """
    owner, seed, limit = [text_of], [mix(value)], [count]
    low, width = [np.zeros(len(value))], [np.ones(len(value))]
    level = 1
    while len(more := np.flatnonzero(count > 1 << (level - 1))):
        owner.append(text_of[more])
        seed.append(mix(value[more] + np.uint64(level)))
        low.append(np.full(len(more), float(1 << (level - 1))))
        width.append(np.full(len(more), float(1 << (level - 1))))
        limit.append(count[more])
        level += 1
    owner, seed, low, width, limit = map(np.concatenate, (owner, seed, low, width, limit))
    registers = np.full(n * REGISTERS, np.inf)
    time = np.zeros(len(owner))
    while len(owner):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_unit(seed)) / width
        place = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
        at = owner * REGISTERS + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
        below = low + width * ((place >> np.uint64(32)).astype(np.float64) / (1 << 32)) < limit
        np.minimum.at(registers, at[below], time[below])
        # A process is over once it is later than every register of its text.
        latest = registers.reshape(n, REGISTERS).max(axis=1)
        on = time < latest[owner]
        owner, seed, low, width, limit, time = (x[on] for x in (owner, seed, low, width, limit, time))
    return registers.reshape(n, REGISTERS)


def _weighted_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct run of each text."""
    at, value = words.windows(RUN, whole_if_shorter=True)
    text = words.text[at]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], value[first], np.diff(np.append(first, len(value)))


def parities(text_of: np.ndarray, value: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """Parity sketch of ``n`` weighted sets given as (text, run hash, count), one row per text."""
    bits = 64 * PARITY_LONGS
    place = text_of * bits + (value % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place[count % 2 == 1], minlength=n * bits) % 2 == 1
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)


@batched("bands array<long>, sketch array<long>, parity array<long>, runs long")
def _signature(texts: pd.Series) -> pd.DataFrame:
    """Band keys, sketches and number of runs of each text; the first are null for one without words."""
    bands, sketches, parity, runs = [], [], [], []
    for _, held in chunks(texts):
        words = Words(held)
        text, value, count = _weighted_runs(words)
        times = signatures(text, value, count, len(held))
        # Rounded, so that processors whose logarithms differ in the last bit agree.
        marks = mix(times.astype(np.float32).view(np.uint32).astype(np.uint64))
        key = np.zeros((len(held), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            key = mix(key ^ marks[:, row::ROWS])
        nibbles = (marks[:, : 16 * SKETCH_LONGS] & np.uint64(15)).reshape(-1, SKETCH_LONGS, 16)
        bits = (nibbles << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
        some = words.counts > 0
        bands += [k if s else None for k, s in zip(key.view(np.int64), some)]
        sketches += [b if s else None for b, s in zip(bits.view(np.int64), some)]
        parity += list(parities(text, value, count, len(held)))
        runs.append(np.bincount(text, count, len(held)).astype(np.int64))
    return pd.DataFrame({"bands": pd.Series(bands, dtype=object),
                         "sketch": pd.Series(sketches, dtype=object),
                         "parity": pd.Series(parity, dtype=object),
                         "runs": np.concatenate([np.zeros(0, np.int64), *runs])})


def _runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    _, value, count = _weighted_runs(Words([(text or "").encode()]))
    return value, count


@batched("double")
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of the texts' runs of five words; 0 where one has no words.

    The partners of one text are compared with it together.
    """
    known: dict = {}
    held = 0
    found = np.zeros(len(a))
    a = a.reset_index(drop=True)
    for right, at in a.groupby(b.to_numpy(), dropna=False).indices.items():
        value, count = _runs(right if isinstance(right, str) else None)
        if not len(value):
            continue
        for i in range(0, len(at), 256):
            some = at[i: i + 256]
            lefts = []
            for text in a[some]:
                if text not in known:
                    if held > REMEMBERED_RUNS:
                        known.clear()
                        held = 0
                    known[text] = _runs(text)
                    held += len(known[text][0])
                lefts.append(known[text])
            values = np.concatenate([v for v, _ in lefts])
            counts = np.concatenate([n for _, n in lefts])
            pair = np.repeat(np.arange(len(some)), [len(v) for v, _ in lefts])
            place = np.minimum(np.searchsorted(value, values), len(value) - 1)
            both = np.where(value[place] == values, np.minimum(count[place], counts), 0)
            both = np.bincount(pair, both, len(some))
            found[some] = both / (np.bincount(pair, counts, len(some)) + count.sum() - both)
    return pd.Series(found)


def _alike(a: str, b: str, most: int) -> Column:
    """Whether two sketches differ in at most ``most`` registers."""
    differing = F.lit(0)
    for i in range(SKETCH_LONGS):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return differing <= most


def _may_reach(min_similarity: float) -> Column:
    """False only for pairs whose parity sketches prove a similarity under ``min_similarity``."""
    differing = sum(
        (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_LONGS)),
        F.lit(0),
    )
    most = (1 - min_similarity) / (1 + min_similarity)
    return differing <= (F.col("runs") + F.col("b_runs")) * most + 1e-6


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_similarity: float = SIMILARITY
) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns ``doc_id, group_id, kept``: the group's smallest id, and whether
    the row is the one that stays. Groups are the connected components of
    links between texts of at least ``min_similarity``. Texts of fewer than
    five words are one run. Null texts and texts without words are like
    nothing else and stay. Rows with the same id count as one document that
    has all their texts, and stay or go together; rows with a null id stay.
    An empty table gives an empty result.
    """
    signed = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.md5(F.col(text)).alias("digest"),
                    _signature(F.col(text)).alias("s"))
        .select("doc_id", "digest", "s.*")
    )
    with_words = signed.where("bands IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(with_words.groupBy("digest").agg(F.min("doc_id").alias("rep")))
    reps = with_words.join(classes.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi")
    bands = stored(reps.select(F.explode("bands").alias("band"), F.col("doc_id").alias("rep")))
    known_runs = stored(reps.select(F.col("doc_id").alias("rep"), "sketch", "parity", "runs"))
    # Only texts that share a band can be alike, so the others go no further.
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"))
    # A text that others were copied from shares bands with more texts than
    # its copies do, and is the best one to compare them with.
    fame = stored(members.groupBy("rep").agg(F.sum("n").alias("fame")))
    hubs = stored(
        members.join(fame, "rep")
        .groupBy("band").agg(F.max(F.struct("fame", (-F.col("rep")).alias("id"))).alias("top"))
        .select("band", (-F.col("top.id")).alias("hub"))
    )
    hub_runs = known_runs.drop("sketch").withColumnsRenamed({"rep": "hub", "parity": "b_parity", "runs": "b_runs"})
    # The plan is the same at every size: texts are dealt by id once, and only those compared stay.
    texts = stored(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .join(fame.hint("merge"), F.col("id") == F.col("rep"), "left_semi")
    )
    pairs = (
        members.join(hubs, "band").where("rep <> hub").select("rep", "hub").distinct()
        .join(known_runs, "rep").join(hub_runs, "hub").where(_may_reach(min_similarity))
        .select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    )
    links = _verified(pairs, texts, min_similarity)
    groups = connected_components(links)

    # Members of one band that are not in one group yet may still be alike.
    for likely in (True, False):
        rest = _apart(members, known_runs, groups, likely, min_similarity)
        more = _verified(
            rest.join(links, ["a", "b"], "left_anti"),
            texts, min_similarity,
        )
        if not more.isEmpty():
            links = stored(links.union(more))
            groups = connected_components(links)
    labels = stored(
        classes.join(groups, F.col("rep") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "rep").alias("component"))
    )
    return signed.join(labels, "digest", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _apart(
    members: DataFrame, known_runs: DataFrame, groups: DataFrame, likely: bool, min_similarity: float
) -> DataFrame:
    """Pairs ``a, b`` in one band but in different groups that may be alike.

    These are the pairs whose parity sketches leave a similarity of
    ``min_similarity`` possible: the ``likely`` ones by their sketches, or the others.
    """
    alike = _alike("sketch", "b_sketch", LIKELY)
    placed = stored(
        members.join(groups, F.col("rep") == F.col("node"), "left")
        .select("band", "rep", F.coalesce("component", "rep").alias("component"))
    )
    mixed = stored(
        placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("band")
    )
    split = stored(placed.join(mixed, "band", "left_semi").join(known_runs, "rep"))
    other = split.select(F.col("band").alias("b_band"), F.col("rep").alias("b"),
                         F.col("sketch").alias("b_sketch"), F.col("component").alias("b_component"),
                         F.col("parity").alias("b_parity"), F.col("runs").alias("b_runs"))
    return split.join(
        other,
        (F.col("band") == F.col("b_band")) & (F.col("rep") > F.col("b"))
        & (F.col("component") != F.col("b_component")) & (alike if likely else ~alike)
        & _may_reach(min_similarity),
    ).select(F.col("rep").alias("a"), "b").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are alike; each text is read once per pair it is in."""
    pairs = stored(pairs)
    left = texts.withColumnsRenamed({"id": "a", "text": "a_text"})
    right = texts.withColumnsRenamed({"id": "b", "text": "b_text"})
    return stored(
        pairs.join(left, "a").join(right, "b")
        .where(similarity("a_text", "b_text") >= min_similarity).select("a", "b").distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_similarity: float = SIMILARITY
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates left, all columns as they were."""
    groups = near_duplicate_groups(docs, doc_id, text, min_similarity)
    gone = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("__gone")))
    return docs.join(gone, docs[doc_id] == gone["__gone"], "left_anti").select(
        *[docs[f"`{c}`"] for c in docs.columns]
    )
