"""Quality rules on documents and on the hosts they come from.

Every text is measured once. A document fails by itself when it is too short
or repeats too many of its words. Many symbols or repeated lines do not condemn
a single document, but they count against its host: documents that break any
of the rules are added up by host, each host's rate is drawn towards the usual
one by a beta prior fitted to all hosts, and a host whose rate stays far above
the usual one is dropped with all its documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched, stored
from cartwheel.llm.words import Words, chunks, mix

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: More symbols than this per hundred words count against a host.
MAX_SYMBOL_PERCENT = 10
#: More repeated lines than this per hundred words count against a host.
MAX_REPEATED_LINE_PERCENT = 5
#: A host is dropped when its rate lies over this part of the way from the usual rate to 1.
MAX_HOST_EXCESS = 0.5
#: The prior weighs at least and at most so many documents.
PRIOR_DOCUMENTS = (5.0, 50.0)
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\f"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: Words, n_texts: int) -> np.ndarray:
    """Per text: words inside a window of WINDOW words that the text holds twice or more."""
    at, value = words.windows(WINDOW)
    if not len(at):
        return np.zeros(n_texts, np.int64)
    key = mix(value ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + WINDOW, -1)
    return np.bincount(words.text[np.cumsum(cover[:-1]) > 0], minlength=n_texts)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@batched(MEASURES)
def _measure(texts: pd.Series) -> pd.DataFrame:
    parts = []
    for _, held in chunks(texts):
        words = Words(held)
        parts.append(pd.DataFrame({
            "n_words": words.counts,
            # Characters are the bytes that do not continue one.
            "word_chars": [len(t.translate(None, _SPACE).decode()) for t in held],
            "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in held],
            "n_dup_lines": [_repeated_lines(t) for t in held],
            "n_repeat_words": _repeated_words(words, len(held)),
        }))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
        {c: pd.Series(dtype="int64") for c in
         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")})


def measures(text: Column) -> Column:
    """Struct of a text's word and repetition counts; a null text counts as empty."""
    return _measure(text)


def base_failed(m: Column) -> Column:
    """Whether a text with measures ``m`` is too short or repeats too many of its words."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]
    )


def breaks_rule(m: Column) -> Column:
    """Whether a text with measures ``m`` breaks any rule that counts against its host."""
    return (
        base_failed(m)
        | (100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["n_words"])
        | (100 * m["n_dup_lines"] > MAX_REPEATED_LINE_PERCENT * m["n_words"])
    )


def _prior_documents(mean: float, spread: float, noise: float) -> float:
    """How many documents the prior weighs, given the variance of the hosts' rates.

    Rates of hosts that fail alike still differ by chance, the more the fewer
    documents they have; ``noise`` is the mean of one over a host's documents.
    What differs beyond that is the correlation within hosts.
    """
    least, most = PRIOR_DOCUMENTS
    chance = mean * (1 - mean)
    if not chance or noise >= 1:
        return most
    within = (spread / chance - noise) / (1 - noise)
    return min(most, max(least, 1 / within - 1)) if within > 0 else most


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate and verdict of every host in ``judged``.

    Returns ``host, n_documents, n_failed, failure_rate, host_kept``. The
    rate is the mean of the beta distribution that follows from the host's
    own counts and a prior fitted to all hosts, so a few failures do not
    condemn a small host. A null host is a host of its own.
    """
    hosts = stored(
        judged.groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("n_documents"),
            F.sum(F.col(failed).cast("long")).alias("n_failed"),
        )
    )
    seen = hosts.agg(
        (F.sum("n_failed") / F.sum("n_documents")).alias("mean"),
        F.var_pop(F.col("n_failed") / F.col("n_documents")).alias("spread"),
        F.avg(1 / F.col("n_documents")).alias("noise"),
    ).first()
    mean = seen["mean"] or 0.0
    weight = _prior_documents(mean, seen["spread"] or 0.0, seen["noise"] or 0.0)
    return hosts.withColumn(
        "failure_rate",
        (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_documents") + F.lit(weight)),
    ).withColumn("host_kept", F.col("failure_rate") <= mean + MAX_HOST_EXCESS * (1 - mean))


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns ``doc_id``, the measures, ``base_failed``, ``host_kept`` and
    ``kept``. One row comes out per row that goes in, repeated ids and null
    ids included; a null text counts as empty and fails; an empty table gives
    an empty result. Other columns of ``docs`` are not read.
    """
    found = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("from_host"),
                    measures(F.col(text)).alias("m"))
        .select("doc_id", "from_host", "m.*", base_failed(F.col("m")).alias("base_failed"),
                breaks_rule(F.col("m")).alias("breaks_rule"))
    )
    verdicts = stored(host_verdicts(found, "from_host", "breaks_rule"))
    return (
        found.join(verdicts, F.col("from_host").eqNullSafe(F.col("host")), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "host_kept",
                (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns as they were.

    Null, empty and short texts fail. Texts are measured again for the final
    filter, which costs less than moving them to a table of verdicts.
    """
    judged = docs.select(
        F.col(host).alias("from_host"), measures(F.col(text)).alias("m")
    ).select("from_host", breaks_rule(F.col("m")).alias("breaks_rule"))
    dropped = stored(
        host_verdicts(judged, "from_host", "breaks_rule").where(~F.col("host_kept"))
        .select(F.col("host").alias("__dropped_host"))
    )
    good = docs.where(~base_failed(measures(F.col(text))))
    return good.join(
        dropped, good[host].eqNullSafe(dropped["__dropped_host"]), "left_anti"
    ).select(*[good[f"`{c}`"] for c in docs.columns])
