"""Removal of lines that many documents share, such as menus, licences and notices.

Lines are compared by a key: the line without white space at its ends and
with A-Z in lower case. Documents are counted per key, and every line whose
key is in too many documents is dropped from all of them.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched, stored

MIN_DOCUMENTS = 10


def _lines(text) -> tuple[list[bytes], list[bytes]]:
    """A text's lines and their keys; bytes' own strip and lower touch only ASCII."""
    data = text.encode() if isinstance(text, str) else b""
    return data.split(b"\n"), [k.strip() for k in data.lower().split(b"\n")]


def _hash(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


@batched("array<binary>")
def _distinct_keys(texts: pd.Series) -> pd.Series:
    """128-bit hashes of a text's non-empty line keys, each once."""
    return pd.Series([[_hash(k) for k in set(_lines(t)[1]) if k] for t in texts], dtype=object)


@batched("text string, n_lines long, n_dropped long")
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, dropped):
        lines, keys = _lines(text)
        kept = lines
        if gone is not None and len(gone):
            gone = set(gone)
            kept = [x for x, k in zip(lines, keys) if not k or _hash(k) not in gone]
        rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_common_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with the lines gone that at least ``min_documents`` rows share.

    All columns stay; ``text`` holds the lines left, joined by line feeds, and
    ``n_lines`` (before) and ``n_dropped`` are added under those names in the
    struct column ``line_dedup``. A null text counts as one empty line and
    becomes an empty text; empty lines are never dropped. Each row counts as a
    document of its own, also where ids or whole rows repeat.
    """
    # Rows are told apart by id and text, so repeated or null ids do no harm;
    # equal rows share a key and lose the same lines.
    keyed = docs.withColumn("__row", F.xxhash64(F.col(doc_id), F.col(text), F.length(text)))
    lines = keyed.select("__row", F.explode(_distinct_keys(F.col(text))).alias("__key"))
    common = stored(
        lines.groupBy("__key").count().where(F.col("count") >= min_documents).select("__key")
    )
    hits = stored(
        lines.join(common, "__key", "left_semi")
        .groupBy("__row").agg(F.collect_set("__key").alias("__gone"))
    )
    # The plan is the same at every size: the texts are dealt by row, not the hits sent to all.
    found = keyed.join(hits.hint("merge"), "__row", "left").withColumn(
        "line_dedup", _without(F.col(text), F.col("__gone"))
    )
    return found.select(
        *[F.col("line_dedup.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.struct("line_dedup.n_lines", "line_dedup.n_dropped").alias("line_dedup"),
    )
