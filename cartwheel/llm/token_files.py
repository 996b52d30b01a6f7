"""Token ids of a corpus in compact files, in the order of document ids.

Documents are ranged and sorted by id. Each task encodes its documents and
packs their ids by Simple-8b into chunks. A file is a Parquet file with one
row per chunk, so Spark's own committer makes a failed or repeated task leave
no trace, and any store that Spark reaches will do:

``part, chunk``     place of the chunk: parts and the chunks in them follow id order
``start``           ids in the part before the chunk
``doc_ids, sizes``  the chunk's documents and how many ids each has
``words``           64-bit little-endian words (see ``simple8b``)
``offsets, wide``   32-bit offsets of the blocks' first words; 64-bit escaped values
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.simple8b import pack, unpack
from cartwheel.llm.word_ids import WordIds

CHUNK_SCHEMA = (
    "part int, chunk int, start long, n_ids long, doc_ids array<long>, sizes array<long>, "
    "words binary, offsets binary, wide binary"
)
#: Texts that are encoded and packed together.
GROUP = 256
#: White space besides space and line feed.
_OTHER_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B)))
_RUNS = ("  ", " \n", "\n ", "\n\n")
#: New words that are encoded in one text.
JOINED = 1000
#: Letters of Latin scripts, which every Unicode version counts as such.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Words of such letters, numbers and signs, and the parts that byte-level BPE splits them into.
_LATIN = re.compile("[\n !-~\xa1-\u024f]*")
_PARTS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\n {_LETTERS}{_NUMBERS}]+|\n")
#: The character that stands for each byte in the tokenizer's vocabulary, but for tabs, which part words here.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
_HIDDEN = sorted({*range(256)} - {*_SHOWN})
_BYTE_CHARS = "".join(chr(b if b in _SHOWN or b == 9 else 256 + _HIDDEN.index(b)) for b in range(256))


class ByteLevelEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer file, by way of their words.

    Such tokenizers never join a word to the single space or line feed before
    the next, so words can be encoded once each. Texts with any other white
    space are encoded whole. Parts of Latin words go straight to the
    tokenizer's BPE model, once each too: its own splitting takes longer.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_feed = self._whole("\n")
        settings = json.loads(definition)
        splitter = settings.get("pre_tokenizer") or {}
        self._splits_alike = settings.get("normalizer") is None and splitter.get("type") == "ByteLevel" and (
            splitter.get("use_regex", True) and not splitter["add_prefix_space"])
        self._model = self._tokenizer.model
        self._parts = WordIds(self._encode_parts)
        self._known = WordIds(self._encode)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, or a line feed that they then start with."""
        sizes, found = zip(*(self._joined(words[i: i + JOINED]) for i in range(0, len(words), JOINED)))
        return np.concatenate(sizes), np.concatenate(found)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts of words, as the tokenizer splits them."""
        shown = codecs.charmap_decode("\t".join(parts).encode(), "strict", _BYTE_CHARS)[0].split("\t")
        found = [[t.id for t in self._model.tokenize(part)] for part in shown]
        return np.array([len(x) for x in found], np.int64), np.array([*chain.from_iterable(found)], np.uint32)

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, of one text with a line feed before each word, whose id tells the words apart."""
        text = "".join([w if w[0] == "\n" else "\n " + w for w in words])
        if len(self._line_feed) != 1 or any(s in text for s in self._special):
            # A special token would take the white space around it for a text's end.
            found = [self._whole(w if w[0] == "\n" else " " + w) for w in words]
            return np.array([len(x) for x in found], np.int64), np.concatenate(found)
        if self._splits_alike and _LATIN.fullmatch(text):
            parts = [_PARTS.findall(w if w[0] == "\n" else " " + w) for w in words]
            return self._parts.joined([*chain.from_iterable(parts)], [*map(len, parts)])
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        first = np.flatnonzero(ids == self._line_feed[0])
        added = np.array([w[0] != "\n" for w in words])
        return np.diff(first, append=len(ids)) - added, np.delete(ids, first[added])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # A line feed before the text lets its first word follow one; its id is cut off again.
        plain = [not self._has_runs(t) for t in texts]
        words = pc.split_pattern(
            pa.array(["\n" + t.replace("\n", " \n") for t, p in zip(texts, plain) if p], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        sizes, ids = self._known.joined(distinct, words.value_lengths().to_numpy(), coded.indices.to_numpy())
        stops = np.cumsum([0, *sizes])
        known = (ids[a:b] for a, b in zip(stops, stops[1:]))
        return [next(known)[1:] if p else self._whole(t) for t, p in zip(texts, plain)]

    @staticmethod
    def _has_runs(text: str) -> bool:
        """Whether white space other than single spaces and line feeds between words is in ``text``."""
        return (
            text[:1] in ("", " ", "\n") or text[-1] in " \n" or any(r in text for r in _RUNS)
            or any(c in text for c in _OTHER_SPACE)
        )


_ENCODERS: dict[int, ByteLevelEncoder] = {}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int,
    doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode every text of ``docs`` with the tokenizer file and write the ids to ``path``.

    ``end_id`` follows each document. A null text counts as empty and has just
    that id. Rows that repeat an id follow each other in the order of their
    texts, and rows with a null id come first.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = ByteLevelEncoder(shared.value)
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for i in range(0, len(batch), GROUP):
                some = batch.iloc[i: i + GROUP]
                ids = _ENCODERS[key].encode([t or "" for t in some["text"]])
                ends = np.array([end_id], np.uint32)
                sizes = [len(x) + 1 for x in ids]
                words, offsets, wide = pack(np.concatenate([y for x in ids for y in (x, ends)]))
                yield pd.DataFrame({
                    "part": [part], "chunk": [chunk], "start": [start], "n_ids": [sum(sizes)],
                    "doc_ids": [[None if pd.isna(d) else int(d) for d in some["doc_id"]]],
                    "sizes": [sizes], "words": [words.tobytes()], "offsets": [offsets.tobytes()],
                    "wide": [wide.tobytes()],
                })
                chunk, start = chunk + 1, start + sum(sizes)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
        .mapInPandas(chunks, CHUNK_SCHEMA)
        .write.option("compression", "none").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part that was written, whatever the number of documents.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words, wide = (np.frombuffer(x, "<u8") for x in (row.words, row.wide))
                ids = unpack(words, wide).astype("<u4")
                sizes = np.asarray(row.sizes, np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"),
                    "start": row.part_start + row.start + ends - sizes,
                    "n_tokens": sizes,
                    "ids": [ids[e - s: e].tobytes() for s, e in zip(sizes, ends)],
                })

    return chunks.join(F.broadcast(parts), "part").select(
        "part_start", "start", "doc_ids", "sizes", "words", "wide"
    ).mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
