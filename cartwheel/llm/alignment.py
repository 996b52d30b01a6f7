"""Which tokens of two tokenizers stand for each other, over a whole corpus.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut the same
bytes at different places. Where both end a token, the text is cut into
groups, and every A token of a group is linked with every B token in it. How
many documents link a pair of ids tells likely counterparts from chance ones.

Tasks work on parts of a few megabytes of text as Arrow tables. A part's
distinct words are laid end to end and encoded once each; cumulative sums of
token lengths give the ends, and a hash join of the ends gives the groups.
Each part counts its documents per pair; Spark adds the counts up and hands
every part those of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.llm.vocabulary import MARK

#: Bytes of text in a part, which bounds a task's memory; a longer text is a part of its own.
PART_BYTES = 2 << 20
#: Words that the tokenizers get at once.
GROUP = 64
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE tokenizers split a text before they merge.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PART_SCHEMA = (
    "part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pair array<int>, times array<int>, pairs array<struct<a:int,b:int,docs:long>>"
)
_RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64)


def _lists(sizes: np.ndarray, values) -> pa.ListArray:
    """Lists of the given sizes over consecutive ``values``."""
    offsets = np.concatenate([[0], _ends(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class Aligner:
    """Aligns the tokens of a ``tokenizers`` file's text and a SentencePiece model's bytes."""

    def __init__(self, byte_bpe: str, model: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = json.loads(byte_bpe)["model"]
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        # Printable bytes are written as themselves, the others as characters from U+0100 on.
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
        merged = {"".join(m.split(" ") if isinstance(m, str) else m) for m in vocabulary["merges"]}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in vocabulary["vocab"].items()
            if len(token) == 1 or token in merged
        }
        self._a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_size[list(ranks.values())] = list(map(len, ranks))

        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._b.get_piece_size())
        pieces = [self._b.id_to_piece(i).replace(MARK, " ") for i in ids]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in zip(ids, pieces)]
        self._b_size = np.array(list(map(len, self._b_bytes)))
        # Words can be encoded apart if no piece reaches over the white space before the next.
        cuts = "".join(c for c in " \n" if not any(
            re.search(f"[^{_SPACE}]{c}", p) or " \n" in p for p in pieces))
        inner = f"(?![{cuts}])" if cuts else ""
        self._word = re.compile(
            f"[{_SPACE}]*[^{_SPACE}]+(?:{inner}[{_SPACE}]+(?:[^{_SPACE}]+|$))*|[{_SPACE}]+")

    def _words(self, text: str | None) -> list[str]:
        """``text`` after a space, cut before runs of white space that start with a space or line feed."""
        return self._word.findall(" " + text) if text else []

    def _b_ids(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of texts that may start without the space that the model puts first."""
        found = self._b.encode([t[1:] if t[:1] == " " else t for t in texts], num_threads=1)
        # Nothing is left of a lone space, and before other texts the model's own space is cut off.
        space = self._b.piece_to_id(MARK)
        return [[space] if t == " " else ids if t[:1] == " " else ids[1:] for t, ids in zip(texts, found)]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A ids and B ids of all words in a row, and which words B does not give back.

        The latter are emptied in ``words`` and have no ids.
        """
        # White space at the end of a word would join that of the next, so a group ends there.
        ends = [i for i, w in enumerate(words, 1) if w[-1].isspace() or i % GROUP == 0 or i == len(words)]
        starts = [0, *ends[:-1]]
        groups = [words[i:j] for i, j in zip(starts, ends)]
        joined = ["".join(g) for g in groups]
        lost, b_ids = np.zeros(len(words), bool), []
        for k, ids in enumerate(self._b_ids(joined)):
            if b"".join([self._b_bytes[i] for i in ids]) != joined[k].encode():
                ids = []
                for at, (word, own) in enumerate(zip(groups[k], self._b_ids(groups[k])), starts[k]):
                    if b"".join([self._b_bytes[i] for i in own]) == word.encode():
                        ids += own
                    else:
                        lost[at], words[at] = True, ""
                joined[k] = "".join(words[starts[k]: ends[k]])
            b_ids.append(ids)
        a_ids = [self._a.encode_ordinary(j) for j in joined]
        return *(np.fromiter(chain.from_iterable(x), np.int64) for x in (a_ids, b_ids)), lost

    def align(self, texts: list[str | None]) -> tuple[dict, pa.Table]:
        """Columns per text, and the pairs of ids linked in ``texts`` with their numbers of texts."""
        cut = [self._words(t) for t in texts]
        flat = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        text_of = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        word_of = flat.indices.to_numpy()
        words = flat.dictionary.to_pylist()
        a, b, lost = self._encode(words)
        if lost.any():
            held = ~np.isin(text_of, text_of[lost[word_of]])
            text_of, word_of = text_of[held], word_of[held]

        # Groups end where both do; every word's end is one of these places.
        a_end, b_end = _ends(self._a_size[a]), _ends(self._b_size[b])
        both = pa.table({"end": a_end, "i": np.arange(len(a))}).join(
            pa.table({"end": b_end, "j": np.arange(len(b))}), "end", join_type="inner", use_threads=False).sort_by("end")
        ends, last_a, last_b = (both[c].to_numpy() for c in ("end", "i", "j"))
        a_sizes, b_sizes = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        word_end = _ends(pc.binary_length(pa.array(words, pa.string())).to_numpy(zero_copy_only=False))
        word_of_group = np.searchsorted(word_end, ends)

        def per_word(of_group: np.ndarray) -> np.ndarray:
            total = np.zeros(len(words), np.int64)
            np.add.at(total, word_of_group, of_group)
            return total

        sides = [
            pc.binary_join(_lists(sizes, pa.array(ids).cast(pa.string())), ",")
            for sizes, ids in ((a_sizes, a), (b_sizes, b))]
        groups = per_word(np.ones(len(ends), np.int64))
        written = pc.binary_join(_lists(groups, pc.binary_join_element_wise(*sides, "|")), ";")

        linked = self._links(np.repeat(np.arange(len(ends)), a_sizes), a,
                             np.repeat(np.arange(len(ends)), b_sizes), b)
        keys = pa.array((linked["a"].to_numpy() << 32) | linked["b"].to_numpy()).dictionary_encode()
        pair_of, word = keys.indices.to_numpy(), word_of_group[linked["group"].to_numpy()]
        order = np.argsort(word, kind="stable")
        pair_of, times = pair_of[order], linked["times"].to_numpy()[order]
        pairs_in = np.bincount(word, minlength=len(words))

        # Each text's distinct words, and through them its distinct pairs.
        held = pa.table({"text": text_of, "word": word_of}).group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")])
        at = held["word"].to_numpy()
        size = pairs_in[at]
        place = np.repeat(_ends(pairs_in)[at] - _ends(size), size) + np.arange(size.sum())
        found = pa.table({
            "text": np.repeat(held["text"].to_numpy(), size), "pair": pair_of[place],
            "times": times[place] * np.repeat(held["count_all"].to_numpy(), size),
        }).group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by([("text", "ascending"), ("pair", "ascending")])
        text, pair, total = (found[c].to_numpy() for c in ("text", "pair", "times_sum"))

        def per_text(of_word: np.ndarray) -> np.ndarray:
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, text_of, of_word[word_of])
            return total

        lines = pc.binary_join(
            _lists(np.bincount(text_of, minlength=len(texts)), written.take(pa.array(word_of))), ";")
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, text, total)
        sizes = np.bincount(text, minlength=len(texts))
        columns = {
            "n_a": per_text(per_word(a_sizes)), "n_b": per_text(per_word(b_sizes)),
            "n_groups": per_text(groups), "n_links": n_links,
            "groups_sha256": [hashlib.sha256(s.as_buffer()).hexdigest() if s.as_buffer().size else "" for s in lines],
            "pair": _lists(sizes, pair.astype(np.int32)), "times": _lists(sizes, total.astype(np.int32)),
        }
        ids = keys.dictionary.to_numpy()
        return columns, pa.table({
            "a": (ids >> 32).astype(np.int32), "b": (ids & 0xFFFFFFFF).astype(np.int32),
            "docs": np.bincount(pair, minlength=len(ids)).astype(np.int64)})

    @staticmethod
    def _links(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> pa.Table:
        """``group, a, b, times``: linked ids of each group, repeats counted instead of listed."""
        sides = [
            pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
            .rename_columns(["group", name, f"{name}_times"])
            for name, group, ids in (("a", a_group, a), ("b", b_group, b))]
        linked = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        return linked.append_column("times", pc.multiply(linked["a_times"], linked["b_times"])).combine_chunks()


_ALIGNERS: dict[str, Aligner] = {}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts in parts of about ``PART_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        number = (np.cumsum(sizes, dtype=np.int64) - sizes) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(sizes)]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch["doc_id"][start:stop], batch["text"][start:stop].to_pylist()


def align_tokens(
    docs: DataFrame, byte_bpe: str, model: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Links between the tokens of every text under two tokenizers.

    ``byte_bpe`` is a ``tokenizers`` file of a byte-level BPE tokenizer (A)
    whose ids follow its merges, and ``model`` a SentencePiece model (B). The
    text follows a space, which B adds itself. Returns ``doc_id``; the tokens
    ``n_a`` and ``n_b``; ``n_groups``; ``n_links``, pairs of tokens that share
    a group; ``n_best``, links whose pair of ids is in as many documents as any
    pair of its A id; ``count_sum``, the documents of each link's pair added
    up; and ``groups_sha256``, a digest of the groups as ``a,a|b;a|b,b``.

    Texts that are null or empty, or that B does not give back byte for byte,
    have no tokens: zeros and an empty digest. Every row is a document, also
    where ids are null or repeated. An empty table gives an empty result.
    """
    with open(byte_bpe, encoding="utf-8") as f, open(model, "rb") as g:
        files = f.read(), g.read()
    name = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(files)
    schema = pa.schema([
        *[(c, pa.int64()) for c in ("part", "doc_id", "n_a", "n_b", "n_groups", "n_links")],
        ("groups_sha256", pa.string()), ("pair", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
        ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ALIGNERS:
            _ALIGNERS[name] = Aligner(*shared.value)
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_parts(batches)):
            columns, pairs = _ALIGNERS[name].align(texts)
            # A part's pairs stand in its first row.
            once = pa.array([pairs.to_pylist(), *[None] * (len(texts) - 1)], schema.field("pairs").type)
            columns |= {"part": np.full(len(texts), first + number), "doc_id": ids, "pairs": once}
            yield pa.RecordBatch.from_pydict(columns, schema)

    parts = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(align, _PART_SCHEMA))
    own = parts.where("pairs IS NOT NULL").select("part", F.posexplode("pairs").alias("at", "pair")).select(
        "part", "at", "pair.*")
    counts = stored(own.groupBy("a", "b").agg(F.sum("docs").alias("docs")))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    judged = counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))
    scores = own.drop("docs").join(judged, ["a", "b"]).select(
        F.col("part").alias("for"), "at", "docs", "best")
    return (
        parts.drop("pairs").groupBy("part").cogroup(scores.groupBy("for"))
        .applyInArrow(_score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                              "n_best long, count_sum long, groups_sha256 string")
    )


def _score(texts: pa.Table, scores: pa.Table) -> pa.Table:
    """Add up what the corpus says about the pairs of one part's texts."""
    docs, best = np.zeros((2, scores.num_rows), np.int64)
    at = scores["at"].to_numpy()
    docs[at], best[at] = scores["docs"].to_numpy(), scores["best"].to_numpy(zero_copy_only=False)
    pairs, times = texts["pair"].combine_chunks(), texts["times"].combine_chunks()
    stops = np.concatenate([[0], _ends(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))])
    pair, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
    for name, of_pair in (("n_best", best), ("count_sum", docs)):
        total = np.concatenate([[0], _ends(of_pair[pair] * times)])
        texts = texts.append_column(name, pa.array(np.diff(total[stops])))
    return texts.select(_RESULT)
