"""SentencePiece encoding and decoding with a Viterbi search that words share.

A text is cut before each run of spaces and each line feed, which no piece
reaches across. The distinct words are sorted, which is the depth-first order of their trie, and
a word keeps the forward scores of the prefix it shares with the one before.
Characters without a piece become byte tokens, so decoding gives back every
text exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vocabulary import MARK, Vocabulary, read_vocabulary
from cartwheel.llm.word_ids import WordIds

#: How much less likely a character without a piece is than the rarest piece.
UNKNOWN_PENALTY = 10.0
_SPACED = re.compile(" +[^ ]*")
_SPACED_LINES = re.compile(" +[^ \\n]*|\\n[^ \\n]*")
#: Distinct words whose pieces a task remembers.
REMEMBERED = 500_000
#: Texts that are encoded together.
GROUP = 256


def log_weights(vocabulary: Vocabulary) -> list[float]:
    """Log probability of each piece.

    Vocabularies made by merging hold ranks (0, -1, -2, ...) in place of log
    probabilities; there a piece is as likely as its rank has it by Zipf's law.
    """
    if any(s != int(s) for s in vocabulary.scores):
        return vocabulary.scores
    return [-math.log(2 - s) for s in vocabulary.scores]


class PieceCodec:
    """Encodes texts to piece ids and back."""

    def __init__(self, vocabulary: Vocabulary):
        weights = log_weights(vocabulary)
        # Spaces stand for themselves here, so a mark in a text stays what it is.
        self._pieces = {
            p.replace(MARK, " "): (weights[i], i) for i, p in enumerate(vocabulary.pieces) if p
        }
        self._begins = {p[:n] for p in self._pieces for n in range(len(p) + 1)}
        self._states: dict[str, tuple] = {}
        self._bytes = vocabulary.bytes
        self._unknown = min(w for w, _ in self._pieces.values()) - UNKNOWN_PENALTY
        #: Whether every piece with a line feed starts with its only one, so texts can be cut there.
        self._lines_apart = not any("\n" in p[1:] for p in vocabulary.pieces)
        self._known = WordIds(self._search, REMEMBERED)
        self._table = [p.replace(MARK, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.bytes):
            self._table[i] = bytes([value])

    def _state(self, text: str) -> tuple[dict, str, tuple]:
        """State after ``text``, known by its longest ending that begins a piece.

        A state holds the states it leads to by character, that ending, and
        the size, weight and id of every piece that may end here.
        """
        while text not in self._begins:
            text = text[1:]
        if text not in self._states:
            endings = ((len(text) - i, text[i:]) for i in range(len(text)))
            ends = [(n, *self._pieces[p]) for n, p in endings if p in self._pieces]
            if text[-1:] not in self._pieces:  # a character's own piece always beats its bytes
                ends.append((1, self._unknown, -1))
            self._states[text] = {}, text, tuple(ends)
        return self._states[text]

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each of ``words``, which follow a space unless they start with a line feed."""
        cut = self._lines_apart
        marked = [w if cut and w[:1] == "\n" else " " + w for w in words]
        found: list[list[int]] = [[]] * len(words)
        # By number of characters: the best score, its last piece, and the state.
        size = max(map(len, marked), default=0) + 1
        best, last, states = [0.0] * size, [(0, 0.0, -1)] * size, [self._state("")] * size
        before = ""
        for place in sorted(range(len(words)), key=marked.__getitem__):
            word = marked[place]
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            state = states[same]
            end = same
            for c in word[same:]:
                end += 1
                after = state[0].get(c)
                if after is None:
                    after = self._state(state[1] + c)
                    if after[1]:  # the many characters without a piece are not remembered
                        state[0][c] = after
                states[end] = state = after
                top = -math.inf
                for piece in state[2]:
                    score = best[end - piece[0]] + piece[1]
                    if score > top:
                        top, step = score, piece
                best[end], last[end] = top, step
            ids, end = [], len(word)
            while end:
                size, _, piece = last[end]
                end -= size
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self._bytes[b] for b in reversed(word[end].encode()))
            found[place] = ids[::-1]
            before = word
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the text is taken to follow a space, and an empty one has no ids."""
        return self._known.ids([self._words(t) for t in texts])

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or text[0] == " ":
            if self._lines_apart:
                return [w[1:] if w[0] == " " else w for w in _SPACED_LINES.findall(" " + text)]
            return [w[1:] for w in _SPACED.findall(" " + text)]
        if self._lines_apart:
            text = text.replace("\n", " \n")
        return text.split(" ")

    def decode(self, ids) -> str:
        """The text that ``ids`` were encoded from."""
        table = self._table
        return b"".join([table[i] for i in np.asarray(ids).tolist()])[1:].decode(errors="replace")


_CODECS: dict[str, PieceCodec] = {}


def _codec(vocabulary: Vocabulary) -> PieceCodec:
    """One codec per Python worker, kept for its later tasks."""
    if vocabulary.name not in _CODECS:
        _CODECS[vocabulary.name] = PieceCodec(vocabulary)
    return _CODECS[vocabulary.name]


def encode_texts(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", proof: bool = False
) -> DataFrame:
    """Piece ids of every row of ``docs`` under the SentencePiece model file ``vocabulary``.

    Returns ``doc_id, token_ids``. Null and empty texts have no ids. Rows are
    independent, so repeated rows and null ids come out as they went in. With
    ``proof``, each text's ids are also decoded where they are made, and
    ``decoded_sha256`` is the digest of what comes out. An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        codec, found, digests = _codec(shared.value), [], []
        for i in range(0, len(texts), GROUP):
            ids = codec.encode([t or "" for t in texts.slice(i, GROUP).to_pylist()])
            if proof:
                digests += [hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids]
            found += ids
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)
        columns = {"token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}
        if proof:
            columns["decoded_sha256"] = pa.array(digests, pa.string())
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Spark may repeat a deterministic function where its result is used more than once.
    returns = "token_ids:array<int>" + (",decoded_sha256:string" if proof else "")
    encode = F.arrow_udf(encode, f"struct<{returns}>").asNondeterministic()
    return docs.select(F.col(doc_id).alias("doc_id"), encode(F.col(text)).alias("found")).select(
        "doc_id", "found.*")


def decode_texts(encoded: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``text`` to ``encoded``: the text its ids came from. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array(
            (codec.decode(i.values.to_numpy()) if i.is_valid else None for i in lists), pa.string())

    decode = F.arrow_udf(decode, "string")
    return encoded.withColumn("text", decode(F.col(token_ids)))
