"""Token counts by greedy longest match, without building the tokens.

The vocabulary's pieces form a trie. A node that matching gets stuck at knows
how many pieces greedy matching would have split off by then and from which
node it goes on, so every character of a word is looked at once.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched
from cartwheel.llm.vocabulary import MARK, Vocabulary, read_vocabulary

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceCounter:
    """Number of pieces greedy longest match cuts a word into.

    A character that is in no piece counts as one token per UTF-8 byte.
    """

    def __init__(self, pieces: list[str]):
        whole = set(pieces)
        # Single characters always match, at the cost of their bytes where they are no piece.
        cost = {c: 1 if c in whole else len(c.encode()) for piece in pieces for c in piece}
        cost.update(dict.fromkeys(whole, 1))
        self._next: list[dict[str, int]] = [{}]
        ends = [0]
        for piece, tokens in cost.items():
            node = 0
            for c in piece:
                if c not in self._next[node]:
                    self._next[node][c] = len(self._next)
                    self._next.append({})
                    ends.append(0)
                node = self._next[node][c]
            ends[node] = tokens
        # Where matching goes on when a node has no next character, and the tokens split off.
        self._fail = [0] * len(self._next)
        self._popped = ends
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self._next[parent].items():
                queue.append(node)
                if not ends[node]:
                    at, popped = self._fail[parent], self._popped[parent]
                    while c not in self._next[at]:
                        at, popped = self._fail[at], popped + self._popped[at]
                    self._fail[node], self._popped[node] = self._next[at][c], popped
        self._words: dict[str, int] = {}

    def count(self, word: str) -> int:
        following, fail, popped = self._next, self._fail, self._popped
        node = tokens = 0
        for c in word:
            while c not in following[node]:
                if not node:
                    tokens += len(c.encode())
                    break
                tokens += popped[node]
                node = fail[node]
            else:
                node = following[node][c]
        while node:
            tokens += popped[node]
            node = fail[node]
        return tokens

    def count_text(self, text: str | None) -> int:
        known = self._words
        total = 0
        for word in (text or "").encode().split():
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                tokens = known[word] = self.count(MARK + word.decode())
            total += tokens
        return total


def count_pieces(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of every row of ``docs`` under the pieces of a SentencePiece model file.

    Returns ``doc_id, n_words, n_tokens``. Words are runs of characters other
    than ASCII white space; each is matched with the word-start mark before
    it. Null and empty texts have no tokens. Rows are independent, so repeated
    rows and null ids come out as they went in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @batched("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(shared.value)
        return pd.DataFrame({
            "n_words": [len(t.encode().split()) if t else 0 for t in texts],
            "n_tokens": [counter.count_text(t) for t in texts],
        }, dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), counts(F.col(text)).alias("c")).select(
        "doc_id", "c.*")


_COUNTERS: dict[str, PieceCounter] = {}


def _counter(vocabulary: Vocabulary) -> PieceCounter:
    """One automaton per Python worker, kept for its later tasks."""
    if vocabulary.name not in _COUNTERS:
        _COUNTERS[vocabulary.name] = PieceCounter([p for p in vocabulary.pieces if p])
    return _COUNTERS[vocabulary.name]
