"""Token ids of texts put together from the remembered ids of their words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, compress, repeat

import numpy as np


class WordIds:
    """Ids of words, remembered for up to about ``limit`` distinct ones.

    ``encode`` gets distinct words and returns the number of ids of each, and
    all ids in a row. Once the limit is reached, the half that was used most
    stays. What is remembered changes no result, only its cost.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000
    ):
        self._encode, self._limit = encode, limit
        self._index: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._start, self._size, self._uses = (np.zeros(1 << 14, np.int64) for _ in range(3))
        self._used = 0

    def _take(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids of words that have ``size`` ids from ``start`` on, in a row."""
        ends = np.cumsum(size)
        return self._ids[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def _forget_rare(self) -> None:
        n = len(self._index)
        stay = np.zeros(n, bool)
        stay[np.argsort(-self._uses[:n], kind="stable")[: self._limit // 2]] = True
        stay &= self._uses[:n] > 1
        kept = np.flatnonzero(stay)
        size = self._size[kept]
        ids = self._take(self._start[kept], size)
        self._ids[: len(ids)], self._used = ids, len(ids)
        self._start[: len(kept)], self._size[: len(kept)] = np.cumsum(size) - size, size
        self._uses[: len(kept)] = self._uses[kept] // 2
        self._uses[len(kept):] = 0
        self._index = {w: i for i, w in enumerate(compress(self._index, stay.tolist()))}

    def _learn(self, words: list[str]) -> None:
        sizes, ids = self._encode(words)
        first, last = len(self._index), len(self._index) + len(words)
        for name, need in (("_ids", self._used + len(ids)), ("_start", last), ("_size", last), ("_uses", last)):
            held = getattr(self, name)
            if need > len(held):
                grown = np.zeros(max(need, len(held) * 3 // 2), held.dtype)
                grown[: len(held)] = held
                setattr(self, name, grown)
        self._ids[self._used: self._used + len(ids)] = ids
        self._start[first:last] = self._used + np.cumsum(sizes) - sizes
        self._size[first:last] = sizes
        self._used += len(ids)
        self._index.update(zip(words, range(first, last)))

    def ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as a list of words."""
        sizes, found = self.joined(list(chain.from_iterable(texts)), [*map(len, texts)])
        stops = np.cumsum([0, *sizes])
        return [found[a:b] for a, b in zip(stops, stops[1:])]

    def joined(
        self, words: list[str], lengths: Sequence[int], at: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids in a row.

        The texts have ``lengths`` words each, which follow each other in
        ``words``, or in ``at`` as places in ``words``.
        """
        if len(self._index) > self._limit:
            self._forget_rare()
        places = np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [words[k] for k in missing.tolist()]
            self._learn(list(dict.fromkeys(new)))
            places[missing] = list(map(self._index.__getitem__, new))
        if at is not None:
            places = places[at]
        np.add.at(self._uses, places, 1)
        size = self._size[places]
        stops = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *lengths])]
        return np.diff(stops), self._take(self._start[places], size)
