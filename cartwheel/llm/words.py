"""Words of many texts in one byte buffer, and hashes of runs of words.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Runs are hashed from prefix sums
over the buffer, so a window of words costs the same at any width.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text that are worked on at once, which bounds a task's memory; a longer text goes alone.
CHUNK = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 in lists of about ``CHUNK`` bytes, each with its first index.

    Null texts count as empty.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode() if isinstance(text, str) else b""
        if held and size + len(data) > CHUNK:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of ``texts``: ``counts`` per text, ``first`` word of each text, ``text`` of each word."""

    def __init__(self, texts: list[bytes]):
        split = [t.split() for t in texts]
        self.counts = np.array([len(w) for w in split], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        joined = b"".join(b" ".join(w) + b" " for w in split if w)
        self._bytes = np.frombuffer(joined, np.uint8)
        self._ends = np.flatnonzero(self._bytes == 32)
        self._starts = np.concatenate([[0], self._ends[:-1] + 1]).astype(np.int64)

    def windows(self, width: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words inside one text.

        With ``whole_if_shorter``, a text of fewer words gives one run of all its words.
        """
        n = len(self.text)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = self.first[self.text] + self.counts[self.text] - 1
        at = np.arange(n)
        stop = at + width - 1
        inside = stop <= last
        if whole_if_shorter:
            short = (at == self.first[self.text]) & ~inside
            stop = np.where(short, last, stop)
            inside |= short
        at, stop = at[inside], stop[inside]
        size = len(self._bytes) + 1
        powers = np.full(size, _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(size, np.uint64)
        np.cumsum((self._bytes + np.uint64(1)) * powers[:-1], out=sums[1:])
        value = sums[self._ends[stop]] - sums[self._starts[at]]
        powers[:] = _BASE_INVERSE
        powers[0] = 1
        np.cumprod(powers, out=powers)
        return at, mix(value * powers[self._starts[at]])
