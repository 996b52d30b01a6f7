"""Simple-8b coding of token ids in 64-bit words, written and read as whole arrays.

The top 4 bits of a word select how many values share the other 60 bits.
Selector 0 is an escape: the 60 bits are a place in a list of values that are
too wide. Every ``BLOCK`` values start a new word, and the words' offsets
allow reading from any block on.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values in a word by selector; each gets 60 // count bits.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_LIMIT = np.uint64(1 << 60)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, offset of each block's first word, and the values of 2^60 and more."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    escaped = values >= _LIMIT
    wide = values[escaped]
    held = np.where(escaped, np.cumsum(escaped).astype(np.uint64) - np.uint64(1), values) if len(wide) else values
    # The selector that takes in most of the values from each place on.
    left = np.tile(np.arange(BLOCK, 0, -1, dtype=np.int16), -(-n // BLOCK))[:n]
    left[-((n - 1) % BLOCK + 1):] -= -n % BLOCK  # the last block may be shorter
    best = np.ones(n, np.int8)
    # An escape never shares its word; it counts as the widest value.
    most = np.where(escaped, _LIMIT, held) if len(wide) else values
    # A copy, as it changes below; 32 bits are half the memory to go through.
    most = most.astype(np.uint32 if most.max() < 1 << 32 else np.uint64)
    reach = 1
    for selector in range(2, len(COUNTS)):
        count = int(COUNTS[selector])
        while reach < count:
            # The largest of the next 2 * reach values, or of as many as are needed.
            step = min(reach, count - reach)
            if step >= n:
                break
            most[:-step] = np.maximum(most[:-step], most[step:])
            reach += step
        fits = (most >> most.dtype.type(60 // count) == 0) & (left >= count)
        if not fits.any():  # then no larger count fits either
            break
        best[fits] = selector
    at = np.arange(0, n, BLOCK)
    block = np.arange(len(at))
    stop = np.minimum(at + BLOCK, n)
    starts, blocks = [], []
    while len(at):
        starts.append(at)
        blocks.append(block)
        at = at + COUNTS[best[at]]
        on = at < stop
        at, block, stop = at[on], block[on], stop[on]
    start = np.sort(np.concatenate(starts))
    selector = best[start]
    words = np.zeros(len(start), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        bits = 60 // int(COUNTS[s])
        for i in range(int(COUNTS[s])):
            words[own] |= held[start[own] + i] << np.uint64(i * bits)
    words |= np.where(escaped[start], 0, selector).astype(np.uint64) << np.uint64(60)
    offsets = np.searchsorted(start, np.arange(0, n, BLOCK)).astype(np.uint32)
    return words, offsets, wide


def unpack(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The values that ``pack`` made ``words`` of; from a block's offset on, that block's and all later ones."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    start = np.cumsum(count) - count
    values = np.zeros(int(count.sum()), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            values[start[own]] = wide[(words[own] & (_LIMIT - np.uint64(1))).astype(np.int64)]
            continue
        bits = 60 // int(COUNTS[s])
        mask = np.uint64((1 << bits) - 1)
        for i in range(int(COUNTS[s])):
            values[start[own] + i] = (words[own] >> np.uint64(i * bits)) & mask
    return values
