"""Minimal perfect hash over 64-bit keys, built level by level.

Each level is a bit array in which a key owns a bit if no other remaining key
hashes to it; keys that collide go on to the next, smaller level. A key's slot is
the number of set bits before its own, so n keys fill the slots 0 to n-1 and a
lookup reads a constant expected number of words.
"""

from __future__ import annotations

import numpy as np

from routewise.llm.wordhash import mix

_ONE, _LOW = np.uint64(1), np.uint64(63)


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mix(keys + seed) % np.uint64(size)


class PerfectHash:
    """Slots for a fixed set of distinct keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])

    @classmethod
    def build(cls, keys: np.ndarray, spread: float = 2.0) -> PerfectHash:
        """Build over distinct ``keys`` (uint64); ``spread`` is bits per remaining key and level."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = 64 * int(np.ceil(max(spread * len(left), 1) / 64))
            at = _position(left, len(sizes), size).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets any slot or -1."""
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _position(keys[open_], level, size)
            word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & _LOW
            hit = (self.bits[word] >> bit) & _ONE == _ONE
            below = self.bits[word[hit]] & ((_ONE << bit[hit]) - _ONE)
            out[open_[hit]] = self._before[word[hit]] + np.bitwise_count(below)
            open_, base = open_[~hit], base + size // 64
        return out
