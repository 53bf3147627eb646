"""Words of a whole batch of texts at once, as arrays of hashes.

A word is a run of bytes other than space and the controls 9 to 13. Hashes are
64 bits of the word's bytes with A-Z optionally lower-cased, so equal words have
equal hashes in every task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SEGMENT_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins and ends; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; return the hashes in order and each text's range among them.

    Works through segments cut between words, so the working memory beyond the
    eight bytes a word does not grow with the length of a text.
    """
    hashes, starts_at = [], []
    at, n = 0, len(raw)
    heads = offsets[:-1]
    while at < n:
        end = min(at + SEGMENT_BYTES, n)
        while end < n and IS_WORD[raw[end]]:
            step = raw[end : end + 4096]
            gap = np.flatnonzero(~IS_WORD[step])
            end += int(gap[0]) if len(gap) else len(step)
        part = raw[at:end]
        inside = IS_WORD[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        here = heads[np.searchsorted(heads, at) : np.searchsorted(heads, end)] - at
        first[here] = inside[here]  # a text's first byte begins a word of its own
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(((LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * down[begin]))
        starts_at.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` words; windows that cross two texts are for the caller to leave out."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out *= np.uint64(0x100000001B3)
        out += words[i : i + len(out)]
    return mix(out)


def text_slices(offsets: np.ndarray, limit: int = 4 * SEGMENT_BYTES):
    """Ranges of consecutive texts holding about ``limit`` bytes each (at least one text)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def run_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run of ``hashes`` from ``first`` to ``last``; equal runs have equal ones wherever they stand."""
    up, down = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[: len(hashes)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * down[first])
