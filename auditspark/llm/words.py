"""Vectorised words, lines and hashes over Arrow batches of text.

Texts are handled as UTF-8 bytes. A word is a longest run of bytes that are
not ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return); those bytes never occur inside a longer UTF-8 character. Hashes are 64
bits wide and depend on the content alone, so every task gives the same text
the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _UNBASE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd base and of its inverse, modulo 2 ** 64."""
    up, down = _powers(1 << max(16, int(n - 1).bit_length()))
    return up[:n], down[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit values; entry i covers the first i of them."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    if len(values):
        np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) from ``prefix_hashes``; equal content, equal hash."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts] + (ends - starts).astype(np.uint64))


class TextBlock:
    """Some whole texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def words(self, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word; ``gap`` flags the bytes between words."""
        solid = np.zeros(len(self.data) + 2, dtype=bool)
        solid[1:-1] = ~gap[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def byte_hashes(self, lower: bool = False) -> np.ndarray:
        """``prefix_hashes`` of the bytes, of A-Z as a-z if ``lower``."""
        return prefix_hashes(_BYTE[LOWER[self.data] if lower else self.data])

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``limit`` bytes of whole texts; null is the empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        j = min(j, n)
        yield TextBlock(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def windows(word_hashes: np.ndarray, text_of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words inside one text."""
    if len(word_hashes) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.flatnonzero(text_of[: len(text_of) - n + 1] == text_of[n - 1 :])
    return at, span_hashes(prefix_hashes(word_hashes), at, at + n)


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs twice or more."""
    out = np.zeros(len(values), dtype=bool)
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some [start, start + width)."""
    if not len(starts):
        return np.zeros(n, dtype=bool)
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + width, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
