"""Words and byte hashes of whole texts, computed in numpy over Arrow buffers.

A column of texts arrives from Spark as one buffer of UTF-8 bytes with
offsets. The functions here work on slices of that buffer, about a megabyte at
a time, so memory stays bounded however many texts a batch holds; one text is
never cut. Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, m, np.uint64))))
                 for m in (_MULTIPLIER, inverse))


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITESPACE)] = False


class Texts:
    """A slice of consecutive texts: their bytes and the offset of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """``p`` such that ``range_hashes(p, s, e)`` identifies the bytes ``s..e``."""
        n = len(self.data)
        size = max(SLICE_BYTES, 1 << int(n + 1).bit_length())
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[self.data] * _powers(size)[0][:n], out=out[1:])
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of each text's first word."""
        inside = _IS_WORD[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        starts[cuts] = inside[cuts]
        cuts = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        ends[cuts] = inside[cuts]
        start = np.flatnonzero(starts)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
    size = max(SLICE_BYTES, 1 << int(len(prefix)).bit_length())
    return mix((prefix[end] - prefix[start]) * _powers(size)[1][start])


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes.

    NULL counts as the empty text. A text longer than ``limit`` is a slice of its own.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset: chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        low = 0
        while low < len(chunk):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield Texts(data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low], low)
            low = high
