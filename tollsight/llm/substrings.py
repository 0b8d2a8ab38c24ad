"""Hashes of any part of a long byte string, and sets of hashes of fixed size that every task can test."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollsight.llm.shingles import mix

_BASE = 0xD6E8FEB86659FD93
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
# A filter has so many bits (16 MB), however many hashes are put in.
FILTER_BITS = 27


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Substrings:
    """Hashes of parts of ``data``; equal parts have equal hashes, wherever they stand and in any other string too."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, len(data).bit_length())
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = _BYTE[data]
        terms *= _powers(_BASE, size)[: len(data)]
        np.cumsum(terms, out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each part from ``begin`` up to, not including, ``end``."""
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64) * _ODD)

    def rolling(self, width: int) -> np.ndarray:
        """Plain hashes of all parts of ``width`` bytes, of which only the upper bits are well mixed."""
        out = self.sums[width:] - self.sums[:-width]
        out *= self.back[: len(out)]
        return out


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits for the only column of ``hashes`` (long), gathered by Spark: a bounded number of rows reaches the driver.

    The filter knows all these hashes and, by chance, some others: the more, the
    fuller it is. So it may only save work, never decide a result.
    """
    slot = f"shiftrightunsigned({hashes.columns[0]}, {64 - FILTER_BITS})"
    words = hashes.select(F.expr(f"{slot} div 64").alias("word"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def known(bits: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the broadcast filter knows."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
