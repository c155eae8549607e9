"""Bitmaps that tell tasks which hashes are worth a look.

A bitmap holds one bit for each hash of a set, at the hash modulo its size. It
lets through every hash of the set and a few others, so what follows still has
to compare exactly. Its size follows the number of hashes up to a fixed limit;
beyond that it lets more through, and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 26


def bits_for(n: int) -> int:
    """Bits for a bitmap of ``n`` hashes, of which at most a 16th will be set."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (16 * n).bit_length()))


def bitmap_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the only column of ``hashes``, a long."""
    place = F.col(hashes.columns[0]).bitwiseAND(bits - 1).cast("int")
    words = hashes.select(place.alias("s")).groupBy(F.shiftright("s", 6).alias("w"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, s & 63)")).alias("bits")).toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[found["w"].to_numpy(int)] = found["bits"].to_numpy("int64")
    return table.view(np.uint64)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set behind ``table``."""
    place = hashes.view(np.uint64) & np.uint64(64 * len(table) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
