"""Sets of keys as bits, small enough to broadcast: they let through every key of the set and few others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27


def bitset(rows: DataFrame, key: str, bits: int) -> np.ndarray:
    """Bit ``key mod bits`` of each row, gathered from the cluster in at most ``bits / 64`` words."""
    place = F.pmod(key, F.lit(bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod({key}, {bits}) % 64 as int))")
    words = rows.groupBy((place / 64).cast("long").alias("word")).agg(F.bit_or(bit).alias("value")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[words.column("word").to_numpy()] = words.column("value").to_numpy()
    return found.view(np.uint8)


def has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` have their bit set."""
    place = keys % np.uint64(len(bits) * 8)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
