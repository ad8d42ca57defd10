"""Bitmaps that tell tasks which hashed keys are worth sending to a join.

A bitmap has a fixed size, whatever the number of keys, so it can go to every task.
Keys that are not in it are certainly not among those it was made of; others may be,
which the join decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes (2 ** BITS bits, 8 MB)."""
    slot = F.col(column).bitwiseAND((1 << BITS) - 1)
    rows = (keys.select(slot.alias("slot")).groupBy(F.expr("int(slot div 64)").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow())
    words = np.zeros(1 << (BITS - 6), dtype=np.int64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return words.view(np.uint64)


def in_bitmap(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned) may be among the keys."""
    slot = hashes & np.uint64((1 << BITS) - 1)
    return (words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
