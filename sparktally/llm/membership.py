"""A filter of fixed size for 64-bit keys, small enough to send to every task.

It never rejects a key that is in the table.  The more keys the table has, the more others pass
as well; an exact join after it decides, so results do not depend on how full it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23  # 8 million slots in one megabyte
_PIECE = 32_768  # slots in one of Spark's bitmaps


def membership(keys: DataFrame, column: str) -> np.ndarray:
    """The filter over ``column``: Spark builds at most 256 bitmaps of four kilobytes."""
    slot = F.col(column).bitwiseAND(2**BITS - 1)
    pieces = (keys.where(F.col(column).isNotNull()).groupBy(F.floor(slot / _PIECE).alias("piece"))
              .agg(F.bitmap_construct_agg(slot % _PIECE).alias("bits")).collect())
    out = np.zeros(2**BITS // 8, np.uint8)
    for piece, bits in pieces:
        out[piece * _PIECE // 8:(piece + 1) * _PIECE // 8] = np.frombuffer(bits, np.uint8)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` may be in the table."""
    slot = keys & np.uint64(2**BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0
