"""Cutting an ordered column into ranges at given bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``: the number of its range, from 0.

    Looks among every k-th bound first and then among k of them, with k near the square root.
    """
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= key))

    group = below(F.lit([g[0] for g in groups]).cast("array<bigint>"))
    inside = below(F.get(F.lit(groups).cast("array<array<bigint>>"), group - 1))
    return F.when(group == 0, 0).otherwise((group - 1) * width + inside)
