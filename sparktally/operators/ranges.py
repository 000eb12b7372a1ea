"""Ordered computations over groups of any size.

A window function puts a whole group into one task, which fails for a session or a phone with a large share
of all rows.  Here the rows are cut into ranges of one global order instead, so a large group lies in
several consecutive ranges.  Windows run inside the ranges, and only the groups at a range's ends, at most
two for each, need a correction from the ranges beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparktally.sources.tables import materialize

PIECE = "piece"


def in_pieces(rows: DataFrame, group: Sequence[str], order: Sequence[str], path: str, repeats: bool = False) -> DataFrame:
    """The distinct ``rows`` (all with ``repeats``) with ``piece``, the number of their range in the order of ``group`` and ``order``.

    Equal rows are in one range, so dropping repeated ones needs no further shuffle.  The result is stored
    at ``path``: ranges come from a sample, so computing them again could give others.
    """
    ranges = rows.repartitionByRange(*group, *order)
    return materialize((ranges if repeats else ranges.distinct()).withColumn(PIECE, F.spark_partition_id()), path)


def within(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The window over a group's rows inside one piece."""
    return Window.partitionBy(PIECE, *group).orderBy(*order)


def cut_groups(pieces: DataFrame, group: Sequence[str]) -> DataFrame:
    """``piece, *group`` of the groups at either end of a piece: all that may go on in another one.

    There are at most two for each piece, so the result is small enough to broadcast.
    """
    key = F.struct(*group)
    ends = pieces.groupBy(PIECE).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    return ends.select(PIECE, F.explode(F.array_distinct(F.array("first", "last"))).alias("key")).select(PIECE, "key.*")


def before_piece(pieces: DataFrame, group: Sequence[str], value: Column, combine: Callable[[Column], Column]) -> DataFrame:
    """``piece, *group, before``: what the earlier pieces of a group come to, for the groups that are cut.

    ``value`` aggregates a group's rows in one piece and ``combine`` these values over its earlier pieces.
    """
    cut = F.broadcast(cut_groups(pieces, group))
    values = pieces.join(cut, [PIECE, *group], "left_semi").groupBy(PIECE, *group).agg(value.alias("_value"))
    earlier = Window.partitionBy(*group).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    return values.select(PIECE, *group, combine(F.col("_value")).over(earlier).alias("before"))
