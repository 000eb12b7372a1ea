"""Top-k reports, globally and per group, with deterministic tie-breaks.

Per-group top-k uses ``row_number() <= n`` over a window; Spark turns that into a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so a hot
group never ships more than ``n`` rows per map partition.  A global top-k becomes
``TakeOrderedAndProject``: each partition keeps its best ``k`` and one task merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """At most ``n`` rows per group, ranked from 1 by ``order``; ties never add rows.

    With ``ties`` the rank is ``dense_rank``: every row of the ``n`` best distinct
    ``order`` values is kept.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.dense_rank() if ties else F.row_number()
    return df.withColumn(rank_col, rank.over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a rank from 1 (ties broken by ``order`` alone)."""
    best = df.orderBy(*order).limit(k)
    # The window runs in one task on purpose: it numbers the at most k rows left after the limit.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def collect_ranked(ranked: DataFrame, group: Sequence[str], fields: Sequence[str], out: str,
                   rank_col: str = "rank") -> DataFrame:
    """One row per group with an array of ``struct(*fields)`` in rank order.

    Meant for the output of :func:`top_n_per_group`, whose groups are already cut to ``n``.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("_r"), *[F.col(c) for c in fields])))
    return (ranked.groupBy(*group).agg(items.alias("_items"))
            .select(*group, F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias(out)))
