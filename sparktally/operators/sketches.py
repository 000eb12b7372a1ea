"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are mergeable partial aggregates, so each task summarizes its rows and only the
summaries cross the network:

* distinct counts use the DataSketches HyperLogLog sketch (``hll_sketch_agg``).  It
  keeps exact hash coupons while a group is small and switches to HLL registers as it
  grows; with ``lg_k = 14`` the relative standard error is about 0.8%, so a 5% bound
  holds by a wide margin.  (``approx_count_distinct`` has no small-group mode and was
  seen 4% off at 49 distinct values.)
* quantiles use Greenwald-Khanna summaries (``percentile_approx``); every answer is
  a value of the group and its rank error is at most ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def distinct_estimate(df: DataFrame, by: Sequence[str], column: str, out: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``column`` values per ``by`` group, as a double.

    The sketch skips empty strings, so text values get a one-character prefix: the
    empty text then counts as a value, and distinct texts stay distinct.
    """
    value = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        value = F.concat(F.lit("v"), value)
    sketch = F.hll_sketch_agg(value, lg_k)
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def quantiles(df: DataFrame, by: Sequence[str], column: str, probabilities: Sequence[float],
              names: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of ``column`` per group plus the exact row count ``n``."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(words: DataFrame, column: str = "word", support: float = 0.001) -> DataFrame:
    """Values making up at least ``support`` of all rows: ``word, n_est``.

    Counts are exact - a word count's partial aggregation already ships only each
    task's distinct words - and the total is a scalar subquery over the same counts,
    so the filter needs no second pass over the text.  Exact counts satisfy any
    error bound an estimate would.
    """
    counts = words.groupBy(column).agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= total * F.lit(support))
