"""Which items share their fans: an exact set-similarity join over (viewer, movie) pairs.

Counting shared fans means pairing the movies of each viewer, so a viewer with very many movies
costs the square of their number.  Two things keep that in bounds without losing a pair:

* The ``min_shared - 1`` most active viewers (63 at most) are left out of the pairing.  They are too few to make a pair on
  their own, so every pair that counts also shares somebody else; what they add is read off
  the marks, a bit for each of them, that every movie carries.  Accounts that like everything cost nothing this way.
* The movies of any other viewer are dealt into groups of about ``GROUP``, and each two groups are
  paired under a key of their own, so the work of one viewer spreads over many tasks.

The number of pairs is known before they are made, and sets the number of tasks that make and count them.
So the memory of a task does not grow with the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.ranking import top_k, top_n_per_group

GROUP = 128
PAIRS_PER_TASK = 2_000_000


def fans(ratings: DataFrame, least: int = 4) -> DataFrame:
    """``user_id, movie_id`` of everyone whose latest rate of a movie is at least ``least``.

    Of rows tied on the time the greatest rate counts, and a NULL rate only if there is no other.
    """
    latest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rate")).alias("latest"))
    return latest.where(F.col("latest.rate") >= least).select("user_id", "movie_id")


def shared_fans(fans: DataFrame, min_shared: int = 10) -> DataFrame:
    """``a, b, shared`` for every two movies (``a < b``) with at least ``min_shared`` common fans; pairs in ``fans`` are distinct."""
    popular = fans.groupBy("movie_id").count().where(F.col("count") >= min_shared).select("movie_id")
    fans = fans.join(popular, "movie_id", "left_semi")
    activity = fans.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.broadcast(top_k(activity, [F.desc("n"), F.asc("user_id")], min(min_shared - 1, 63), "place").select("user_id", "place"))
    busy = fans.join(busiest, "user_id").groupBy("movie_id").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("busy"))

    others = activity.join(busiest, "user_id", "left_anti")
    expected = others.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    tasks = max(fans.sparkSession.sparkContext.defaultParallelism, int(expected / PAIRS_PER_TASK) + 1)

    groups = others.select("user_id", F.ceil(F.col("n") / GROUP).alias("groups"))
    rest = (fans.join(groups, "user_id").join(busy, "movie_id", "left").fillna(0, "busy")
            .withColumn("own", F.pmod(F.xxhash64("movie_id"), "groups")))
    # Groups i <= j of a viewer meet under the key (viewer, i, j).
    cell = ["user_id", "i", "j"]
    left = rest.select("user_id", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("groups") - 1)).alias("j"),
                       F.col("movie_id").alias("x"), F.col("busy").alias("busy_x"))
    right = rest.select("user_id", F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("i"), F.col("own").alias("j"),
                        F.col("movie_id").alias("y"), F.col("busy").alias("busy_y"))
    met = left.repartition(tasks, *cell).join(right.repartition(tasks, *cell), cell).where("i < j OR x < y")
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                       F.bit_count(F.col("busy_x").bitwiseAND(F.col("busy_y"))).alias("common"))
    counted = pairs.repartition(tasks, "a", "b").groupBy("a", "b").agg((F.count(F.lit(1)) + F.max("common")).alias("shared"))
    return counted.where(F.col("shared") >= min_shared)


def similar_items(fans: DataFrame, min_shared: int = 10, k: int = 10) -> DataFrame:
    """``movie_id, rank, similar_id, shared, similarity``: the ``k`` movies whose fans overlap most with each one's.

    Similarity is the share of common fans among the fans of either; ties go to the smaller id.
    """
    sizes = fans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (shared_fans(fans, min_shared).join(sizes.select(F.col("movie_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(sizes.select(F.col("movie_id").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))))
    ways = F.array(*[F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_id")) for x, y in (("a", "b"), ("b", "a"))])
    both = pairs.select(F.inline(ways), "shared", "similarity")
    return top_n_per_group(both, ["movie_id"], [F.desc("similarity"), F.asc("similar_id")], k).select("movie_id", "rank", "similar_id", "shared", "similarity")
