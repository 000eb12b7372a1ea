"""Rating analytics over ``ratings(user_id, movie_id, rate, rated_at)``, ``viewers`` and ``movies``.

Joins are inner equi-joins: ratings of unknown viewers or movies vanish.  Cohorts
compare the stored ``sex`` exactly (``'f'`` and NULL belong to no cohort of ``'F'``).
Counts include rows whose rate is NULL; means skip them.  Where a ranking is cut to
``k`` rows before a join (as in :func:`top_rated_items`), the cut comes first, so an
unknown movie shortens the result rather than letting the next one in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import split_fields
from sparktally.operators.ranking import top_k, top_n_per_group
from sparktally.operators.relational import attach_names, join_back, recode_values

RATING_KEY = ["user_id", "movie_id"]


def cohort(viewers: DataFrame, sex: str | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Viewers whose stored sex equals ``sex`` exactly (all viewers when None)."""
    v = viewers if sex is None else viewers.where(F.col("sex") == F.lit(sex))
    return v.select("user_id", *columns)


def join_cohort(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Ratings of cohort members (inner join on ``user_id``)."""
    return ratings.join(members, "user_id", "inner")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for integers, ``b > 0``: the remainder is taken off first."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to two decimals, as ``decimal(10,2)``.

    Integer arithmetic, so the rounding is exact (a double mean such as 1.005 is not).
    NULL when ``count`` is 0.
    """
    up = _floor_div(total * 200 + count, count * 2)
    down = -_floor_div(-total * 200 + count, count * 2)
    hundredths = F.when(total >= 0, up).otherwise(down)
    return F.when(count > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))


def _sum_count(rate: str = "rate") -> list[Column]:
    return [F.sum(rate).alias("_sum"), F.count(rate).alias("_cnt")]


def _finish_mean(df: DataFrame, out: str = "avg_rate") -> DataFrame:
    return df.withColumn(out, rounded_mean(F.col("_sum"), F.col("_cnt"))).drop("_sum", "_cnt")


def avg_rating_by_group(ratings: DataFrame, viewers: DataFrame, movie_id: int, group: str = "age") -> DataFrame:
    """One movie's mean rating (two decimals) per stored ``group`` value of its viewers."""
    joined = join_cohort(ratings.where(F.col("movie_id") == F.lit(movie_id)), cohort(viewers, None, (group,)))
    return _finish_mean(joined.groupBy(group).agg(*_sum_count()))


def rating_stats_by(ratings: DataFrame, viewers: DataFrame, group: str, exact_decimal: bool) -> DataFrame:
    """Per movie and stored viewer ``group`` value: ``n`` (rows) and ``avg_rate``.

    ``exact_decimal`` gives the mean rounded half up to ``decimal(10,2)``, else a double.
    """
    joined = join_cohort(ratings, cohort(viewers, None, (group,)))
    if exact_decimal:
        agg = joined.groupBy("movie_id", group).agg(F.count(F.lit(1)).alias("n"), *_sum_count())
        return _finish_mean(agg).select("movie_id", group, "n", "avg_rate")
    return joined.groupBy("movie_id", group).agg(F.count(F.lit(1)).alias("n"), F.avg("rate").alias("avg_rate"))


def item_rating_stats(ratings: DataFrame, viewers: DataFrame, sex: str, more_than: int) -> DataFrame:
    """Per movie within a cohort: ``avg_rate`` and ``n``, kept when ``n > more_than``."""
    joined = join_cohort(ratings, cohort(viewers, sex))
    stats = joined.groupBy("movie_id").agg(F.avg("rate").alias("avg_rate"), F.count(F.lit(1)).alias("n"))
    return stats.where(F.col("n") > F.lit(more_than))


def top_rated_items(ratings: DataFrame, viewers: DataFrame, movies: DataFrame, sex: str,
                    more_than: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` movies a cohort rates highest (ties by id), then named; unknown ids drop out."""
    stats = item_rating_stats(ratings, viewers, sex, more_than)
    best = top_k(stats, [F.desc("avg_rate"), F.asc("movie_id")], k)
    named = attach_names(best, movies)
    return named.orderBy(F.desc("avg_rate"), F.asc("movie_id")).select("movie_id", "movie_name", "avg_rate", "n")


def rating_counts(ratings: DataFrame, viewers: DataFrame, sexes: tuple[str, ...]) -> DataFrame:
    """``sex, user_id, n``: rating rows per viewer whose stored sex is one of ``sexes``.

    Ratings are counted before they meet the viewers, so the join sees one row per rater.
    """
    members = viewers.where(F.col("sex").isin(*sexes)).select("user_id", "sex")
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return join_cohort(counts, members).groupBy("sex", "user_id").agg(F.sum("n").alias("n"))


def most_active(ratings: DataFrame, viewers: DataFrame, sexes: tuple[str, ...] = ("M", "F"),
                k: int = 10) -> DataFrame:
    """The ``k`` viewers with most rating rows within each sex: ``sex, rank, user_id, n``."""
    ranked = top_n_per_group(rating_counts(ratings, viewers, sexes), ["sex"],
                             [F.desc("n"), F.asc("user_id")], k)
    return ranked.select("sex", "rank", "user_id", "n")


def most_active_user(ratings: DataFrame, viewers: DataFrame, sex: str) -> DataFrame:
    """The single cohort member with most rating rows (ties to the smallest id): ``user_id, n``."""
    counts = rating_counts(ratings, viewers, (sex,))
    return top_k(counts, [F.desc("n"), F.asc("user_id")], 1).select("user_id", "n")


def user_pick_order() -> list[Column]:
    """Rate descending with NULL last, then movie id."""
    return [F.desc_nulls_last("rate"), F.asc("movie_id")]


def user_top_items(ratings: DataFrame, user: int | DataFrame, k: int = 10) -> DataFrame:
    """One user's ``k`` best rating rows by rate (NULL last), then movie id: ``rank, movie_id, rate``.

    ``user`` is an id, or a one-row DataFrame with ``user_id`` (such as
    :func:`most_active_user`), which is broadcast since it holds a single row.
    """
    if isinstance(user, DataFrame):
        rows = ratings.join(F.broadcast(user.select("user_id")), "user_id", "left_semi")
    else:
        rows = ratings.where(F.col("user_id") == F.lit(user))
    return top_k(rows.select("movie_id", "rate"), user_pick_order(), k).select("rank", "movie_id", "rate")


def favourites_avg_rating(ratings: DataFrame, viewers: DataFrame, movies: DataFrame, sex: str,
                          k: int = 10) -> DataFrame:
    """Everyone's mean rating of the most active cohort member's ``k`` best-rated rows, by name.

    Picks are rows, so a movie picked twice joins twice; movies sharing a name merge.
    The picks are at most ``k`` rows, so they are broadcast against all ratings.
    """
    picks = user_top_items(ratings, most_active_user(ratings, viewers, sex), k)
    rated = join_back(picks, movies, ratings.select("movie_id", "rate"))
    return rated.groupBy("movie_name").agg(F.avg("rate").alias("avg_rate")).orderBy("movie_name")


def rate_recode(ratings: DataFrame, cases: Mapping, default: str) -> DataFrame:
    """Rows per distinct rate (NULL is a value) with the rate's label: ``rate, label, n``.

    Counting first means the label is computed once per distinct rate, not per row.
    """
    counts = ratings.groupBy("rate").agg(F.count(F.lit(1)).alias("n"))
    return recode_values(counts, "rate", cases, default).select("rate", "label", "n")


def latest_per_key(rows: DataFrame, key: list[str] = RATING_KEY) -> DataFrame:
    """One row per key: greatest ``rated_at``, then greatest rate (a NULL rate loses).

    A single mergeable aggregate (``max`` of a struct), so it is order-independent,
    idempotent - applying it to its own output changes nothing - and skew-safe.
    """
    best = F.max(F.struct("rated_at", "rate")).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, "_best.rate", "_best.rated_at")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame, sep: str = "|") -> DataFrame:
    """Per genre: rated movies, rating rows and mean rating: ``genre, movies, n, avg_rate``.

    A movie's ``genres`` text is split on ``sep``; a movie counts once in each of its
    genres.  Ratings are aggregated per movie first, so a movie rated millions of
    times adds one row per genre to the shuffle, not one per rating.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rate").alias("_sum"),
                                                F.count("rate").alias("_rated"))
    genres = movies.select("movie_id", F.explode(F.array_distinct(split_fields("genres", sep))).alias("genre"))
    joined = per_movie.join(genres, "movie_id", "inner")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("_n").alias("n"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_rate"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and rate value (NULL is a value): ``movie_id, rate, n``."""
    return ratings.groupBy("movie_id", "rate").agg(F.count(F.lit(1)).alias("n"))
