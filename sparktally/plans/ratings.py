"""Jobs over ``ratings``, ``viewers`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import ratings as r
from sparktally.operators import similarity
from sparktally.plans.common import output_dir, table_name
from sparktally.sources.tables import materialize, read_table
from sparktally.sources.versioned import merge_into_table

RATING_COLUMNS = ["user_id", "movie_id", "rate", "rated_at"]


def _ratings(spark: SparkSession, base: str, with_time: bool = False) -> DataFrame:
    return read_table(spark, base, "ratings", RATING_COLUMNS if with_time else RATING_COLUMNS[:3])


def _viewers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "viewers", ["user_id", "sex", "age"])


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies", ["movie_id", "movie_name"])


def movie_age_avg_rating(spark: SparkSession, base: str, movie_id: int = 1) -> DataFrame:
    """One movie's mean rating per viewer age value, rounded half up to two decimals."""
    return r.avg_rating_by_group(_ratings(spark, base), _viewers(spark, base), movie_id, "age")


def cohort_movie_stats(spark: SparkSession, base: str, sex: str = "M", more_than: int = 50) -> DataFrame:
    """Per movie, mean rating and rating count within a sex cohort, for counts above ``more_than``."""
    return r.item_rating_stats(_ratings(spark, base), _viewers(spark, base), sex, more_than)


def male_top_rated_movies(spark: SparkSession, base: str, sex: str = "M", more_than: int = 50,
                          k: int = 10) -> DataFrame:
    """The ``k`` movies a cohort rates highest among those it rated more than ``more_than`` times."""
    return r.top_rated_items(_ratings(spark, base), _viewers(spark, base), _movies(spark, base), sex, more_than, k)


def top_female_rater(spark: SparkSession, base: str, sex: str = "F") -> DataFrame:
    """The cohort member with most ratings, and that count."""
    return r.most_active_user(_ratings(spark, base), _viewers(spark, base), sex)


def top_female_rater_favourites(spark: SparkSession, base: str, sex: str = "F", k: int = 10) -> DataFrame:
    """Everyone's mean rating of the most active cohort member's ``k`` best-rated movies, by name."""
    return r.favourites_avg_rating(_ratings(spark, base), _viewers(spark, base), _movies(spark, base), sex, k)


def viewer_top_movies(spark: SparkSession, base: str, user_id: int = 1, k: int = 10) -> DataFrame:
    """One viewer's ``k`` best rating rows, by rate then movie id."""
    return r.user_top_items(_ratings(spark, base), user_id, k)


def movie_age_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rating count and two-decimal mean per movie and viewer age value."""
    return r.rating_stats_by(_ratings(spark, base), _viewers(spark, base), "age", exact_decimal=True)


def movie_sex_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rating count and mean per movie and stored sex value."""
    return r.rating_stats_by(_ratings(spark, base), _viewers(spark, base), "sex", exact_decimal=False)


def most_active_raters_by_sex(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` viewers with most ratings within each of the sexes M and F."""
    return r.most_active(_ratings(spark, base), _viewers(spark, base), ("M", "F"), k)


# The labelling cases of the rate recode report: rate 1 is 'first', rate 2 'second'.
RATE_CASES = {1: "first", 2: "second"}
RATE_FALLBACK = "other"


def rate_recode(spark: SparkSession, base: str) -> DataFrame:
    """Rows per rating value with its label (first matching case, else the fallback)."""
    return r.rate_recode(_ratings(spark, base), RATE_CASES, RATE_FALLBACK)


def ratings_merge_latest(spark: SparkSession, base: str, table: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Upsert all ratings into a table holding one current rating per (viewer, movie).

    The table is created when absent; merging the same rows again changes nothing.
    """
    out = output_dir(spark, "ratings_merge_latest", out_dir)
    name = table or table_name("ratings_latest", out)
    return merge_into_table(spark, name, f"{out}/table", _ratings(spark, base, with_time=True),
                            r.latest_per_key, "user_id bigint, movie_id bigint, rate int, rated_at timestamp")


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rated movies, rating rows and mean rating per genre ('|'-separated ``movies.genres``)."""
    movies = read_table(spark, base, "movies", ["movie_id", "genres"])
    return r.genre_rating_stats(_ratings(spark, base), movies)


def movie_rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per movie and rate value, the distribution behind each mean."""
    return r.rating_histogram(_ratings(spark, base))


def similar_movies(spark: SparkSession, base: str, min_shared: int = 10, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For each movie, the ``k`` movies whose fans overlap most with its own, among those sharing at least ``min_shared``.

    Who is a fan of what is stored at ``<out>/fans`` first, since counting reads it several times.
    """
    out = output_dir(spark, "similar_movies", out_dir)
    movies = _movies(spark, base)
    fans = materialize(similarity.fans(_ratings(spark, base, with_time=True)).join(movies, "movie_id", "left_semi"), f"{out}/fans")
    names = movies.select(F.col("movie_id").alias("similar_id"), F.col("movie_name").alias("similar_name"))
    return similarity.similar_items(fans, min_shared, k).join(names, "similar_id").select(
        "movie_id", "rank", "similar_id", "similar_name", "shared", "similarity")
