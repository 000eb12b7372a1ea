"""Rating analytics on a small cohort, covering limits before joins and same-named movies."""

from decimal import Decimal

import pytest

from sparktally.operators import ratings as r
from tests.conftest import rows


@pytest.fixture
def tables(spark):
    viewers = spark.createDataFrame([(1, "M", 18), (2, "M", 25), (3, "F", 18), (4, "F", 18), (5, "f", 18),
                                     (6, None, None)], "user_id long, sex string, age int")
    movies = spark.createDataFrame([(10, "X"), (20, "Y"), (30, "X")], "movie_id long, movie_name string")
    ratings = spark.createDataFrame(
        [(1, 10, 5), (2, 10, 3), (3, 10, 4), (4, 10, 4), (1, 20, 2), (3, 20, 1), (3, 30, 5), (1, 40, 5),
         (2, 40, 5), (5, 10, 1), (6, 10, None), (9, 10, 5)],
        "user_id long, movie_id long, rate int")
    return ratings, viewers, movies


def test_avg_rating_by_age(spark, tables):
    ratings, viewers, _ = tables
    got = dict(rows(r.avg_rating_by_group(ratings, viewers, 10, "age")))
    # age 18: 5, 4, 4, 1 -> 3.50; 25: 3; null age: only a null rate -> null; user 9 is unknown
    assert got == {18: Decimal("3.50"), 25: Decimal("3.00"), None: None}


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (2, 3), (1, 3), (0, 0)], "s long, c long")
    got = [x[0] for x in df.select(r.rounded_mean(df.s, df.c)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.67"), Decimal("0.33"), None]


def test_cohort_stats_threshold_and_limit_before_join(spark, tables):
    ratings, viewers, movies = tables
    assert rows(r.item_rating_stats(ratings, viewers, "M", 1), "movie_id") == [(10, 4.0, 2), (40, 5.0, 2)]
    assert rows(r.top_rated_items(ratings, viewers, movies, "M", 1, 2)) == [(10, "X", 4.0, 2)]
    assert r.top_rated_items(ratings, viewers, movies, "M", 1, 1).count() == 0   # movie 40 is unnamed


def test_most_active_and_favourites(spark, tables):
    ratings, viewers, movies = tables
    assert rows(r.most_active_user(ratings, viewers, "F")) == [(3, 3)]
    assert rows(r.user_top_items(ratings, 3, 2), "rank") == [(1, 30, 5), (2, 10, 4)]
    # picks of user 3 (k=2): movies 30 and 10, both named X -> every rating of 10 and 30
    fav = rows(r.favourites_avg_rating(ratings, viewers, movies, "F", 2))
    assert fav == [("X", pytest.approx((5 + 3 + 4 + 4 + 1 + 5 + 5) / 7))]
    active = rows(r.most_active(ratings, viewers, ("M", "F"), 1), "sex")
    assert active == [("F", 1, 3, 3), ("M", 1, 1, 3)]


def test_null_rates_last_and_recode(spark, tables):
    ratings, _, _ = tables
    extra = ratings.unionByName(spark.createDataFrame([(3, 50, None)], "user_id long, movie_id long, rate int"))
    assert rows(r.user_top_items(extra, 3, 5), "rank")[-1] == (4, 50, None)
    got = rows(r.rate_recode(extra, {1: "first", 2: "second"}, "other"), "rate")
    assert got == [(None, "other", 2), (1, "first", 2), (2, "second", 1), (3, "other", 1), (4, "other", 2),
                   (5, "other", 5)]


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, 1, 3, "2026-03-01 00:00:00"), (1, 1, None, "2026-03-02 00:00:00"), (1, 1, 2, "2026-03-02 00:00:00"),
         (1, 1, 2, "2026-03-02 00:00:00"), (2, 1, None, "2026-03-01 00:00:00")],
        "user_id long, movie_id long, rate int, rated_at string").selectExpr(
        "user_id", "movie_id", "rate", "cast(rated_at as timestamp) rated_at")
    got = [(a, b, c) for a, b, c, _ in rows(r.latest_per_key(df), "user_id")]
    assert got == [(1, 1, 2), (2, 1, None)]
    again = r.latest_per_key(r.latest_per_key(df).unionByName(df))
    assert rows(again, "user_id") == rows(r.latest_per_key(df), "user_id")


def test_merge_table_in_parts_and_replayed(spark, scratch, data_dir):
    import uuid

    from sparktally.sources.versioned import merge_into_table
    schema = "user_id bigint, movie_id bigint, rate int, rated_at timestamp"
    all_rows = spark.read.parquet(str(data_dir / "sf0.01" / "ratings.parquet")).select(
        "user_id", "movie_id", "rate", "rated_at")
    first = all_rows.where("pmod(xxhash64(user_id, movie_id, rated_at), 2) = 0")
    second = all_rows.where("pmod(xxhash64(user_id, movie_id, rated_at), 2) = 1")
    name = f"latest_{uuid.uuid4().hex[:8]}"
    root = f"{scratch}/latest"
    for part in (second, first, second):
        table = merge_into_table(spark, name, root, part, r.latest_per_key, schema)
    assert rows(table) == rows(r.latest_per_key(all_rows))
    locations = {f.rsplit("/", 1)[0] for f in table.inputFiles()}
    assert len(locations) == 1                                  # one snapshot is the table
