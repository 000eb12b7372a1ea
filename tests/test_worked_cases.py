"""Reports on a few rows whose answers were worked out by hand."""

from decimal import Decimal

import pytest

from sparktally.operators import actions, ads, ratings
from tests.conftest import rows
from tests.test_logs import action_line, lines_frame


@pytest.fixture(scope="module")
def rated(spark):
    return spark.createDataFrame([(1, 10, 5), (2, 10, 4), (3, 10, 4), (1, 20, 1), (3, 20, 2), (2, 30, None)],
                                 "user_id bigint, movie_id bigint, rate int")


@pytest.fixture(scope="module")
def viewers(spark):
    return spark.createDataFrame([(1, "F", 25), (2, "M", 25), (3, "M", 35)], "user_id bigint, sex string, age int")


def test_genres_count_movies_and_ratings(spark, rated):
    movies = spark.createDataFrame([(10, "Drama|War"), (20, "Drama"), (30, "War"), (40, "Comedy")],
                                   "movie_id bigint, genres string")
    # Drama: 5 + 4 + 4 + 1 + 2 over 5 ratings; War: 13 over 3, the missing rate being a row but no rating.
    got = {g: (n_movies, n, mean) for g, n_movies, n, mean in ratings.genre_rating_stats(rated, movies).collect()}
    assert got == {"Drama": (2, 5, 3.2), "War": (2, 4, pytest.approx(13 / 3))}


def test_histogram_keeps_missing_rates(rated):
    assert set(map(tuple, ratings.rating_histogram(rated).collect())) == {
        (10, 4, 2), (10, 5, 1), (20, 1, 1), (20, 2, 1), (30, None, 1)}


def test_movie_means_by_age_and_sex(rated, viewers):
    rated = rated.where("rate is not null")
    by_age = ratings.rating_stats_by(rated, viewers, "age", exact_decimal=True)
    assert set(map(tuple, by_age.collect())) == {
        (10, 25, 2, Decimal("4.50")), (10, 35, 1, Decimal("4.00")), (20, 25, 1, Decimal("1.00")), (20, 35, 1, Decimal("2.00"))}
    by_sex = ratings.rating_stats_by(rated, viewers, "sex", exact_decimal=False)
    assert set(map(tuple, by_sex.collect())) == {(10, "F", 1, 5.0), (10, "M", 2, 4.0), (20, "F", 1, 1.0), (20, "M", 1, 2.0)}


def test_funnel_per_day(spark):
    lines = lines_frame(spark, [action_line(click="a"), action_line(click="a", date="2026-03-02"),
                                action_line(order="a,b", date="2026-03-02"), action_line(pay="b", date="2026-03-02")])
    assert rows(actions.category_funnel(lines, by_fields=(("day", 0),)), "day", "category") == [
        ("2026-03-01", "a", 1, 0, 0), ("2026-03-02", "a", 1, 1, 0), ("2026-03-02", "b", 0, 1, 1)]


def test_users_per_city(spark):
    lines = lines_frame(spark, ["1 n x u1 7", "2 n x u1 8", "3 n x u2 7", "4 n y u1 7", "5 s x u1 7", "6 n x u3"])
    assert rows(ads.province_users(ads.clicks(lines), ("province", "city")), "province", "city") == [
        ("n", "x", 2, 3), ("n", "y", 1, 1), ("s", "x", 1, 1)]
