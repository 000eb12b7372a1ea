"""Movies with common fans, against counting every pair."""

import random
from datetime import datetime
from itertools import combinations

import pytest

from sparktally.operators import similarity
from tests.conftest import rows


def test_latest_rate_decides_who_is_a_fan(spark):
    def at(hour):
        return datetime(2026, 3, 1, hour)

    rated = [(1, 1, 5, at(1)), (1, 1, 3, at(2)), (1, 2, 2, at(1)), (1, 2, 4, at(2)), (1, 3, None, at(1)), (1, 3, 4, at(1)),
             (1, 4, 5, at(1)), (1, 4, None, at(2)), (2, 1, 4, at(1)), (2, 1, 4, at(1))]
    frame = spark.createDataFrame(rated, "user_id bigint, movie_id bigint, rate int, rated_at timestamp")
    assert rows(similarity.fans(frame)) == [(1, 2), (1, 3), (2, 1)]


@pytest.fixture
def likes():
    """Sixty viewers with a few movies each, three who like nearly everything and one movie that nearly all like."""
    pick = random.Random(5)
    liked = {u: set(pick.sample(range(40), pick.randint(1, 9))) | {0} for u in range(60)}
    liked |= {100: set(range(40)), 101: set(range(38)), 102: set(range(30))}
    return liked


@pytest.mark.parametrize(("min_shared", "group"), [(1, 128), (4, 128), (4, 3), (10, 2)])
def test_shared_fans_equal_brute_force(spark, likes, monkeypatch, min_shared, group):
    monkeypatch.setattr(similarity, "GROUP", group)
    frame = spark.createDataFrame([(u, m) for u, movies in likes.items() for m in movies], "user_id bigint, movie_id bigint")
    shared = {(a, b): sum(a in m and b in m for m in likes.values()) for a, b in combinations(range(40), 2)}
    assert rows(similarity.shared_fans(frame, min_shared), "a", "b") == [(a, b, n) for (a, b), n in sorted(shared.items()) if n >= min_shared]


def test_more_pairs_are_counted_by_more_tasks(spark, likes, monkeypatch):
    frame = spark.createDataFrame([(u, m) for u, movies in likes.items() for m in movies], "user_id bigint, movie_id bigint")
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 40, raising=False)
    assert similarity.shared_fans(frame, 4).rdd.getNumPartitions() > 20


def test_similar_items_are_ranked_both_ways(spark):
    # Movie 1 has fans 0-3, movie 2 has 0-2, movie 3 has 2 and 3, movie 4 has 9.
    frame = spark.createDataFrame([(u, m) for m, users in {1: (0, 1, 2, 3), 2: (0, 1, 2), 3: (2, 3), 4: (9,)}.items() for u in users],
                                  "user_id bigint, movie_id bigint")
    assert rows(similarity.similar_items(frame, min_shared=1, k=2), "movie_id", "rank") == [
        (1, 1, 2, 3, 0.75), (1, 2, 3, 2, 0.5), (2, 1, 1, 3, 0.75), (2, 2, 3, 1, 0.25), (3, 1, 1, 2, 0.5), (3, 2, 2, 1, 0.25)]
