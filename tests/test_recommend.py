"""Rating model: holdout selection, accuracy over a constant guess, exact unrated recommendations."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from sparktally.operators import recommend


def synthetic_ratings(spark, users=40, movies=30, seed=3):
    # Made-up ratings from two hidden factors plus noise, rounded to 1..5.
    rng = random.Random(seed)
    u = {i: (rng.uniform(-1, 1), rng.uniform(-1, 1)) for i in range(1, users + 1)}
    m = {j: (rng.uniform(-1, 1), rng.uniform(-1, 1)) for j in range(1, movies + 1)}
    rows = []
    for i in u:
        for j in rng.sample(list(m), 18):
            score = 3 + 1.8 * (u[i][0] * m[j][0] + u[i][1] * m[j][1]) + rng.gauss(0, 0.2)
            rows.append((i, j, int(min(5, max(1, round(score)))), f"2026-03-{1 + rng.randrange(20):02d} 00:00:00"))
    rows += [(1, 1, None, "2026-03-28 00:00:00"), (999, 5, 4, "2026-03-01 00:00:00")]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rate int, rated_at string").withColumn(
        "rated_at", F.col("rated_at").cast("timestamp"))


def test_holdout_is_latest_row_per_qualifying_user(spark):
    current = recommend.current_ratings(synthetic_ratings(spark))
    train, holdout = recommend.holdout_latest(current, min_rows=5)
    data = current.collect()
    by_user = {}
    for r in data:
        by_user.setdefault(r.user_id, []).append(r)
    expected = {(u, max(rs, key=lambda r: (r.rated_at, r.movie_id)).movie_id) for u, rs in by_user.items() if len(rs) >= 5}
    assert {(r.user_id, r.movie_id) for r in holdout.collect()} == expected
    assert train.count() + holdout.count() == len(data)
    assert all(r.rate is not None for r in data)


def test_model_beats_constant_and_recommends_unrated(spark, scratch):
    ratings = synthetic_ratings(spark)
    current = recommend.current_ratings(ratings)
    train, holdout = recommend.holdout_latest(current)
    model = recommend.fit(train, rank=4, reg=0.05, max_iter=15)
    scored = recommend.predict(model, holdout, train)
    assert scored.where(F.col("prediction").isNull()).count() == 0
    mean = train.agg(F.avg("rate")).first()[0]
    model_rmse = recommend.rmse(scored).first().rmse
    const_rmse = recommend.rmse(holdout.withColumn("prediction", F.lit(mean))).first().rmse
    assert model_rmse <= 0.95 * const_rmse
    model.save(f"{scratch}/model")

    recs = recommend.recommend_unrated(model, ratings.select("user_id", "movie_id"), n=5).collect()
    users = {r.id: np.array(r.features) for r in model.als.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.als.itemFactors.collect()}
    rated = {}
    for r in ratings.collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    for user, vec in users.items():
        scores = sorted(((-float(vec @ items[m]), m) for m in items if m not in rated.get(user, set())))[:5]
        got = sorted(((r.rank, r.movie_id) for r in recs if r.user_id == user))
        assert [m for _, m in got] == [m for _, m in scores], user


def test_recommendation_job_against_brute_force(spark, data_dir, scratch):
    from pyspark.ml.recommendation import ALSModel

    from sparktally.plans import recommend as jobs
    base = str(data_dir / "sf0.01")
    recs = jobs.viewer_recommendations(spark, base, out_dir=f"{scratch}/rec").collect()
    model = ALSModel.load(f"{scratch}/rec/model/als")
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rated = {}
    for r in spark.read.parquet(f"{base}/ratings.parquet").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    got = {}
    for r in recs:
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    # a viewer who rated every movie of the catalogue has nothing left to be recommended
    assert set(got) == {u for u in users if set(items) - rated.get(u, set())}
    for user, vec in users.items():
        expected = [m for _, m in sorted((-float(np.float32(vec @ items[m])), m) for m in items
                                         if m not in rated.get(user, set()))[:10]]
        assert [m for _, m in sorted(got.get(user, []))] == expected, user



def test_ids_beyond_32_bits_are_renumbered(spark, scratch):
    shift = 10**12
    ratings = synthetic_ratings(spark).withColumn("user_id", F.col("user_id") + shift) \
        .withColumn("movie_id", F.col("movie_id") + 2 * shift)
    current = recommend.current_ratings(ratings)
    train, holdout = recommend.holdout_latest(current)
    model = recommend.fit(train, rank=4, reg=0.05)
    assert model.users is not None
    index = model.users.collect()
    assert sorted(r._u for r in index) == list(range(len(index)))       # dense, no gaps
    scored = recommend.predict(model, holdout, train)
    assert scored.where(F.col("prediction").isNull()).count() == 0
    mean = train.agg(F.avg("rate")).first()[0]
    const = recommend.rmse(holdout.withColumn("prediction", F.lit(mean))).first().rmse
    assert recommend.rmse(scored).first().rmse <= 0.95 * const
    assert set(scored.columns) == {"user_id", "movie_id", "rate", "rated_at", "prediction"}
    recs = recommend.recommend_unrated(model, ratings.select("user_id", "movie_id"), n=5).collect()
    rated = {(r.user_id, r.movie_id) for r in ratings.collect()}
    assert recs and all(r.user_id > shift and r.movie_id > 2 * shift for r in recs)
    assert not any((r.user_id, r.movie_id) in rated for r in recs)
    model.save(f"{scratch}/big_model")
    assert os.path.exists(f"{scratch}/big_model/users")


def test_dense_index_spans_buckets(spark):
    ids = spark.range(0, 5000).selectExpr("id * 7919 + 3 AS v")
    index = recommend.dense_index(ids, "v", "i", buckets=16)
    got = index.collect()
    assert len(got) == 5000 and sorted(r.i for r in got) == list(range(5000))
    assert len({r.v for r in got}) == 5000


def test_model_job_on_odd_rows(spark, data_dir, scratch):
    from sparktally.plans import recommend as jobs
    base = data_dir / "odd"
    if not base.exists():
        import pytest
        pytest.skip("no odd tables")
    preds = jobs.rating_model_eval(spark, str(base), out_dir=f"{scratch}/odd")
    current = recommend.current_ratings(spark.read.parquet(str(base / "ratings.parquet")))
    train, holdout = recommend.holdout_latest(current)
    assert preds.count() == holdout.count() > 0
    assert preds.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert preds.select("user_id").distinct().count() == preds.count()       # one holdout row per viewer
    mean = train.agg(F.avg("rate")).first()[0]
    const = recommend.rmse(holdout.withColumn("prediction", F.lit(mean))).first().rmse
    assert recommend.rmse(preds).first().rmse <= 0.95 * const


def test_no_ratings_no_recommendations(spark):
    ratings = synthetic_ratings(spark)
    model = recommend.fit(recommend.current_ratings(ratings), rank=2, max_iter=2)
    none = recommend.recommend_unrated(model, ratings.select("user_id", "movie_id").limit(0))
    assert none.count() == 0 and none.columns == ["user_id", "movie_id", "score", "rank"]


def test_blocks_of_viewers_and_movies_give_the_same_recommendations(spark, monkeypatch):
    ratings = synthetic_ratings(spark)
    model = recommend.fit(recommend.current_ratings(ratings), rank=3, max_iter=2)
    pairs = ratings.select("user_id", "movie_id")
    whole = recommend.recommend_unrated(model, pairs, n=4).collect()
    monkeypatch.setattr(recommend, "USER_BLOCK", 7)
    monkeypatch.setattr(recommend, "MOVIE_BLOCK", 5)
    assert {(r.user_id, r.rank, r.movie_id) for r in recommend.recommend_unrated(model, pairs, n=4).collect()} == \
        {(r.user_id, r.rank, r.movie_id) for r in whole}
