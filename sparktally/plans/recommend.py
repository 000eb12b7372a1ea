"""Rating model jobs: held-out evaluation and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import recommend
from sparktally.plans.common import output_dir
from sparktally.sources.tables import materialize, read_table


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings", ["user_id", "movie_id", "rate", "rated_at"])


def rating_model_eval(spark: SparkSession, base: str, out_dir: str | None = None, rank: int = 10,
                      reg: float = 0.1) -> DataFrame:
    """Fit ALS on all but each qualifying viewer's latest rating, then predict the held-out rows.

    The fitted model is saved to ``<out>/model``; the predictions (``user_id, movie_id,
    rate, prediction``) are stored at ``<out>/predictions`` and returned.
    """
    out = output_dir(spark, "rating_model_eval", out_dir)
    current = materialize(recommend.current_ratings(_ratings(spark, base)), f"{out}/current")
    if current.isEmpty():
        # No rating to learn from: no model and no prediction.
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, rate int, prediction double")
    train, holdout = recommend.holdout_latest(current)
    model = recommend.fit(train, rank=rank, reg=reg)
    model.save(f"{out}/model")
    scored = recommend.predict(model, holdout.select("user_id", "movie_id", "rate"), train)
    return materialize(scored.select("user_id", "movie_id", "rate", "prediction"), f"{out}/predictions")


def viewer_recommendations(spark: SparkSession, base: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Ten movies per viewer that the viewer has not rated, best predicted first, with names."""
    out = output_dir(spark, "viewer_recommendations", out_dir)
    movies = read_table(spark, base, "movies", ["movie_id", "movie_name"])
    ratings = _ratings(spark, base).join(movies.select("movie_id"), "movie_id", "leftsemi")  # only the catalogue is recommended
    current = materialize(recommend.current_ratings(ratings), f"{out}/current")
    if current.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, movie_name string, score double")
    model = recommend.fit(current)
    model.save(f"{out}/model")
    recs = recommend.recommend_unrated(model, ratings.select("user_id", "movie_id"), n)
    named = recs.join(movies, "movie_id", "left")
    return materialize(named.select("user_id", "rank", "movie_id", "movie_name", "score"), f"{out}/result")
