"""Latent-factor rating models (alternating least squares) and recommendations.

Training data is the current rating per (viewer, movie) - see
:func:`sparktally.operators.ratings.latest_per_key` - without NULL rates.  Spark's
ALS factorizes the rating matrix in blocks spread over the executors; no step
gathers ratings on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.ranking import top_n_per_group
from sparktally.operators.ratings import latest_per_key


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current, non-NULL rating per (user_id, movie_id): ``user_id, movie_id, rate, rated_at``."""
    return latest_per_key(ratings).where(F.col("rate").isNotNull())


def holdout_latest(current: DataFrame, min_rows: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split into (train, holdout): the holdout is each viewer's latest row.

    Only viewers with at least ``min_rows`` rows give one; latest means greatest
    ``rated_at``, ties by greatest ``movie_id``.  Found by one aggregate per viewer,
    so a very active viewer never lands whole in one task.
    """
    last = (current.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("rated_at", "movie_id")).alias("_last"))
            .where(F.col("_n") >= min_rows)
            .select("user_id", F.col("_last.movie_id").alias("movie_id")))
    holdout = current.join(last, ["user_id", "movie_id"], "left_semi")
    train = current.join(last, ["user_id", "movie_id"], "left_anti")
    return train, holdout


INT_MAX = 2**31 - 1
UNKNOWN = -1          # the factor id given to a viewer or movie the model has not seen


def dense_index(ids: DataFrame, column: str, out: str, buckets: int = 1024) -> DataFrame:
    """``column, out``: the distinct values of ``column`` numbered 0, 1, 2, ... without gaps.

    Values are hashed into ``buckets``; each bucket numbers its values with a window
    of its own, and a bucket's offset is the number of values in the buckets before
    it (a running sum over ``buckets`` rows).  No task sees more than one bucket.
    """
    distinct = ids.select(column).where(F.col(column).isNotNull()).distinct() \
        .withColumn("_b", F.pmod(F.xxhash64(column), F.lit(buckets)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    numbered = distinct.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(column)) - 1)
    joined = numbered.join(F.broadcast(offsets.select("_b", "_offset")), "_b")
    return joined.select(column, (F.coalesce("_offset", F.lit(0)) + F.col("_rn")).cast("int").alias(out))


@dataclass
class RatingModel:
    """A fitted ALS model and, when ids were renumbered, the id tables to map through."""

    als: ALSModel
    users: DataFrame | None = None      # user_id, _u
    movies: DataFrame | None = None     # movie_id, _m

    def save(self, path: str) -> None:
        """Write the factors to ``<path>/als`` and any id tables beside them."""
        self.als.save(f"{path}/als")
        if self.users is not None:
            self.users.write.parquet(f"{path}/users")
            self.movies.write.parquet(f"{path}/movies")

    def to_factor_ids(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the model's id columns; unknown ids get ``UNKNOWN``."""
        if self.users is None:
            out = rows.withColumn("_u", F.col("user_id").cast("int"))
            return out.withColumn("_m", F.col("movie_id").cast("int")) if "movie_id" in rows.columns else out
        mapped = rows.join(self.users, "user_id", "left")
        if "movie_id" in rows.columns:
            mapped = mapped.join(self.movies, "movie_id", "left")
            mapped = mapped.withColumn("_m", F.coalesce("_m", F.lit(UNKNOWN)))
        return mapped.withColumn("_u", F.coalesce("_u", F.lit(UNKNOWN)))

    def factors(self) -> tuple[DataFrame, DataFrame]:
        """``user_id, features`` of every viewer and ``movie_id, features`` of every movie the model knows."""
        viewers, movies = self.als.userFactors, self.als.itemFactors
        if self.users is None:
            return (viewers.select(F.col("id").cast("bigint").alias("user_id"), "features"),
                    movies.select(F.col("id").cast("bigint").alias("movie_id"), "features"))
        return (viewers.join(self.users, viewers.id == self.users["_u"]).select("user_id", "features"),
                movies.join(self.movies, movies.id == self.movies["_m"]).select("movie_id", "features"))


def _ids_fit(train: DataFrame) -> bool:
    bounds = train.agg(F.min("user_id"), F.max("user_id"), F.min("movie_id"), F.max("movie_id")).first()
    return all(v is None or 0 <= v <= INT_MAX for v in bounds)


def fit(train: DataFrame, rank: int = 10, reg: float = 0.1, max_iter: int = 10, seed: int = 7) -> RatingModel:
    """Fit ALS on ``user_id, movie_id, rate`` (explicit ratings).

    ALS keys its factors by 32-bit integers.  Ids that fit are used as they are;
    otherwise viewers and movies are renumbered with :func:`dense_index` and the
    model maps through those tables.
    """
    if _ids_fit(train):
        users = movies = None
        data = train.select(F.col("user_id").cast("int").alias("_u"), F.col("movie_id").cast("int").alias("_m"),
                            "rate")
    else:
        users, movies = dense_index(train, "user_id", "_u"), dense_index(train, "movie_id", "_m")
        data = train.join(users, "user_id").join(movies, "movie_id").select("_u", "_m", "rate")
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, seed=seed, userCol="_u", itemCol="_m",
              ratingCol="rate", coldStartStrategy="nan", nonnegative=False)
    return RatingModel(als.fit(data.withColumn("rate", F.col("rate").cast("float"))), users, movies)


def predict(model: RatingModel, rows: DataFrame, train: DataFrame) -> DataFrame:
    """Adds ``prediction`` (double, never NULL), clipped to the training rate range.

    A movie or viewer absent from training gets the viewer's mean training rate, or
    the overall mean when the viewer is unknown too.
    """
    stats = train.agg(F.struct(F.avg("rate").alias("m"), F.min("rate").cast("double").alias("lo"),
                               F.max("rate").cast("double").alias("hi"))).scalar()
    user_mean = train.groupBy("user_id").agg(F.avg("rate").alias("_user_mean"))
    scored = model.als.transform(model.to_factor_ids(rows)).withColumnRenamed("prediction", "_als")
    scored = scored.join(user_mean, "user_id", "left")
    als = F.when(~F.isnan("_als"), F.col("_als").cast("double"))
    raw = F.coalesce(als, F.col("_user_mean"), stats["m"])
    clipped = F.least(F.greatest(raw, stats["lo"]), stats["hi"])
    return scored.withColumn("prediction", clipped).drop("_als", "_user_mean", "_u", "_m")


def rmse(df: DataFrame, label: str = "rate", prediction: str = "prediction") -> DataFrame:
    """One-row DataFrame with the root mean squared error."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


USER_BLOCK, MOVIE_BLOCK = 4096, 65_536      # viewers and movies scored in one task at a time


def recommend_unrated(model: RatingModel, rated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scored movies per viewer among those the viewer has not rated.

    ``rated`` holds ``user_id, movie_id`` of every rating.  Every viewer is scored against every
    movie, a block of viewers with a block of movies at a time.  Rated movies are left out
    before the best are taken, so at most ``n`` rows per viewer leave a block.
    """
    viewers, movies = model.factors()
    seen = rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    viewers = viewers.join(seen, "user_id")
    u_blocks, m_blocks = (int(df.count() / size) + 1 for df, size in ((viewers, USER_BLOCK), (movies, MOVIE_BLOCK)))
    u = F.pmod(F.xxhash64("user_id"), F.lit(u_blocks)).alias("u")
    m = F.pmod(F.xxhash64("movie_id"), F.lit(m_blocks)).alias("m")
    left = viewers.select("*", u, F.explode(F.expr(f"sequence(0L, {m_blocks - 1}L)")).alias("m"))
    right = movies.select("*", m, F.explode(F.expr(f"sequence(0L, {u_blocks - 1}L)")).alias("u"))

    def best(viewers: pa.Table, movies: pa.Table) -> pa.Table:
        return _best_unrated(viewers, movies, n)

    found = left.groupBy("u", "m").cogroup(right.groupBy("u", "m")).applyInArrow(
        best, "user_id bigint, movie_id bigint, score double")
    return top_n_per_group(found, ["user_id"], [F.desc("score"), F.asc("movie_id")], n)


def _best_unrated(viewers: pa.Table, movies: pa.Table, n: int) -> pa.Table:
    """``user_id, movie_id, score``: the ``n`` best of ``movies`` for each of ``viewers``, without those in ``seen``."""
    movies = movies.sort_by("movie_id")
    ids = movies["movie_id"].to_numpy()
    users, items, scores = [], [], []
    if len(ids) and len(viewers):
        factors = _matrix(movies)
        for user, row, seen in zip(viewers["user_id"].to_pylist(), _matrix(viewers), viewers["seen"], strict=True):
            score = (factors @ row).astype(np.float32)
            rated = seen.values.to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
            score[place[ids[place] == rated]] = -np.inf
            least = np.partition(score, -n)[-n] if len(score) > n else -np.inf
            top = np.flatnonzero((score >= least) & (score > -np.inf))
            top = top[np.argsort(-score[top], kind="stable")[:n]]  # of equal scores the smaller id first
            users.append(np.full(len(top), user))
            items.append(ids[top])
            scores.append(score[top])
    columns = [np.concatenate(c).astype(t) if c else np.empty(0, t) for c, t in ((users, "i8"), (items, "i8"), (scores, "f8"))]
    return pa.table(columns, ["user_id", "movie_id", "score"])


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["features"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
