"""Reports on students kept as cells: a row is a student, ``info:class`` its class and each ``score:<course>`` a score.

They take live cells, as :func:`sparktally.operators.cells.scan` returns them, so values that were
overwritten or deleted never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_TEXT = r"\A[0-9]{1,9}\z"


def _scores(live: DataFrame) -> DataFrame:
    return live.where(F.col("family") == "score").select("row_key", F.col("qualifier").alias("course"), "value")


def _is_score(value: str) -> Column:
    return F.col(value).rlike(SCORE_TEXT)


def bad_scores(live: DataFrame) -> DataFrame:
    """``row_key, course, value`` of scores that are not one to nine digits."""
    return _scores(live).where(~_is_score("value"))


def class_scores(live: DataFrame) -> DataFrame:
    """``class, course, students, mean_score, best_score, best_student`` over students with a class.

    The best student is the one with the greatest score, of several the one with the smallest row key.
    """
    classes = live.where((F.col("family") == "info") & (F.col("qualifier") == "class")).select("row_key", F.col("value").alias("class"))
    scores = _scores(live).where(_is_score("value")).select("row_key", "course", F.col("value").cast("bigint").alias("score"))
    best = F.min(F.struct((-F.col("score")).alias("below"), "row_key"))
    return (scores.join(classes, "row_key").groupBy("class", "course")
            .agg(F.count(F.lit(1)).alias("students"), F.avg("score").alias("mean_score"), best.alias("best"))
            .select("class", "course", "students", "mean_score", (-F.col("best.below")).alias("best_score"), F.col("best.row_key").alias("best_student")))
