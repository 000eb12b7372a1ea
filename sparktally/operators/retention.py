"""Whether shop users come back: weekly cohorts from raw user-action lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, with_fields
from sparktally.operators.actions import DATE_TEXT, SEP


def _day() -> Column:
    """The line's date; NULL unless field 0 is a real one written yyyy-MM-dd."""
    text = field("_f", 0)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _usable() -> Column:
    return (field_count("_f") >= 2) & _day().isNotNull()


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Lines without a user or a date, with ``n_fields`` and ``reason``."""
    reason = F.when(field_count("_f") < 2, "short").otherwise("no_date")
    return with_fields(lines, SEP).where(~_usable()).select("file_name", "line_no", "line", field_count("_f").alias("n_fields"), reason.alias("reason"))


def active_days(lines: DataFrame) -> DataFrame:
    """``user, day`` of every other line."""
    return with_fields(lines, SEP).where(_usable()).select(field("_f", 1).alias("user"), _day().alias("day"))


def weekly_retention(activity: DataFrame) -> DataFrame:
    """``cohort_week, week, cohort_users, active_users, rate``; weeks are named by their Monday.

    A user counts once a week however active, which Spark settles before the shuffle, and then has one row per week.
    """
    weeks = activity.select("user", F.trunc("day", "week").alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort were active in its first week.
    first = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", first).select(
        "cohort_week", "week", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))
