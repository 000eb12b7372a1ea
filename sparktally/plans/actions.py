"""Jobs over raw shop user-action lines (table ``action_lines``).

Each job takes the session and the folder holding the tables; jobs that publish or
quarantine rows write below ``out_dir`` (a fresh folder under the shared folder when
not given) and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import actions, page_flow, retention
from sparktally.plans.common import LINE_COLUMNS, output_dir
from sparktally.sources.quarantine import write_quarantine
from sparktally.sources.tables import materialize, read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "action_lines", LINE_COLUMNS)


def _quarantine_short(lines: DataFrame, out: str) -> None:
    short = actions.check_lines(lines).where(F.col("status") == "short")
    write_quarantine(short.select("file_name", "line_no", "line", "n_fields", F.lit("short").alias("reason")),
                     f"{out}/quarantine")


def hot_categories_top10(spark: SparkSession, base: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` categories with most clicks, then orders, then payments.

    Short lines go to ``<out>/quarantine``; the ranked rows are written to ``<out>/result``.
    """
    out = output_dir(spark, "hot_categories_top10", out_dir)
    lines = _lines(spark, base)
    _quarantine_short(lines, out)
    return materialize(actions.hot_categories(actions.category_funnel(lines), k), f"{out}/result")


def category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, orders and payments for every category, in one pass."""
    return actions.category_funnel(_lines(spark, base))


def daily_category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, orders and payments per action date (as written) and category."""
    return actions.category_funnel(_lines(spark, base), by_fields=(("day", 0),))


def action_stages(spark: SparkSession, base: str) -> DataFrame:
    """One row per category contribution of each line: ``file_name, line_no, category, stage``."""
    return actions.stages(_lines(spark, base))


def action_line_check(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every line marked 'ok' or 'short' with its field count; short lines are quarantined."""
    out = output_dir(spark, "action_line_check", out_dir)
    lines = _lines(spark, base)
    _quarantine_short(lines, out)
    return actions.check_lines(lines).select("file_name", "line_no", "n_fields", "status")


def action_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of the lines with all 13 fields; other lines are quarantined."""
    out = output_dir(spark, "action_records", out_dir)
    lines = _lines(spark, base)
    other = actions.with_record_fields(lines).where(F.col("n_fields") != actions.RECORD_FIELDS)
    write_quarantine(other.select("file_name", "line_no", "line", "n_fields",
                                  F.lit("field_count").alias("reason")), f"{out}/quarantine")
    return materialize(actions.records(lines), f"{out}/records")


def hot_category_top_sessions(spark: SparkSession, base: str, k: int = 10, n: int = 10) -> DataFrame:
    """For each of the ``k`` hot categories, the ``n`` sessions that clicked it most."""
    lines = _lines(spark, base)
    hot = actions.hot_categories(actions.category_funnel(lines), k)
    return actions.top_sessions(lines, hot, n)


def page_conversion(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The share of each page's views that lead straight on to each next page; lines without a time are quarantined."""
    out = output_dir(spark, "page_conversion", out_dir)
    lines = _lines(spark, base)
    write_quarantine(page_flow.short_lines(lines).withColumn("reason", F.lit("short")), f"{out}/quarantine")
    return page_flow.page_conversion(page_flow.page_views(lines), out)


def shop_user_retention(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Of the users first seen in each week, the share active in each week since; lines without a user and a date are quarantined."""
    out = output_dir(spark, "shop_user_retention", out_dir)
    lines = _lines(spark, base)
    write_quarantine(retention.unusable_lines(lines), f"{out}/quarantine")
    return retention.weekly_retention(retention.active_days(lines))
