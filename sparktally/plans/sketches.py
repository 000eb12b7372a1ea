"""Approximate reports over clicks, ratings, traffic and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.tokens import whitespace_tokens
from sparktally.operators import ads, sketches, traffic
from sparktally.plans.common import LINE_COLUMNS
from sparktally.sources.tables import read_table


def approx_province_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct clicking users per province (HyperLogLog sketch, about 0.8% standard error)."""
    clicks = ads.clicks(read_table(spark, base, "ad_lines", LINE_COLUMNS))
    return sketches.distinct_estimate(clicks, ["province"], "user_id", "users_est")


def approx_movie_raters(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct viewers who rated each movie (HyperLogLog sketch, about 0.8% standard error)."""
    ratings = read_table(spark, base, "ratings", ["movie_id", "user_id"])
    return sketches.distinct_estimate(ratings, ["movie_id"], "user_id", "raters_est")


def approx_flow_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per well-formed line, per site type."""
    rows = traffic.line_bytes(read_table(spark, base, "flow_lines", LINE_COLUMNS))
    return sketches.quantiles(rows, ["site_type"], "bytes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Whitespace tokens making up at least ``support`` of all tokens, with their counts."""
    docs = read_table(spark, base, "doc_files", ["body"])
    words = docs.select(F.explode(whitespace_tokens("body")).alias("word"))
    return sketches.heavy_hitters(words, "word", support)
