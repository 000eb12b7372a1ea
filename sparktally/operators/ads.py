"""Ad-click logs: typed click records, clicks per province and ad, top ads, users.

A raw click line is ``time province city user ad`` separated by single spaces.  Fields
are taken by position as written: a province with a space inside shifts later fields,
a trailing CR stays part of the ad, and nothing is trimmed or case-folded.  Lines with
fewer than five fields cannot be read and are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, millis_to_timestamp, with_fields
from sparktally.operators.ranking import collect_ranked, top_n_per_group

SEP = " "
MIN_FIELDS = 5


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_f`` (fields), ``n_fields`` and ``usable`` (at least five fields)."""
    return (with_fields(lines, SEP)
            .withColumn("n_fields", field_count("_f"))
            .withColumn("usable", F.col("n_fields") >= MIN_FIELDS))


def clicks(lines: DataFrame) -> DataFrame:
    """``province, city, user_id, ad`` of every usable line, repeats included."""
    f = F.col("_f")
    return (parse_lines(lines).where("usable")
            .select(field(f, 1).alias("province"), field(f, 2).alias("city"),
                    field(f, 3).alias("user_id"), field(f, 4).alias("ad")))


def short_lines(lines: DataFrame) -> DataFrame:
    """The lines too short to read, for the quarantine."""
    return (parse_lines(lines).where(~F.col("usable"))
            .select("file_name", "line_no", "line", "n_fields", F.lit("short").alias("reason")))


def click_records(lines: DataFrame) -> DataFrame:
    """Typed click records of usable lines; ``extra_fields`` counts fields beyond five."""
    f = F.col("_f")
    return (parse_lines(lines).where("usable").select(
        "file_name", "line_no", millis_to_timestamp(field(f, 0)).alias("event_time"),
        field(f, 1).alias("province"), field(f, 2).alias("city"), field(f, 3).alias("user_id"),
        field(f, 4).alias("ad"), (F.col("n_fields") - MIN_FIELDS).cast("int").alias("extra_fields"),
        "arrived_at"))


def ad_counts(click_rows: DataFrame, by: tuple[str, ...] = ("province",)) -> DataFrame:
    """Clicks per (``by``, ad): ``*by, ad, n``."""
    return click_rows.groupBy(*by, "ad").agg(F.count(F.lit(1)).alias("n"))


def top_ads(counts: DataFrame, by: tuple[str, ...] = ("province",), n: int = 3) -> DataFrame:
    """Per ``by`` group, up to ``n`` ads as ``array<struct<ad, n>>``, most clicked first.

    Ties go to the smaller ad text in UTF-8 byte order, so '10' beats '2'.
    """
    ranked = top_n_per_group(counts, list(by), [F.desc("n"), F.asc("ad")], n)
    return collect_ranked(ranked, list(by), ["ad", "n"], "ads")


def province_users(click_rows: DataFrame, by: tuple[str, ...] = ("province",)) -> DataFrame:
    """Exact distinct users (as text) and clicks per province (or other ``by`` keys).

    Spark plans the distinct count as an aggregation on (province, user) first, so a
    province with a quarter of all clicks is still spread over many tasks.
    """
    return click_rows.groupBy(*by).agg(F.count_distinct("user_id").alias("users"),
                                       F.count(F.lit(1)).alias("clicks"))
