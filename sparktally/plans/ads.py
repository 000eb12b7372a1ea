"""Jobs over raw ad-click lines (table ``ad_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import ads, attribution
from sparktally.plans.common import LINE_COLUMNS, output_dir
from sparktally.sources.quarantine import write_quarantine
from sparktally.sources.tables import materialize, read_table


def _lines(spark: SparkSession, base: str, with_arrival: bool = False) -> DataFrame:
    return read_table(spark, base, "ad_lines", LINE_COLUMNS + (["arrived_at"] if with_arrival else []))


def ad_top3_by_province(spark: SparkSession, base: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Each province's ``n`` most-clicked ads with their clicks, best first.

    Lines with fewer than five fields go to ``<out>/quarantine``; the result to ``<out>/result``.
    """
    out = output_dir(spark, "ad_top3_by_province", out_dir)
    lines = _lines(spark, base)
    write_quarantine(ads.short_lines(lines), f"{out}/quarantine")
    return materialize(ads.top_ads(ads.ad_counts(ads.clicks(lines)), ("province",), n), f"{out}/result")


def ad_top3_by_city(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each (province, city)'s ``n`` most-clicked ads with their clicks, best first."""
    counts = ads.ad_counts(ads.clicks(_lines(spark, base)), ("province", "city"))
    return ads.top_ads(counts, ("province", "city"), n)


def province_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks for every (province, ad) pair that occurs."""
    return ads.ad_counts(ads.clicks(_lines(spark, base)))


def ad_click_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed click records; short lines are quarantined, records written as a table."""
    out = output_dir(spark, "ad_click_records", out_dir)
    lines = _lines(spark, base, with_arrival=True)
    write_quarantine(ads.short_lines(lines), f"{out}/quarantine")
    return materialize(ads.click_records(lines), f"{out}/records")


def province_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct clicking users (as text) and clicks per province."""
    return ads.province_users(ads.clicks(_lines(spark, base)))


def province_city_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct clicking users (as text) and clicks per (province, city)."""
    return ads.province_users(ads.clicks(_lines(spark, base)), ("province", "city"))


def ad_purchase_attribution(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per ad: clicks, the shop payments credited to it and their buyers; lines too short or without a time are quarantined."""
    out = output_dir(spark, "ad_purchase_attribution", out_dir)
    clicks = attribution.clicks(read_table(spark, base, "ad_lines", LINE_COLUMNS))
    payments = attribution.payments(read_table(spark, base, "action_lines", LINE_COLUMNS))
    for rows in (clicks, payments):
        write_quarantine(rows.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"), f"{out}/quarantine")
    return attribution.credited_ads(clicks.where("reason IS NULL"), payments.where("reason IS NULL"), out)
