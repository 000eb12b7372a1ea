"""Which page a shop visitor opens next, from raw user-action lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, with_fields
from sparktally.operators.actions import SEP
from sparktally.operators.ranges import PIECE, cut_groups, in_pieces, within

NEEDED_FIELDS = 5
SESSION, ORDER = ["session"], ["time", "file_name", "line_no"]


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines too short to be a page view, with ``n_fields``."""
    return with_fields(lines, SEP).withColumn("n_fields", field_count("_f")).where(F.col("n_fields") < NEEDED_FIELDS).drop("_f")


def page_views(lines: DataFrame) -> DataFrame:
    """``session, time, file_name, line_no, page`` of every other line, as written."""
    f = F.col("_f")
    return with_fields(lines, SEP).where(field_count(f) >= NEEDED_FIELDS).select(
        field(f, 2).alias("session"), field(f, 4).alias("time"), "file_name", "line_no", field(f, 3).alias("page"))


def page_conversion(views: DataFrame, work_dir: str) -> DataFrame:
    """``from_page, to_page, hops, views, rate``: the share of a page's views that lead straight on to each next page.

    A session's views are ordered by time, file and line; a line delivered twice is one view.  The ordered
    views are stored at ``<work_dir>/views`` in ranges, so a session of any length spreads over tasks.
    """
    pieces = in_pieces(views, SESSION, ORDER, f"{work_dir}/views")
    # A session's last view in a piece has no next page there.
    hops = pieces.select("page", F.lead("page").over(within(SESSION, ORDER)).alias("next")).groupBy("page", "next").agg(F.count(F.lit(1)).alias("n"))

    ordered = F.struct(*ORDER, "page")
    ends = (pieces.join(F.broadcast(cut_groups(pieces, SESSION)), [PIECE, *SESSION], "left_semi").groupBy(*SESSION, PIECE)
            .agg(F.min(ordered)["page"].alias("first"), F.max(ordered)["page"].alias("page")))
    following = F.lead("first").over(Window.partitionBy(*SESSION).orderBy(PIECE))
    over_borders = ends.select("page", following.alias("next")).where(F.col("next").isNotNull())
    one = F.lit(1).cast("bigint")
    corrections = over_borders.select("page", "next", one.alias("n")).unionByName(
        over_borders.select("page", F.lit(None).cast("string").alias("next"), (-one).alias("n")))
    hops = hops.unionByName(corrections).groupBy("page", "next").agg(F.sum("n").alias("hops"))
    totals = hops.groupBy("page").agg(F.sum("hops").alias("views"))
    return hops.where("next IS NOT NULL").join(totals, "page").select(
        F.col("page").alias("from_page"), F.col("next").alias("to_page"), "hops", "views", (F.col("hops") / F.col("views")).alias("rate"))
