"""When a phone used up its monthly data allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import field, utc_day
from sparktally.operators import traffic
from sparktally.operators.ranges import PIECE, before_piece, in_pieces, within

GROUP, ORDER = ["phone", "month"], ["millis", "file_name", "line_no"]


def usage(lines: DataFrame) -> DataFrame:
    """``phone, month, millis, file_name, line_no, bytes`` of every well-formed traffic line with a time."""
    dated = traffic.ok_lines(lines).withColumn("millis", traffic.report_millis()).where(F.col("millis").isNotNull())
    return dated.select(field("_f", 1).alias("phone"), F.trunc(utc_day(F.col("millis")), "month").alias("month"), *ORDER,
                        traffic.all_bytes().alias("bytes"))


def crossings(usage: DataFrame, allowance: int, work_dir: str) -> DataFrame:
    """``phone, month, crossed_at, used_bytes, month_bytes`` of the months in which a phone used more than ``allowance``.

    Usage adds up in order of time, file and line; a line delivered twice counts once, and corrections may
    be negative.  The ordered lines are stored at ``<work_dir>/usage`` in ranges, so a phone with a tenth of
    all lines spreads over tasks: each range adds up its own, starting from what the ones before came to.
    """
    pieces = in_pieces(usage, GROUP, ORDER, f"{work_dir}/usage")
    before = F.broadcast(before_piece(pieces, GROUP, F.sum("bytes"), F.sum))
    running = F.sum("bytes").over(within(GROUP, ORDER).rowsBetween(Window.unboundedPreceding, 0))
    used = pieces.withColumn("running", running).join(before, [PIECE, *GROUP], "left").withColumn("used", F.col("running") + F.coalesce("before", F.lit(0)))
    first = F.min(F.when(F.col("used") > allowance, F.struct(*ORDER, "used")))
    return (used.groupBy(*GROUP).agg(first.alias("first"), F.sum("bytes").alias("month_bytes")).where(F.col("first").isNotNull())
            .select(*GROUP, F.timestamp_millis("first.millis").alias("crossed_at"), F.col("first.used").alias("used_bytes"), "month_bytes"))
