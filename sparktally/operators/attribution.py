"""Which ad led to a shop payment: each payment goes to the ad its buyer clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, log_millis, with_fields
from sparktally.operators import actions
from sparktally.operators.ranges import PIECE, before_piece, in_pieces, within

CLICK_FIELDS = 5
LOOKBACK_DAYS = 7
GROUP, ORDER = ["user"], ["millis", "pays", "ad", "file_name", "line_no"]


def clicks(lines: DataFrame) -> DataFrame:
    """``user, millis, ad`` of raw ad lines with their source columns; ``reason`` says why a line is no click, else it is NULL."""
    f = F.col("_f")
    millis = log_millis(field(f, 0))
    reason = F.when(field_count(f) < CLICK_FIELDS, "short").when(millis.isNull(), "no_time")
    return with_fields(lines, " ").select("file_name", "line_no", "line", field(f, 3).alias("user"), millis.alias("millis"),
                                          field(f, 4).alias("ad"), reason.alias("reason"))


def payments(lines: DataFrame) -> DataFrame:
    """``user, millis`` of the raw action lines that are payments, with their source columns; ``reason`` marks those without a time."""
    f, text = F.col("_f"), field("_f", 4)
    time = F.when(text.rlike(actions.TIME_TEXT), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    staged = actions.with_stage(lines).where(F.col("stage") == "pay")
    return staged.select("file_name", "line_no", "line", field(f, 1).alias("user"), F.unix_millis(time).alias("millis"),
                         F.when(time.isNull(), "no_time").alias("reason"))


def credited_ads(clicks: DataFrame, payments: DataFrame, work_dir: str) -> DataFrame:
    """``ad, clicks, payments, buyers`` for every clicked ad.

    A payment is credited to its user's latest click at or before it, at most seven days earlier; of clicks at
    the same time the greatest ad counts.  Lines delivered twice count once.  Clicks and payments are stored
    together in order at ``<work_dir>/events``, in ranges, so no user's history has to fit one task.
    """
    events = clicks.select(*GROUP, F.lit(False).alias("pays"), "millis", "ad", "file_name", "line_no").unionByName(
        payments.select(*GROUP, F.lit(True).alias("pays"), "millis", F.lit(None).cast("string").alias("ad"), "file_name", "line_no"))
    pieces = in_pieces(events, GROUP, ORDER, f"{work_dir}/events")
    click = F.when(~F.col("pays"), F.struct("millis", "ad"))
    before = F.broadcast(before_piece(pieces, GROUP, F.max(click), lambda c: F.last(c, ignorenulls=True)))
    latest = F.last(click, ignorenulls=True).over(within(GROUP, ORDER).rowsBetween(Window.unboundedPreceding, 0))
    paid = (pieces.withColumn("latest", latest).where("pays").join(before, [PIECE, *GROUP], "left")
            .select("user", "millis", F.coalesce("latest", "before").alias("click")))
    credited = (paid.where(F.col("millis") - F.col("click.millis") <= LOOKBACK_DAYS * 86_400_000).groupBy(F.col("click.ad").alias("ad"))
                .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("user").alias("buyers")))
    clicked = pieces.where("NOT pays").groupBy("ad").agg(F.count(F.lit(1)).alias("clicks"))
    return clicked.join(credited, "ad", "left").select("ad", "clicks", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("payments", "buyers")])
