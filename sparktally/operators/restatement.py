"""Daily traffic totals as nightly runs publish them, with lines that arrive days late."""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.fields import utc_day
from sparktally.operators import traffic
from sparktally.sources.copy import filesystem

TOTAL_SCHEMA = "day date, new_lines bigint, new_bytes bigint, total_bytes bigint, run_date date"


def publish_daily_totals(lines: DataFrame, table: str) -> DataFrame:
    """Publishes the runs that ``table`` lacks and returns it: ``day, run_date, new_lines, new_bytes, total_bytes``.

    There is a run for each UTC date on which lines arrived.  It takes in that date's lines and adds a row for
    every day they belong to, with the day's total so far; a day's last row is its current total, and
    other days are not touched.  Repeating a run adds nothing.  A date must be over before it is published.
    """
    spark = lines.sparkSession
    fs, path = filesystem(table)
    exists = fs.get_file_info(path).type != pafs.FileType.NotFound
    published = spark.read.schema(TOTAL_SCHEMA).parquet(table) if exists else spark.createDataFrame([], TOTAL_SCHEMA)
    last = published.agg(F.max("run_date")).first()[0]
    arrived = lines.withColumn("run_date", utc_day(F.unix_millis("arrived_at")))
    arrived = arrived.where(F.col("run_date") > F.lit(last)) if last else arrived
    dated = traffic.ok_lines(arrived).where(traffic.report_millis().isNotNull())
    once = dated.select("file_name", "line_no", "run_date", utc_day(traffic.report_millis()).alias("day"), traffic.all_bytes().alias("bytes")
                        ).dropDuplicates(["file_name", "line_no"])
    new = once.groupBy("day", "run_date").agg(F.count(F.lit(1)).alias("new_lines"), F.sum("bytes").alias("new_bytes"))
    current = published.groupBy("day").agg(F.max_by("total_bytes", "run_date").alias("before"))
    so_far = F.sum("new_bytes").over(Window.partitionBy("day").orderBy("run_date"))  # a day has few runs
    rows = new.join(current, "day", "left").withColumn("total_bytes", so_far + F.coalesce("before", F.lit(0)))
    rows.select("day", "new_lines", "new_bytes", "total_bytes", "run_date").write.mode("append").partitionBy("run_date").parquet(table)
    return spark.read.schema(TOTAL_SCHEMA).parquet(table).select("day", "run_date", "new_lines", "new_bytes", "total_bytes")
