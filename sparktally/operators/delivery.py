"""What a log collector delivered, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_audit(lines: DataFrame) -> DataFrame:
    """``log, file_name, deliveries, lines, repeats, missing, first_arrival, last_arrival`` per source file.

    ``lines`` has a row per delivered line: ``log, file_name, line_no, arrived_at``.  ``missing`` counts
    the numbers from 1 to the file's greatest one that never came.  The line numbers seen are kept
    as bitmaps of 32,768 numbers, which tasks fill before the shuffle: a file costs one bit per
    line, however often lines are repeated, and no file is ever sorted or gathered whole.
    """
    no = F.col("line_no")
    pieces = lines.groupBy("log", "file_name", F.bitmap_bucket_number(no).alias("bucket")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(no))).alias("lines"),
        F.max(no).alias("last_no"), F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
    positive = F.sum(F.when(F.col("bucket") > 0, F.col("lines")).otherwise(0))  # numbers below 1 have buckets of their own
    files = pieces.groupBy("log", "file_name").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("lines").alias("lines"),
        (F.greatest(F.max("last_no"), F.lit(0)) - positive).alias("missing"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
    return files.select("log", "file_name", "deliveries", "lines", (F.col("deliveries") - F.col("lines")).alias("repeats"), "missing",
                        "first_arrival", "last_arrival")
