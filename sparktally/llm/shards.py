"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their content, so equal ones are neighbours.  Keys drawn with a
probability proportional to size give splitters at the quantiles of the bytes, which cut the order
into many ranges.  A range that turns out too large - a hot key cannot be split by keys - is
subdivided: hot keys by record id, all others by key, so equal records stay neighbours.  Exact sums over the ranges and running sums within them then give each
record its place in the whole order, and the shards are cut from that.  Only SQL functions are
used; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.splitters import range_of
from sparktally.llm.stored import stored

RANGES_PER_SHARD = 24
DRAWS_PER_RANGE = 16  # so the driver receives about 400 keys for each shard
ROW_BYTES = 16  # what a record takes besides its text
TOGETHER = 0.01  # a group of equal texts below this share of a shard is never cut


def shards_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row: where it goes when bytes are shared out evenly.

    ``size`` is the text's UTF-8 bytes plus 16 (a null text has none), ``slot`` the row's place in its
    shard, gapless from 0.  Shards differ by one record, or by one small group of equal texts, which
    stays together.  Rows without an id and repeated rows are placed like any others; shards beyond
    the number of rows stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shards")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD

    luck = F.xxhash64("doc_id", "key", F.lit(7)).bitwiseAND(2**53 - 1) / F.lit(2.0**53)
    drawn = rows.where(luck * F.lit(float(total)) < F.col("size") * F.lit(float(ranges * DRAWS_PER_RANGE)))
    keys = sorted(r[0] for r in drawn.select("key").collect())
    splitters = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []

    ranged = rows.withColumn("part", range_of(F.col("key"), splitters))
    most = F.lit(2.0 * total / ranges)
    pieces = ranged.groupBy("part").agg(F.ceil(F.sum("size") / most).alias("pieces"))  # one row for each range
    ranged = ranged.join(F.broadcast(pieces), "part")
    hot = (ranged.where("pieces > 1").groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
           .select("key", F.lit(True).alias("hot")))  # at most half as many as ranges
    by = F.when(F.col("hot"), F.xxhash64("doc_id", "size", F.lit(11))).otherwise(F.xxhash64("key", F.lit(11)))
    ranged = ranged.join(F.broadcast(hot), "key", "left").withColumn("piece", F.pmod(by, F.col("pieces"))).drop("pieces", "hot")

    sums = ranged.groupBy("part", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)  # at most three rows a range
    sums = sums.select("part", "piece", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")))
    inside = Window.partitionBy("part", "piece").orderBy("key", "doc_id", "size")
    same = Window.partitionBy("part", "piece", "key")
    placed = (ranged.join(F.broadcast(sums), ["part", "piece"])
              .withColumn("end", F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("index", F.col("n_before") + F.row_number().over(inside) - 1)
              .withColumn("start", F.col("end") - F.col("size"))
              .withColumn("group_start", F.min("start").over(same)).withColumn("group_end", F.max("end").over(same)))
    small = F.col("group_end") - F.col("group_start") <= F.lit(TOGETHER * total / shards)
    middle = F.when(small, F.col("group_start") + F.col("group_end")).otherwise(F.col("start") + F.col("end")) / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard", "index"), "shards")
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first"))  # one row a shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first")).alias("slot"))
