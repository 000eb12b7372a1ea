"""Streaming versions of the reports.

Each ``start_*`` function takes a streaming DataFrame (``spark.readStream...``) and an
output folder, starts its streaming queries and returns them; each ``*_result``
function reads the published result back as a batch DataFrame.  All progress lives
under ``<out>/_checkpoints``: starting again with the same folder resumes where the
previous run stopped, with nothing counted twice or lost.  With ``available_now``
the queries process what is there and stop; otherwise they run every ``interval``.

``state_partitions`` sets how many partitions the stateful operators use.  Spark fixes
that number at a query's first start and keeps it in the checkpoint; size it for the
state, not the input (the session's shuffle default, often 200, makes every
micro-batch run that many state-store tasks).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparktally.functions.fields import epoch_millis_or_null, field
from sparktally.operators import actions, ads, cells, lookup, ratings, text, traffic
from sparktally.sources.copy import filesystem
from sparktally.streaming.snapshots import read_snapshot, replace_sink, upsert_sink


def _state_partitions(start: Callable[..., list[StreamingQuery]]) -> Callable[..., list[StreamingQuery]]:
    """Adds the ``state_partitions`` option: the shuffle setting in force while the queries start."""
    @functools.wraps(start)
    def run(source: DataFrame, *args, state_partitions: int | None = None, **kwargs) -> list[StreamingQuery]:
        if state_partitions is None:
            return start(source, *args, **kwargs)
        conf = source.sparkSession.conf
        previous = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            return start(source, *args, **kwargs)
        finally:
            conf.set("spark.sql.shuffle.partitions", previous)
    return run


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _files(df: DataFrame, out: str, name: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoints/{name}"))
    return _trigger(writer, available_now, interval).start()


def _upsert(agg: DataFrame, out: str, name: str, schema: str, key: Sequence[str], available_now: bool,
            interval: str, then=None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/{name}")
              .foreachBatch(upsert_sink(f"{out}/{name}", schema, key, then)))
    return _trigger(writer, available_now, interval).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to stop (with ``available_now``, once the input is processed)."""
    for q in queries:
        q.awaitTermination()


def _read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by a file sink (its metadata log lists them), or no rows before its first batch."""
    from pyarrow import fs as pafs
    fs, local = filesystem(path)
    if fs.get_file_info(local).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# Traffic -------------------------------------------------------------------------------

QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, n_fields int, reason string"


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines a log stream set aside so far: ``file_name, line_no, line, n_fields, reason``.

    For the traffic-totals, click and action streams; the flow check's rejects are in
    :func:`flow_check_result`.
    """
    return _read_files(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
TOTALS_SCHEMA = "phone string, up bigint, down bigint"


@_state_partitions
def start_traffic_totals(lines: DataFrame, out: str, available_now: bool = True,
                         interval: str = "1 minute") -> list[StreamingQuery]:
    """Running per-phone byte totals over streamed traffic lines; bad numbers quarantined."""
    checked = traffic.with_status(lines)
    bad = checked.where(F.col("status") == "bad_number").select(
        "file_name", "line_no", "line", "n_fields", F.col("status").alias("reason"))
    f = F.col("_f")
    ok = checked.where(F.col("status") == "ok").select(
        field(f, 1).alias("phone"), traffic.up_bytes(f).alias("up"), traffic.down_bytes(f).alias("down"))
    totals = ok.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return [_files(bad, out, "quarantine", available_now, interval),
            _upsert(totals, out, "totals", TOTALS_SCHEMA, ["phone"], available_now, interval)]


def traffic_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """``phone, up, down, total`` as of the last published batch."""
    t = read_snapshot(spark, f"{out}/totals", TOTALS_SCHEMA)
    return t.withColumn("total", F.col("up") + F.col("down"))


RECORD_SCHEMA = ("file_name string, line_no bigint, report_time timestamp, phone string, ap_mac string, "
                 "client_ip string, host string, site_type string, up_packets bigint, down_packets bigint, "
                 "up_bytes bigint, down_bytes bigint, status string")
CHECK_SCHEMA = "file_name string, line_no bigint, n_fields int, status string, line string"


@_state_partitions
def start_flow_check(lines: DataFrame, out: str, available_now: bool = True,
                     interval: str = "1 minute") -> list[StreamingQuery]:
    """Route every streamed traffic line to typed records ('ok') or the quarantine (the rest)."""
    checked = traffic.check_lines(lines)
    rejected = checked.where(F.col("status") != "ok")
    return [_files(traffic.records(lines), out, "records", available_now, interval),
            _files(rejected, out, "quarantine", available_now, interval)]


def flow_check_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per routed line: ``file_name, line_no, n_fields, status``."""
    records = _read_files(spark, f"{out}/records", RECORD_SCHEMA).select(
        "file_name", "line_no", F.lit(traffic.FIELDS).cast("int").alias("n_fields"), F.lit("ok").alias("status"))
    rejected = _read_files(spark, f"{out}/quarantine", CHECK_SCHEMA).select(
        "file_name", "line_no", "n_fields", "status")
    return records.unionByName(rejected)


# Ad clicks -----------------------------------------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, province string, ad string, n bigint"
LATE_SCHEMA = ("file_name string, line_no bigint, line string, event_time timestamp, "
               "arrived_at timestamp")


@_state_partitions
def start_ad_hourly_clicks(lines: DataFrame, out: str, lateness_hours: int = 2, available_now: bool = True,
                           interval: str = "1 minute") -> list[StreamingQuery]:
    """Clicks per (hour of event time, province, ad); lines over ``lateness_hours`` late are diverted.

    Lateness is decided for each line by its own arrival time.  There is no event-time
    watermark: one line dated ahead would push it forward, and on-time lines after it would
    be lost.  The state holds one count per hour, province and ad.
    """
    parsed = (ads.parse_lines(lines).withColumn("_t", field("_f", 0))
              .withColumn("_ms", epoch_millis_or_null(F.col("_t"))))
    timed = F.col("usable") & F.col("_t").rlike(r"\A[0-9]+\z") & F.col("_ms").isNotNull()
    rejected = parsed.where(~timed).select("file_name", "line_no", "line", "n_fields",
                                           F.when(F.col("usable"), "untimed").otherwise("short").alias("reason"))
    events = (parsed.where(timed)
              .withColumn("event_time", F.timestamp_millis(F.col("_ms")))
              .withColumn("_late", F.col("arrived_at") > F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS")))
    late = events.where("_late").select("file_name", "line_no", "line", "event_time", "arrived_at")
    counts = (events.where(~F.col("_late"))
              .groupBy(F.window("event_time", "1 hour"), field("_f", 1).alias("province"), field("_f", 4).alias("ad"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "province", "ad", "n"))
    return [_files(rejected, out, "quarantine", available_now, interval),
            _files(late, out, "late", available_now, interval),
            _upsert(counts, out, "hourly", HOURLY_SCHEMA, ["window_start", "province", "ad"], available_now,
                    interval)]


def ad_hourly_clicks_result(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, window_end, province, ad, n`` as of the last published batch."""
    return read_snapshot(spark, f"{out}/hourly", HOURLY_SCHEMA)


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Click lines diverted as too late: ``file_name, line_no, line, event_time, arrived_at``."""
    return _read_files(spark, f"{out}/late", LATE_SCHEMA)


AD_COUNT_SCHEMA = "province string, ad string, n bigint"
TOP_ADS_SCHEMA = "province string, ads array<struct<ad:string,n:bigint>>"


@_state_partitions
def start_ad_top3_by_province(lines: DataFrame, out: str, n: int = 3, available_now: bool = True,
                              interval: str = "1 minute") -> list[StreamingQuery]:
    """Clicks per (province, ad) kept across restarts; the top ``n`` per province republished per batch."""
    counts = ads.ad_counts(ads.clicks(lines))
    publish = replace_sink(f"{out}/ranking")
    return [_files(ads.short_lines(lines), out, "quarantine", available_now, interval),
            _upsert(counts, out, "counts", AD_COUNT_SCHEMA, ["province", "ad"], available_now, interval,
                    then=lambda merged, batch_id: publish(ads.top_ads(merged, ("province",), n), batch_id))]


def ad_top3_by_province_result(spark: SparkSession, out: str) -> DataFrame:
    """The ranking published after the last batch."""
    return read_snapshot(spark, f"{out}/ranking", TOP_ADS_SCHEMA)


# User actions --------------------------------------------------------------------------

FUNNEL_SCHEMA = "category string, clicks bigint, orders bigint, payments bigint"
HOT_SCHEMA = "rank int, category string, clicks bigint, orders bigint, payments bigint"


@_state_partitions
def start_hot_categories(lines: DataFrame, out: str, k: int = 10, available_now: bool = True,
                         interval: str = "1 minute") -> list[StreamingQuery]:
    """Per-category funnel kept across restarts; the top ``k`` republished after each batch."""
    short = actions.check_lines(lines).where(F.col("status") == "short").select(
        "file_name", "line_no", "line", "n_fields", F.lit("short").alias("reason"))
    publish = replace_sink(f"{out}/ranking")
    return [_files(short, out, "quarantine", available_now, interval),
            _upsert(actions.category_funnel(lines), out, "funnel", FUNNEL_SCHEMA, ["category"], available_now,
                    interval, then=lambda merged, batch_id: publish(actions.hot_categories(merged, k), batch_id))]


def hot_categories_result(spark: SparkSession, out: str) -> DataFrame:
    """The ranking published after the last batch."""
    return read_snapshot(spark, f"{out}/ranking", HOT_SCHEMA)


# Cells ---------------------------------------------------------------------------------

CELL_STATE_SCHEMA = ("row_key string, family string, qualifier string, put_seq bigint, put_value string, "
                     "delete_seq bigint")
INVALID_SCHEMA = ("row_key string, family string, qualifier string, value string, seq bigint, op string, "
                  "reason string")


@_state_partitions
def start_cell_apply(changes: DataFrame, out: str, families: Sequence[str], available_now: bool = True,
                     interval: str = "1 minute") -> list[StreamingQuery]:
    """Keep the current state of every cell from a stream of changes in any order.

    The state per cell is its greatest put (by seq, then value) and its greatest
    delete seq - the delete marker - so an old put arriving late stays dead.
    Duplicated deliveries change nothing.  Invalid changes are quarantined.
    """
    valid = cells.valid_changes(changes, families)
    state = valid.groupBy(*cells.CELL).agg(
        F.max(F.when(F.col("op") == cells.PUT, F.struct("seq", "value"))).alias("_put"),
        F.max(F.when(F.col("op") == cells.DELETE, F.col("seq"))).alias("delete_seq"))
    state = state.select(*cells.CELL, F.col("_put.seq").alias("put_seq"), F.col("_put.value").alias("put_value"),
                         "delete_seq")
    return [_files(cells.invalid_changes(changes, families), out, "quarantine", available_now, interval),
            _upsert(state, out, "state", CELL_STATE_SCHEMA, cells.CELL, available_now, interval)]


def invalid_cell_changes(spark: SparkSession, out: str) -> DataFrame:
    """Changes the cell stream quarantined, with their ``reason``."""
    return _read_files(spark, f"{out}/quarantine", INVALID_SCHEMA)


def cell_apply_result(spark: SparkSession, out: str) -> DataFrame:
    """``row_key, family, qualifier, value, seq`` of every cell with a live put."""
    s = read_snapshot(spark, f"{out}/state", CELL_STATE_SCHEMA)
    live = F.col("put_seq").isNotNull() & (F.col("delete_seq").isNull() | (F.col("put_seq") > F.col("delete_seq")))
    return s.where(live).select(*cells.CELL, F.col("put_value").alias("value"), F.col("put_seq").alias("seq"))


# Text ----------------------------------------------------------------------------------

WORDS_SCHEMA = "word string, n bigint"


@_state_partitions
def start_word_count(files: DataFrame, out: str, available_now: bool = True,
                     interval: str = "1 minute") -> list[StreamingQuery]:
    """Running whitespace-token counts over document files arriving as a stream."""
    counts = text.word_count(text.doc_lines(files))
    return [_upsert(counts, out, "counts", WORDS_SCHEMA, ["word"], available_now, interval)]


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    """``word, n`` as of the last published batch."""
    return read_snapshot(spark, f"{out}/counts", WORDS_SCHEMA)


# Lookup --------------------------------------------------------------------------------

ANSWER_SCHEMA = "request_id bigint, student_id string, name string, found boolean"


@_state_partitions
def start_name_lookup(requests: DataFrame, directory: DataFrame, out: str, available_now: bool = True,
                      interval: str = "1 minute") -> list[StreamingQuery]:
    """Answer each streamed request against a fixed directory (see :func:`lookup.name_directory`).

    Pass a stored directory (written once, read back): the static side is re-read
    by every micro-batch.
    """
    answers = lookup.lookup_names(requests, directory, hot_share=None).select(
        "request_id", "student_id", "name", "found")
    return [_files(answers, out, "answers", available_now, interval)]


def name_lookup_result(spark: SparkSession, out: str) -> DataFrame:
    """Every answer written so far."""
    return _read_files(spark, f"{out}/answers", ANSWER_SCHEMA)


# Ratings -------------------------------------------------------------------------------

LATEST_SCHEMA = "user_id bigint, movie_id bigint, rate int, rated_at timestamp"


@_state_partitions
def start_ratings_merge(rows: DataFrame, out: str, available_now: bool = True,
                        interval: str = "1 minute") -> list[StreamingQuery]:
    """Keep one current rating per (viewer, movie) from a stream in any order, replays included."""
    return [_upsert(ratings.latest_per_key(rows), out, "latest", LATEST_SCHEMA, ratings.RATING_KEY,
                    available_now, interval)]


def ratings_merge_result(spark: SparkSession, out: str) -> DataFrame:
    """The target table as of the last published batch."""
    return read_snapshot(spark, f"{out}/latest", LATEST_SCHEMA)
