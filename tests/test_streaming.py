"""Streaming reports end equal to the batch reports, across a stop and restart."""

import os

from pyspark.sql import functions as F

from sparktally.operators import cells
from sparktally.streaming import jobs
from tests.conftest import rows


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def run_twice(spark, first, second, landing, out, start):
    """Land ``first``, stream it, stop; land ``second``, restart from the checkpoint."""
    for part in (first, second):
        for piece in part:
            land(piece, landing)
        stream = spark.readStream.schema(first[0].schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.await_all(start(stream, out))


def flow_frame(spark, lines, start_no=1):
    return spark.createDataFrame(
        [("f", start_no + i, line, "2026-03-01 00:00:00") for i, line in enumerate(lines)],
        "file_name string, line_no long, line string, arrived_at string").withColumn(
        "arrived_at", F.col("arrived_at").cast("timestamp"))


def flow(phone, up, down):
    return "\t".join(["1772323617843", phone, "m", "i", "h", "t", "1", "2", up, down, "200"])


def test_flow_check_exactly_once(spark, scratch):
    a = flow_frame(spark, [flow("p1", "1", "2"), "x\ty", flow("p1", "1", "2")])
    b = flow_frame(spark, [flow("p1", "-1", "+2")], start_no=5)
    run_twice(spark, [a], [b], f"{scratch}/in", f"{scratch}/out", jobs.start_flow_check)
    got = rows(jobs.flow_check_result(spark, f"{scratch}/out"), "line_no")
    assert got == [("f", 1, 11, "ok"), ("f", 2, 2, "field_count"), ("f", 3, 11, "ok"), ("f", 5, 11, "bad_number")]


def test_cell_apply_any_order_with_replays(spark, scratch):
    schema = "row_key string, family string, qualifier string, value string, seq long, op string"
    changes = [("r", "info", "q", "a", 1, "put"), ("r", "info", "q", "b", 2, "put"),
               ("r", "info", "q", None, 3, "delete"), ("r", "info", "q", "c", 4, "put"),
               ("s", "info", "q", "x", 5, "put"), ("s", "info", "q", None, 6, "delete"),
               ("t", "bad", "q", "v", 1, "put")]
    newest_first = [spark.createDataFrame([c], schema) for c in reversed(changes)]
    replay = newest_first[:3]
    run_twice(spark, newest_first[:4], newest_first[4:] + replay, f"{scratch}/in", f"{scratch}/out",
              lambda s, o: jobs.start_cell_apply(s, o, ["info", "score"]))
    got = rows(jobs.cell_apply_result(spark, f"{scratch}/out"))
    assert got == rows(cells.scan(cells.valid_changes(spark.createDataFrame(changes, schema), ["info", "score"])))
    assert got == [("r", "info", "q", "c", 4)]
    # the invalid change is in the replayed slice, so both deliveries are quarantined
    assert [r.reason for r in jobs.invalid_cell_changes(spark, f"{scratch}/out").collect()] == ["undeclared_family"] * 2


def test_hourly_clicks_divert_late_lines(spark, scratch):
    hour = 1772323200000          # 2026-03-01 00:00 UTC in epoch milliseconds
    def clicks(items, start):
        return spark.createDataFrame(
            [("f", start + i, f"{ms} P c u {ad}", arrived) for i, (ms, ad, arrived) in enumerate(items)],
            "file_name string, line_no long, line string, arrived_at string").withColumn(
            "arrived_at", F.col("arrived_at").cast("timestamp"))
    a = clicks([(hour + 60_000, "1", "2026-03-01 00:02:00"), (hour + 120_000, "1", "2026-03-01 00:03:00"),
                (hour + 3_700_000, "2", "2026-03-01 01:05:00")], 1)
    b = clicks([(hour + 600_000, "1", "2026-03-01 02:09:00"),        # 1h59m late: counted
                (hour + 600_000, "1", "2026-03-01 02:11:00"),        # 2h01m late: diverted
                (hour + 7_300_000, "2", "2026-03-01 02:05:00")], 10)
    bad = spark.createDataFrame([("f", 30, "-5 P c u 1", "2026-03-01 03:00:00"), ("f", 31, "1 P", "2026-03-01 03:00:00")],
                                "file_name string, line_no long, line string, arrived_at string").withColumn(
        "arrived_at", F.col("arrived_at").cast("timestamp"))
    run_twice(spark, [a], [b, bad], f"{scratch}/in", f"{scratch}/out", jobs.start_ad_hourly_clicks)
    got = [(r.window_start.hour, r.province, r.ad, r.n)
           for r in jobs.ad_hourly_clicks_result(spark, f"{scratch}/out").orderBy("window_start", "ad").collect()]
    assert got == [(0, "P", "1", 3), (1, "P", "2", 1), (2, "P", "2", 1)]
    assert [r.line_no for r in jobs.late_rows(spark, f"{scratch}/out").collect()] == [11]
    assert sorted(r.reason for r in jobs.quarantined_lines(spark, f"{scratch}/out").collect()) == ["short", "untimed"]


def test_a_click_dated_ahead_loses_no_other_click(spark, scratch):
    def clicks(items, start):
        return spark.createDataFrame([("f", start + i, f"{ms} P c 1 7", at) for i, (ms, at) in enumerate(items)],
                                     "file_name string, line_no bigint, line string, arrived_at string").withColumn(
            "arrived_at", F.col("arrived_at").cast("timestamp"))
    base = 1772323200000  # 2026-03-01 00:00 UTC
    day, hour = 86_400_000, 3_600_000
    batches = [clicks([(base + day, "2026-03-01 00:01:00")], 0), clicks([(base + hour, "2026-03-01 01:02:00")], 5),
               clicks([(base + 2 * hour, "2026-03-01 02:02:00")], 9)]
    run_twice(spark, batches[:2], batches[2:], f"{scratch}/in", f"{scratch}/out", jobs.start_ad_hourly_clicks)
    assert jobs.ad_hourly_clicks_result(spark, f"{scratch}/out").agg(F.sum("n")).first()[0] == 3


def test_snapshots_are_idempotent(spark, scratch):
    from sparktally.streaming.snapshots import merge_snapshot, read_snapshot, snapshot_ids
    schema = "k string, n long"
    root = f"{scratch}/snap"
    merge_snapshot(spark, root, schema, ["k"], spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    update = spark.createDataFrame([("a", 5)], schema)
    merge_snapshot(spark, root, schema, ["k"], update, 1)
    merge_snapshot(spark, root, schema, ["k"], update, 1)        # the same batch again: a second attempt
    assert snapshot_ids(root) == [0, 1]
    assert len(os.listdir(f"{root}/batch_id=1")) == 2
    assert rows(read_snapshot(spark, root, schema), "k") == [("a", 5), ("b", 1)]
    os.makedirs(f"{root}/batch_id=2/attempt=unfinished")        # no _SUCCESS: not committed
    assert snapshot_ids(root) == [0, 1]


def test_sink_prunes_only_its_own_snapshots(spark, scratch):
    from sparktally.streaming.snapshots import snapshot_ids, upsert_sink
    schema = "k string, n long"
    root = f"{scratch}/pruned"
    os.makedirs(f"{root}/batch_id=0/attempt=earlier")            # from an earlier run: never touched
    open(f"{root}/batch_id=0/attempt=earlier/_SUCCESS", "w").close()
    sink = upsert_sink(root, schema, ["k"])
    for batch in range(1, 6):
        sink(spark.createDataFrame([(f"k{batch}", batch)], schema), batch)
    assert snapshot_ids(root) == [0, 4, 5]
    assert os.path.exists(f"{root}/batch_id=0/attempt=earlier")


def test_other_streams_equal_batch(spark, scratch):
    from sparktally.operators import actions, ads, lookup, ratings
    from sparktally.operators import text as text_ops

    def lines(items, start=0):
        return flow_frame(spark, items, start_no=start)

    # ads: top three per province
    a1 = lines(["1 P c u 7", "1 P c u 7", "1 P c u 2", "1 Q c u 1", "1 short"])
    a2 = lines(["1 P c u 2", "1 P c u 2", "1 P c u 10"], start=10)
    run_twice(spark, [a1], [a2], f"{scratch}/ads/in", f"{scratch}/ads/out", jobs.start_ad_top3_by_province)
    got = rows(jobs.ad_top3_by_province_result(spark, f"{scratch}/ads/out"))
    assert got == rows(ads.top_ads(ads.ad_counts(ads.clicks(a1.unionByName(a2)))))

    # user actions: hot categories
    act = "2026-03-01_7_s_3_2026-03-01 10:00:00_null_{c}_1_{o}_5_null_null_9"
    c1 = lines([act.format(c="a", o="null"), act.format(c="-1", o="b,b"), "x_y"])
    c2 = lines([act.format(c="b", o="null")], start=10)
    run_twice(spark, [c1], [c2], f"{scratch}/act/in", f"{scratch}/act/out", jobs.start_hot_categories)
    assert rows(jobs.hot_categories_result(spark, f"{scratch}/act/out")) == \
        rows(actions.hot_categories(actions.category_funnel(c1.unionByName(c2))))

    # documents: word counts
    d1 = spark.createDataFrame([("a/1", "x y\tx"), ("b/2", "")], "path string, body string")
    d2 = spark.createDataFrame([("c/3", "y z\n")], "path string, body string")
    run_twice(spark, [d1], [d2], f"{scratch}/wc/in", f"{scratch}/wc/out", jobs.start_word_count)
    assert rows(jobs.word_count_result(spark, f"{scratch}/wc/out")) == \
        rows(text_ops.word_count(text_ops.doc_lines(d1.unionByName(d2))))

    # roster lookup, one answer per request
    roster = spark.createDataFrame([("K1", "Ada"), ("k2", "Bo")], "student_id string, name string")
    directory = lookup.name_directory(roster)
    r1 = spark.createDataFrame([(1, " k1\t"), (2, None)], "request_id long, student_id string")
    r2 = spark.createDataFrame([(3, "K2"), (4, "K9")], "request_id long, student_id string")
    run_twice(spark, [r1], [r2], f"{scratch}/lk/in", f"{scratch}/lk/out",
              lambda s, o, **kw: jobs.start_name_lookup(s, directory, o, **kw))
    assert rows(jobs.name_lookup_result(spark, f"{scratch}/lk/out"), "request_id") == \
        [(1, " k1\t", "Ada", True), (2, None, None, False), (3, "K2", "Bo", True), (4, "K9", None, False)]

    # ratings: latest per key, a late older row and a replay do not win
    schema = "user_id long, movie_id long, rate int, rated_at string"
    def rated(items):
        return spark.createDataFrame(items, schema).withColumn("rated_at", F.col("rated_at").cast("timestamp"))
    g1 = rated([(1, 1, 3, "2026-03-02 00:00:00"), (1, 2, None, "2026-03-01 00:00:00")])
    g2 = rated([(1, 1, 5, "2026-03-01 00:00:00"), (1, 2, 4, "2026-03-01 00:00:00")])
    run_twice(spark, [g1], [g2, g1], f"{scratch}/rt/in", f"{scratch}/rt/out", jobs.start_ratings_merge)
    got = [(u, m, r) for u, m, r, _ in rows(jobs.ratings_merge_result(spark, f"{scratch}/rt/out"), "movie_id")]
    assert got == [(1, 1, 3), (1, 2, 4)]
    assert rows(jobs.ratings_merge_result(spark, f"{scratch}/rt/out")) == \
        rows(ratings.latest_per_key(g1.unionByName(g2)))
