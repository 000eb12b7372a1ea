"""Ordered computations over groups that are cut into ranges, against plain loops.  All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest

from sparktally.operators import allowance, attribution
from sparktally.operators.ranges import in_pieces
from sparktally.operators.restatement import publish_daily_totals
from tests.conftest import physical_plan, rows
from tests.test_logs import lines_frame


@pytest.fixture
def many_ranges(spark):
    """Keeps small inputs in several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranges_are_in_order_and_without_copies(spark, scratch, many_ranges):
    data = [(i % 3, i) for i in range(300)] * 2
    frame = spark.createDataFrame(data, "k int, v int")
    pieces = in_pieces(frame, ["k"], ["v"], f"{scratch}/p").collect()
    assert [(r.k, r.v) for r in sorted(pieces, key=lambda r: (r.piece, r.k, r.v))] == sorted(set(data))
    assert len({r.piece for r in pieces}) > 3
    plan = physical_plan(frame.repartitionByRange("k", "v").distinct())
    assert plan.count("Exchange") == 1


def test_allowance_of_a_phone_with_most_lines(spark, scratch, many_ranges):
    pick = random.Random(4)
    usage = [(pick.choice(["hot", "hot", "hot", "a", "b"]), date(2026, pick.choice([3, 4]), 1), pick.randrange(50), "f", i, pick.randint(-30, 60)) for i in range(2000)]
    frame = spark.createDataFrame(usage + usage[:200], "phone string, month date, millis bigint, file_name string, line_no bigint, bytes bigint")
    used, crossed = Counter(), {}
    for phone, month, ms, _, _, n in sorted(usage):
        used[phone, month] += n
        if used[phone, month] > 2000:
            crossed.setdefault((phone, month), (ms, used[phone, month]))
    found = allowance.crossings(frame, 2000, scratch).selectExpr("phone", "month", "unix_millis(crossed_at)", "used_bytes", "month_bytes")
    assert rows(found, "phone", "month") == [(*key, ms, n, used[key]) for key, (ms, n) in sorted(crossed.items())]


def test_payments_go_to_the_last_click(spark, scratch, many_ranges):
    pick, day = random.Random(6), 86_400_000
    clicks = [(pick.choice("uuuuvw"), pick.randrange(40) * day // 2, pick.choice("123"), "c", i) for i in range(600)]
    payments = [(pick.choice("uuuuvwx"), pick.randrange(60) * day // 2, "p", i) for i in range(300)]
    counts, paid, buyers = Counter(c[2] for c in clicks), Counter(), defaultdict(set)
    for user, at, *_ in payments:
        found = max(((ms, ad) for u, ms, ad, *_ in clicks if u == user and at - 7 * day <= ms <= at), default=None)
        if found:
            paid[found[1]] += 1
            buyers[found[1]].add(user)
    c = spark.createDataFrame(clicks + clicks[:50], "user string, millis bigint, ad string, file_name string, line_no bigint")
    p = spark.createDataFrame(payments + payments[:50], "user string, millis bigint, file_name string, line_no bigint")
    assert rows(attribution.credited_ads(c, p, scratch)) == [(ad, counts[ad], paid[ad], len(buyers[ad])) for ad in "123"]


def test_clicks_and_payments_with_reasons(spark):
    ads = lines_frame(spark, ["5 n x u1 7", "5 n x u1", "5x n x u1 7", "123456789012345 n x u1 7"])
    assert [(r.user, r.millis, r.ad, r.reason) for r in attribution.clicks(ads).collect()] == [
        ("u1", 5, "7", None), ("u1", 5, None, "short"), ("u1", None, "7", "no_time"), ("u1", None, "7", "no_time")]
    tail = "_x_-1_-1_null_null_3_4_9"
    shop = lines_frame(spark, [f"d_u_s_p_1970-01-01 00:00:01{tail}", f"d_u_s_p_1970-02-30 00:00:01{tail}", "d_u_s_p_t_x_1_1_null_null_3_4_9"])
    assert [(r.user, r.millis, r.reason) for r in attribution.payments(shop).collect()] == [("u", 1000, None), ("u", None, "no_time")]


def test_nightly_runs_restate_only_days_with_new_lines(spark, scratch):
    def line(day, n):
        return "\t".join([str(day * 86_400_000 + 5), "p", "m", "ip", "h", "s", "1", "1", str(n), "0", "200"])

    def arrived(day):
        return datetime(1970, 1, 1 + day, 12, tzinfo=UTC)

    lines = [("f", 1, line(0, 10), arrived(0)), ("f", 1, line(0, 10), arrived(0)), ("f", 2, line(1, 5), arrived(1)), ("f", 3, line(0, -3), arrived(2)), ("f", 4, "bad", arrived(2))]
    schema, table = "file_name string, line_no bigint, line string, arrived_at timestamp", f"{scratch}/totals"
    first, second, third = (date(1970, 1, d) for d in (1, 2, 3))
    expected = [(first, first, 1, 10, 10), (second, second, 1, 5, 5), (first, third, 1, -3, 7)]
    assert rows(publish_daily_totals(spark.createDataFrame(lines[:3], schema), table), "run_date") == expected[:2]
    assert rows(publish_daily_totals(spark.createDataFrame(lines, schema), table), "run_date") == expected
    assert rows(publish_daily_totals(spark.createDataFrame(lines, schema), table), "run_date") == expected
    assert rows(publish_daily_totals(spark.createDataFrame(lines, schema), f"{scratch}/at_once"), "run_date") == expected
