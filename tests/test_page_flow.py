"""Next pages within sessions, and users who come back.  All action lines are made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import date

from sparktally.operators import page_flow, retention
from tests.conftest import rows
from tests.test_logs import lines_frame


def expected(views):
    """Hops and views counted session by session, from distinct (session, time, file, line, page)."""
    sessions, hops, seen = defaultdict(list), Counter(), Counter()
    for session, *rest in sorted(set(views)):
        sessions[session].append(rest[-1])
    for pages in sessions.values():
        seen.update(pages)
        hops.update(zip(pages, pages[1:]))
    return sorted((a, b, n, seen[a], n / seen[a]) for (a, b), n in hops.items())


def test_hops_of_a_session_larger_than_a_range(spark, scratch):
    pick = random.Random(3)
    views = [("big" if i % 3 else f"s{pick.randrange(90)}", f"10:{pick.randrange(60):02}", f"f{pick.randrange(3)}", i, f"p{pick.randrange(5)}") for i in range(3000)]
    views += pick.sample(views, 500)
    frame = spark.createDataFrame(views, "session string, time string, file_name string, line_no bigint, page string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are a single range
    try:
        assert rows(page_flow.page_conversion(frame, scratch), "from_page", "to_page") == expected(views)
        pieces = spark.read.parquet(f"{scratch}/views")
        assert pieces.where("session = 'big'").select("piece").distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_views_are_lines_with_five_fields(spark):
    lines = lines_frame(spark, ["d_u_s_p_t_x_-1", "d_u_s_p_t", "d_u_s_p", "d_u_s_p___", "d_u___t"])
    assert rows(page_flow.page_views(lines).select("session", "page", "time")) == [("", "", "t"), ("s", "p", "t"), ("s", "p", "t")]
    assert sorted(r.line for r in page_flow.short_lines(lines).collect()) == ["d_u_s_p", "d_u_s_p___"]


def test_weekly_retention(spark):
    # Monday 2026-03-02 starts a week.  User a is active in three weeks, b in the first, c from the second on.
    lines = lines_frame(spark, ["2026-03-01_a", "2026-03-02_a_x", "2026-03-08_a", "2026-03-09_a", "2026-02-23_b", "2026-03-04_c", "2026-03-10_c_y",
                                "2026-02-30_d", "2026-3-01_d", "2026-03-01", ""])
    assert rows(retention.weekly_retention(retention.active_days(lines)), "cohort_week", "week") == [
        (date(2026, 2, 23), date(2026, 2, 23), 2, 2, 1.0), (date(2026, 2, 23), date(2026, 3, 2), 2, 1, 0.5), (date(2026, 2, 23), date(2026, 3, 9), 2, 1, 0.5),
        (date(2026, 3, 2), date(2026, 3, 2), 1, 1, 1.0), (date(2026, 3, 2), date(2026, 3, 9), 1, 1, 1.0)]
    assert sorted((r.line, r.reason) for r in retention.unusable_lines(lines).collect()) == [
        ("", "short"), ("2026-02-30_d", "no_date"), ("2026-03-01", "short"), ("2026-3-01_d", "no_date")]
