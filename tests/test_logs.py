"""User-action, ad-click and traffic log jobs on small hand-built logs, odd lines included."""

from pyspark.sql import functions as F

from sparktally.operators import actions, ads
from tests.conftest import rows


def lines_frame(spark, lines):
    return spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def action_line(click="-1", order="null", pay="null", session="s1", date="2026-03-01"):
    fields = [date, "7", session, "3", f"{date} 10:00:00", "null", click, "1" if click != "-1" else "-1",
              order, "null" if order == "null" else "5", pay, "null" if pay == "null" else "6", "9"]
    return "_".join(fields)


def test_category_funnel_and_ranking(spark):
    lines = lines_frame(spark, [
        action_line(click="a"),
        action_line(click="b", order="a", pay="a"),          # a click only: one stage per line
        action_line(order="b,b,c", pay="a"),                 # repeated list ids count
        action_line(pay="a,c"),
        action_line(),                                       # no stage
        "2026-03-01_7_s1_3_2026-03-01 10:00:00_null",       # short: no field 6
        "2026-03-01_7_s1_3_2026-03-01 10:00:00_null_-1_x",   # short: field 8 missing
    ])
    funnel = actions.category_funnel(lines)
    assert rows(funnel, "category") == [("a", 1, 0, 1), ("b", 1, 2, 0), ("c", 0, 1, 1)]
    hot = actions.hot_categories(funnel, 10)
    assert rows(hot, "rank") == [(1, "b", 1, 2, 0), (2, "a", 1, 0, 1), (3, "c", 0, 1, 1)]
    check = {r.line_no: (r.n_fields, r.status) for r in actions.check_lines(lines).collect()}
    assert check[6] == (6, "short") and check[7] == (8, "short") and check[5] == (13, "ok")
    stages = rows(actions.stages(lines).groupBy("category", "stage").count(), "category", "stage")
    assert stages == [("a", "click", 1), ("a", "pay", 1), ("b", "click", 1), ("b", "order", 2),
                      ("c", "order", 1), ("c", "pay", 1)]


def test_hot_category_sessions_ties_by_session(spark):
    lines = lines_frame(spark, [action_line(click="a", session=s) for s in ["s2", "s1", "s2", "s3", "s1"]]
                        + [action_line(click="b", session="s9")])
    funnel = actions.category_funnel(lines)
    top = actions.top_sessions(lines, actions.hot_categories(funnel, 1), n=2)
    assert rows(top, "rank") == [("a", 1, "s1", 2), ("a", 2, "s2", 2)]


def test_action_records_types(spark):
    lines = lines_frame(spark, [
        "2026-03-01_12_sess_4_2026-03-01 08:09:10_rain coat_-1_-1_1,2,2_7,8_null_null_3",
        "2026-13-01_x1_sess_-4_2026-03-01 8:09:10_null_5_6_null_null_null_null_3",
        "too_short",
    ])
    got = {r.line_no: r for r in actions.records(lines).collect()}
    assert set(got) == {1, 2}
    a, b = got[1], got[2]
    assert str(a.action_date) == "2026-03-01" and a.user_id == 12 and a.page_id == 4
    assert a.action_time.isoformat().startswith("2026-03-01T08:09:10")
    assert a.search_keyword == "rain coat" and a.click_category is None
    assert a.order_categories == ["1", "2", "2"] and a.pay_categories is None
    assert b.action_date is None and b.user_id is None and b.page_id is None and b.action_time is None
    assert b.click_category == "5"


def test_top_ads_per_province(spark):
    clicks = [f"1 n c u {ad}" for ad in ["7", "7", "7", "5", "5", "2", "10"]] + ["1 s c u 1"]
    lines = lines_frame(spark, clicks + ["1 short", "1 x  u 4", "1 n c u 7\r"])
    counts = ads.ad_counts(ads.clicks(lines))
    top = {r.province: [(a.ad, a.n) for a in r.ads] for r in ads.top_ads(counts).collect()}
    assert top["n"] == [("7", 3), ("5", 2), ("10", 1)]     # '10' beats '2' as text
    assert top["s"] == [("1", 1)]
    assert top["x"] == [("4", 1)]                          # doubled space: empty city field
    short = ads.short_lines(lines).collect()
    assert [r.line for r in short] == ["1 short"]
    timed = lines.withColumn("arrived_at", F.lit("2026-03-02 00:00:00").cast("timestamp"))
    recs = {r.line_no: r for r in ads.click_records(timed).collect()}
    assert recs[11].ad == "7\r" and recs[10].city == "" and recs[1].extra_fields == 0


def test_distinct_users_compare_text(spark):
    lines = lines_frame(spark, ["1 p c 12 1", "1 p c 012 1", "1 p c 12 2", "1 q c 5 1"])
    got = rows(ads.province_users(ads.clicks(lines)), "province")
    assert got == [("p", 2, 3), ("q", 1, 1)]


def flow(phone, up, down, extra=None, fields=11):
    f = ["1772323617843", phone, "mac", "10.0.0.1", "host", "web", "1", "2", up, down, "200"]
    f = f[:fields] + ([] if extra is None else [extra])
    return "\t".join(f)
