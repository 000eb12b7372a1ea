"""Randomized logs against a plain-Python model of the same rules, before and after repartitioning."""

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from sparktally.operators import actions, ads
from sparktally.sources.tables import scan_table
from tests.conftest import rows


def jvm_split(text, sep):
    """String.split with one literal character: trailing empty pieces dropped, '' -> ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_funnel(lines):
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for line in lines:
        f = jvm_split(line, "_")
        if len(f) < 7:
            continue
        if f[6] != "-1":
            counts[f[6]][0] += 1
        elif len(f) < 9:
            continue
        elif f[8] != "null":
            for c in jvm_split(f[8], ","):
                counts[c][1] += 1
        elif len(f) < 11:
            continue
        elif f[10] != "null":
            for c in jvm_split(f[10], ","):
                counts[c][2] += 1
    return sorted(((k, *v) for k, v in counts.items()), key=repr)


field = st.sampled_from(["-1", "null", "", "1", "2", "1,2", "2,2,", "a", " "])
line = st.lists(field, min_size=0, max_size=14).map("_".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(line, min_size=1, max_size=30))
def test_funnel_matches_model(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    expected = model_funnel(lines)
    assert rows(actions.category_funnel(df)) == expected
    assert rows(actions.category_funnel(df.repartition(3))) == expected


click_field = st.sampled_from(["", "p", "q", "1", "10", "2", "x y", "7\r"])
click_line = st.lists(click_field, min_size=0, max_size=7).map(" ".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(click_line, min_size=1, max_size=30))
def test_top_ads_match_model(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    counts = collections.Counter()
    for s in lines:
        f = jvm_split(s, " ")
        if len(f) >= 5:
            counts[(f[1], f[4])] += 1
    best = collections.defaultdict(list)
    for (province, ad), n in counts.items():
        best[province].append((-n, ad.encode("utf-8"), ad, n))
    expected = sorted((p, tuple((ad, n) for _, _, ad, n in sorted(v)[:3])) for p, v in best.items())
    got = sorted((r.province, tuple((a.ad, a.n) for a in r.ads))
                 for r in ads.top_ads(ads.ad_counts(ads.clicks(df.repartition(2)))).collect())
    assert got == expected


def test_scan_table_accepts_namespace_form(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS school")
    spark.createDataFrame([(1, "a")], "id int, v string").write.mode("overwrite").saveAsTable("school.marks")
    assert rows(scan_table(spark, "school:marks", ["v"])) == [("a",)]
    spark.sql("DROP TABLE school.marks")
