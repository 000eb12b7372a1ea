"""Typed parsing of delimited logs and the general table operations."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparktally.operators import relational, text
from tests.conftest import physical_plan, rows

FIELDS = {"phone": (1, "string"), "up": (8, "bigint"), "down": (9, "bigint")}


def flow_lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_parse_delimited_modes(spark):
    good = "\t".join(["t", "p1", "m", "i", "h", "s", "1", "2", "10", "20", "200"])
    bad = "\t".join(["t", "p2", "m", "i", "h", "s", "1", "2", "x", "20", "200"])
    short = "t\tp3"
    df = flow_lines(spark, [good, bad, short])
    assert rows(relational.parse_delimited(df, "\t", FIELDS, on_error="drop")) == [("p1", 10, 20)]
    assert rows(relational.parse_delimited(df, "\t", FIELDS, on_error="null")) == \
        [("p1", 10, 20), ("p2", None, 20), ("p3", None, None)]
    with pytest.raises(PySparkException):
        relational.parse_delimited(df, "\t", FIELDS).collect()
    with pytest.raises(PySparkException):
        relational.parse_delimited(flow_lines(spark, [good, short]), "\t", FIELDS).collect()
    assert rows(relational.parse_delimited(flow_lines(spark, [good]), "\t", FIELDS)) == [("p1", 10, 20)]


def test_field_count_filter_drops_empty_last_field(spark):
    eleven = "\t".join(["a"] * 11)
    empty_last = "\t".join(["a"] * 10 + [""])
    twelve_empty = "\t".join(["a"] * 11 + [""])
    df = flow_lines(spark, [eleven, empty_last, twelve_empty, "\t".join(["a"] * 12)])
    assert sorted(r.line for r in relational.filter_field_count(df, "\t", 11).collect()) == sorted([eleven, twelve_empty])


def test_tokenizers_as_rows(spark):
    df = spark.createDataFrame([("k", "a  b\nc\t d ")], "key string, line string")
    assert rows(text.tokenize_whitespace(df, keep=("key",))) == [("k", "a"), ("k", "b"), ("k", "c"), ("k", "d")]
    assert rows(text.tokenize_separator(df, keep=("key",), join_lines=True)) == \
        [("k", ""), ("k", "a"), ("k", "b"), ("k", "c\t"), ("k", "d")]
    assert rows(text.word_count_space(spark.createDataFrame([("x,y,,x",)], "line string"), sep=",")) == \
        [("", 1), ("x", 2), ("y", 1)]


def test_select_count_sort(spark):
    df = spark.createDataFrame([(1, "M"), (2, "F"), (3, "M"), (3, "M")], "id int, sex string")
    assert rows(relational.select_where(df, ["id"], F.col("sex") == "M")) == [(1,), (3,), (3,)]
    assert rows(relational.count_by_keys(df, ["sex"]), "sex") == [("F", 1), ("M", 3)]
    assert [r.id for r in relational.sort_by_key(df, [F.desc("id")]).collect()] == [3, 3, 2, 1]


def test_attach_names_and_join_back(spark):
    ranked = spark.createDataFrame([(40, 5.0), (10, 4.0)], "movie_id long, avg_rate double")
    items = spark.createDataFrame([(10, "X"), (30, "X")], "movie_id long, movie_name string")
    assert rows(relational.attach_names(ranked, items)) == [(10, "X", 4.0)]
    picks = spark.createDataFrame([(10,), (10,), (30,), (40,)], "movie_id long")
    facts = spark.createDataFrame([(10, 1), (30, 2), (40, 3)], "movie_id long, rate int")
    assert rows(relational.join_back(picks, items, facts).select("movie_name", "rate")) == \
        [("X", 1), ("X", 1), ("X", 2)]


def test_join_split_hot_matches_plain_join(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 11}"))
                                  for i in range(300)], "id long, k string")
    right = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two")], "k string, v string")
    hot = [r.k for r in relational.hot_keys(left, ["k"], 0.2).collect()]
    assert "hot" in hot and len(hot) <= 5 and None not in hot        # every key with 20%+, at most 1/0.2 keys
    for how in ("inner", "left"):
        split = relational.join_split_hot(left, right, ["k"], how, 0.2)
        plain = left.join(right, "k", how)
        assert rows(split.select("id", "k", "v")) == rows(plain.select("id", "k", "v"))
    plan = physical_plan(relational.join_split_hot(left, right, ["k"], "left", 0.2))
    assert "BroadcastHashJoin" in plan


def test_recode_first_matching_case(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]], "value int")
    got = [r.label for r in relational.recode_values(df, "value", {1: "first", 2: "second"}, "other")
           .orderBy(F.col("value").asc_nulls_last()).collect()]
    assert got == ["first", "second", "other", "other", "other"]
    typed = relational.recode_values(df, "value", {1: "first", 2: "second", 3: "three", 4: "three"}, "other")
    assert [r.label for r in typed.where("value IS NOT NULL").orderBy("value").collect()] == \
        ["first", "second", "three", "three"]
