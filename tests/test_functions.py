"""Field splitting, number parsing and tokenizers."""

import time

import pytest
from pyspark.sql import functions as F

from sparktally.functions import (
    epoch_millis_or_null, millis_to_timestamp,
    body_lines, doc_name, integer_or_null, is_integer_text, space_tokens, split_fields, utc_day,
    whitespace_tokens,
)

# (input, whitespace tokens, single-space tokens) as the JVM's String.split gives them.
TOKEN_CASES = [
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
    ("x\fy\r\nz", ["x", "y", "z"], ["x\fy\r\nz"]),
    ("a　b", ["a　b"], ["a　b"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t[0],) for t in TOKEN_CASES], "s string")
    got = df.select("s", whitespace_tokens("s").alias("w"), space_tokens("s").alias("p")).collect()
    by_input = {r.s: (r.w, r.p) for r in got}
    for text, ws, sp in TOKEN_CASES:
        assert by_input[text] == (ws, sp), repr(text)


@pytest.mark.parametrize("line,sep,expected", [
    ("a\tb\t\t", "\t", ["a", "b"]),
    ("\ta\t\tb", "\t", ["", "a", "", "b"]),
    ("", "\t", [""]),
    ("\t\t", "\t", []),
    ("x y z \r", " ", ["x", "y", "z", "\r"]),
    ("1_2__3_", "_", ["1", "2", "", "3"]),
    ("a.b", ".", ["a", "b"]),
    ("a|b||", "|", ["a", "b"]),
])
def test_split_fields_matches_jdk(spark, line, sep, expected):
    got = spark.createDataFrame([(line,)], "s string").select(split_fields("s", sep).alias("f")).first().f
    assert got == expected


def test_split_fields_null(spark):
    assert spark.createDataFrame([(None,)], "s string").select(split_fields("s", "\t")).first()[0] is None


def test_integer_text(spark):
    values = ["12", "-7", " 12 ", "1e3", "", "x", "+5", "١٢", "12\n", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: (r.ok, r.v) for r in df.select("s", is_integer_text("s").alias("ok"),
                                                integer_or_null("s").alias("v")).collect()}
    assert got["12"] == (True, 12)
    assert got["-7"] == (True, -7)
    for bad in [" 12 ", "1e3", "", "x", "+5", "١٢", "12\n"]:
        assert got[bad] == (False, None), repr(bad)
    assert got[None] == (None, None)
    assert got["99999999999999999999"] == (True, None)


def test_body_lines(spark):
    cases = {"a\nb": ["a", "b"], "a\r\nb\rc": ["a", "b", "c"], "a\n": ["a"], "a\n\n": ["a", ""],
             "\n": [""], "": [], "x": ["x"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.l for r in df.select("s", body_lines("s").alias("l")).collect()}
    assert got == cases


def test_doc_name_and_utc_day(spark):
    df = spark.createDataFrame([("a/b/my doc+1.txt", 0), ("README", -1), ("x/", 86_400_000)], "p string, ms long")
    got = df.select(doc_name("p").alias("d"), utc_day(F.col("ms")).cast("string").alias("day")).collect()
    assert [(r.d, r.day) for r in got] == [("my doc+1.txt", "1970-01-01"), ("README", "1969-12-31"),
                                          ("", "1970-01-02")]


def test_epoch_millis_out_of_range_is_null(spark):
    values = ["0", "1772323617843", "-62135596800000", "253402300799999", "253402300800000",
              "99999999999999999", "999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.ok for r in df.select(millis_to_timestamp("s").isNotNull().alias("ok")).collect()]
    assert got == [True, True, True, True, False, False, False]
    days = df.select(utc_day(epoch_millis_or_null("s")).alias("d")).collect()
    assert days[-1].d is None and str(days[1].d) == "2026-03-01"


def test_splitting_a_long_run_of_separators_takes_linear_time(spark):
    line = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit(" "), 1_000_000), F.lit("b")).alias("line"))
    start = time.monotonic()
    assert line.select(F.size(split_fields("line", " "))).first()[0] == 1_000_001
    assert time.monotonic() - start < 20  # a pattern tried anew at each separator would take hours
