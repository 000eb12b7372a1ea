"""Approximate reports stay within their error bounds against exact answers."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from sparktally.functions import whitespace_tokens
from sparktally.operators import ads, sketches


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    return str(path)


def test_distinct_estimates_within_five_percent(spark, base):
    clicks = ads.clicks(spark.read.parquet(f"{base}/ad_lines.parquet"))
    est = dict(sketches.distinct_estimate(clicks, ["province"], "user_id", "e").collect())
    exact = dict(clicks.groupBy("province").agg(F.count_distinct("user_id")).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    ratings = spark.read.parquet(f"{base}/ratings.parquet")
    est = dict(sketches.distinct_estimate(ratings, ["movie_id"], "user_id", "e").collect())
    exact = dict(ratings.groupBy("movie_id").agg(F.count_distinct("user_id")).collect())
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([("p", ""), ("p", "a"), ("p", "")], "g string, v string")
    assert sketches.distinct_estimate(df, ["g"], "v", "e").first().e == 2.0


def test_heavy_words(spark, base):
    docs = spark.read.parquet(f"{base}/doc_files.parquet")
    words = docs.select(F.explode(whitespace_tokens("body")).alias("word"))
    got = dict(sketches.heavy_hitters(words, "word", 0.001).collect())
    counts = collections.Counter(t for d in docs.collect() for t in re.findall(r"[^ \t\n\r\f]+", d.body))
    total = sum(counts.values())
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.0005 * total for w, n in got.items())
