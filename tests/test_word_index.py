"""The stored word index: updates, what they touch, and ranked searches.  All texts are made up for the tests."""

import math
import os
from collections import Counter

from sparktally.sources.word_index import index_entries, refresh_word_index, search_word_index
from tests.conftest import physical_plan, rows

FIRST = {"a": "red fish blue fish", "b": "one\tred\nRED", "c": "", "d": "blue  blue sky"}


def frame(spark, docs):
    return spark.createDataFrame(list(docs.items()), "path string, body string")


def files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def expected_entries(docs, run):
    return {(w, path, n, run[path]) for path, body in docs.items() for w, n in Counter(body.split()).items()}


def test_updates_index_only_what_changed(spark, scratch):
    index = f"{scratch}/index"
    assert refresh_word_index(spark, frame(spark, FIRST), index, 4) == 1
    assert set(rows(index_entries(spark, index))) == expected_entries(FIRST, dict.fromkeys(FIRST, 1))
    before = files(index)
    second = {"a": "red fish", "c": "", "d": FIRST["d"], "e": "new sky"}  # a changed, b left, e came
    assert refresh_word_index(spark, frame(spark, second), index, 4) == 2
    assert set(rows(index_entries(spark, index))) == expected_entries(second, {"a": 2, "c": 1, "d": 1, "e": 2})
    added = files(index) - before
    assert before <= files(index)
    assert {r.path for r in spark.read.parquet(*added).where("n > 0").collect()} == {"a", "e"}
    assert refresh_word_index(spark, frame(spark, second), index, 4) == 2 and files(index) == before | added
    assert refresh_word_index(spark, frame(spark, FIRST), index, 4) == 3  # b comes back with its old body
    assert set(rows(index_entries(spark, index))) == expected_entries(FIRST, {"a": 3, "b": 3, "c": 1, "d": 1})


def brute_force(docs, search, k):
    words = {path: body.split() for path, body in docs.items()}
    mean, scores = sum(map(len, words.values())) / len(docs), Counter()
    for w in set(search.split()):
        holding = [p for p in words if w in words[p]]
        for p in holding:
            f = words[p].count(w)
            scores[p] += (math.log(1 + (len(docs) - len(holding) + 0.5) / (len(holding) + 0.5))
                          * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words[p]) / mean)))
    return sorted(((round(s, 6), p) for p, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k]


def test_search_after_an_update_equals_brute_force(spark, scratch):
    docs = {f"p{i}": " ".join(["red"] * (i % 4) + ["sky"] * (i % 3) + ["x"] * (i % 7)) for i in range(40)}
    refresh_word_index(spark, frame(spark, docs | {"p3": "red red red", "gone": "sky"}), f"{scratch}/index", 4)
    refresh_word_index(spark, frame(spark, docs), f"{scratch}/index", 4)
    searches = ["red", "sky red sky", "none", "", "x none"]
    found = search_word_index(spark, f"{scratch}/index", searches, k=5, buckets=4)
    assert rows(found) == sorted(((s, rank, path, score) for s in searches for rank, (score, path) in enumerate(brute_force(docs, s, 5), 1)), key=repr)


def test_search_reads_only_the_partitions_of_its_words(spark, scratch):
    refresh_word_index(spark, frame(spark, FIRST), f"{scratch}/index", 4)
    plan = physical_plan(search_word_index(spark, f"{scratch}/index", ["sky"], buckets=4))
    assert "PartitionFilters: [part" in plan and "EqualTo(word,sky)" in plan
