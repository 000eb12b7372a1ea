"""Roster lookup: padding, case, blank names, duplicate ids and NULL requests."""

from sparktally.operators import lookup
from tests.conftest import rows


def test_lookup_cases(spark):
    # Ids and names are made up for the test; U+00A0 and U+3000 are kept by the trim.
    roster = spark.createDataFrame(
        [("K1", "Ada"), ("K2", " "), ("k1 ", "Bea"), ("K3", "\u3000"), ("K4", None), ("\tK5\n", "Eve"), (None, "Zed"),
         ("K6\u00a0", "Nbsp")], "student_id string, name string")
    requests = spark.createDataFrame(
        [(1, "K1"), (2, "\t k1 "), (3, "K2"), (4, "K3"), (5, None), (6, "K7"), (7, "k5"), (8, "K4"),
         (9, "K6\u00a0"), (10, "K6")], "request_id long, student_id string")
    got = rows(lookup.lookup_names(requests, lookup.name_directory(roster)).select(
        "request_id", "student_id", "name", "found"), "request_id")
    assert got == [(1, "K1", "Ada", True), (2, "\t k1 ", "Ada", True), (3, "K2", None, False),
                   (4, "K3", None, False), (5, None, None, False), (6, "K7", None, False), (7, "k5", "Eve", True),
                   (8, "K4", None, False), (9, "K6\u00a0", "Nbsp", True), (10, "K6", None, False)]


def test_key_conflicts(spark):
    roster = spark.createDataFrame(
        [("K1", "Ada"), (" k1", "Bea"), ("K1\t", "Ada"), ("K2", "x"), ("k2", None), ("K3", "y"), (None, "z"),
         (None, "w")], "student_id string, name string")
    assert rows(lookup.key_conflicts(roster), "student_key") == [("k1", 3, 2), ("k2", 2, 1)]


def test_join_paths_agree(spark, data_dir):
    base = str(data_dir / "sf0.01")
    directory = lookup.name_directory(spark.read.parquet(f"{base}/roster.parquet"))
    requests = spark.read.parquet(f"{base}/roster_requests.parquet").select("request_id", "student_id")
    broadcast = rows(lookup.lookup_names(requests, directory))
    split = rows(lookup.lookup_names(requests, directory, broadcast_max_ids=1))
    plain = rows(lookup.lookup_names(requests, directory, hot_share=None, broadcast_max_ids=1))
    assert broadcast == split == plain
    assert len(broadcast) == requests.count()
