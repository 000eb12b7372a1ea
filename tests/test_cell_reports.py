"""What changed in a cell table since an export, and students' scores kept in cells."""

import random

from pyspark.sql import functions as F

from sparktally.operators import cells, students
from tests.conftest import rows

CHANGES = "row_key string, family string, qualifier string, value string, seq bigint, op string"


def state(changes, last):
    """The live cells after the changes up to ``last``."""
    out = {}
    for cell in {c[:3] for c in changes}:
        own = [c for c in changes if c[:3] == cell and c[4] <= last]
        deleted = max((c[4] for c in own if c[5] == "delete"), default=-1)
        live = [(c[4], c[3]) for c in own if c[5] == "put" and c[4] > deleted]
        if live:
            out[cell] = max(live)[1]
    return out


def test_delta_leads_from_the_old_state_to_the_new(spark):
    pick = random.Random(8)
    changes = []
    for _ in range(400):
        op = pick.choice(["put", "put", "delete"])
        changes.append((f"r{pick.randrange(12)}", "info", f"q{pick.randrange(5)}", pick.choice("xy") if op == "put" else None, pick.randrange(100), op))
    before, after = state(changes, 50), state(changes, 100)
    found = {tuple(r[:3]): tuple(r[3:]) for r in cells.delta(spark.createDataFrame(changes, CHANGES), F.lit(50)).collect()}
    for cell in before.keys() | after.keys():
        old, new = before.get(cell), after.get(cell)
        change = "added" if old is None else "removed" if new is None else "changed"
        assert found.pop(cell, None) == (None if old == new else (change, old, new))
    assert not found


def test_class_scores(spark):
    live = [("s1", "info", "class", "A"), ("s2", "info", "class", "A"), ("s3", "info", "class", "B"),
            ("s1", "score", "math", "90"), ("s2", "score", "math", "90"), ("s3", "score", "math", "7"), ("s9", "score", "math", "100"),
            ("s1", "score", "Math", "10"), ("s2", "score", "math2", "9a"), ("s3", "score", "math2", "1234567890"), ("s3", "info", "math", "1"),
            ("s2", "score", "art", "3"), ("s1", "score", "art", "10")]
    frame = spark.createDataFrame(live, "row_key string, family string, qualifier string, value string")
    assert rows(students.class_scores(frame), "class", "course") == [
        ("A", "Math", 1, 10.0, 10, "s1"), ("A", "art", 2, 6.5, 10, "s1"), ("A", "math", 2, 90.0, 90, "s1"), ("B", "math", 1, 7.0, 7, "s3")]
    assert rows(students.bad_scores(frame)) == [("s2", "math2", "9a"), ("s3", "math2", "1234567890")]
