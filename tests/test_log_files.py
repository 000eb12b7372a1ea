"""Log folders as input: numbered lines, incremental loads, and what a collector delivered."""

import os
import random
from datetime import datetime

import pytest

from sparktally.operators.delivery import delivery_audit
from tests.conftest import rows


def write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(data)


def test_delivery_audit(spark):
    def at(hour):
        return datetime(2026, 3, 1, hour)

    # File x: numbers 1, 2 (three times) and 40,000 of 1..40,000; file y only has numbers below 1.
    lines = [("f", "x", 1, at(3)), ("f", "x", 2, at(2)), ("f", "x", 2, at(2)), ("f", "x", 2, at(9)), ("f", "x", 40_000, at(4)),
             ("g", "x", 1, at(1)), ("f", "y", 0, at(1)), ("f", "y", -5, at(1)), ("f", "y", 0, at(1))]
    frame = spark.createDataFrame(lines, "log string, file_name string, line_no bigint, arrived_at timestamp")
    assert rows(delivery_audit(frame), "log", "file_name") == [
        ("f", "x", 5, 3, 2, 39_997, at(2), at(9)), ("f", "y", 3, 2, 1, 0, at(1), at(1)), ("g", "x", 1, 1, 0, 0, at(1), at(1))]
