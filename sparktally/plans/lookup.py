"""Jobs over the student ``roster`` and ``roster_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import lookup
from sparktally.sources.tables import read_table


def student_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each request's student name, ignoring case and padding of the id."""
    directory = lookup.name_directory(read_table(spark, base, "roster", ["student_id", "name"]))
    requests = read_table(spark, base, "roster_requests", ["request_id", "student_id"])
    return lookup.lookup_names(requests, directory).select("request_id", "student_id", "name", "found")


def roster_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Roster ids that repeat after trimming and case folding, with their distinct names."""
    return lookup.key_conflicts(read_table(spark, base, "roster", ["student_id", "name"]))
