"""Parquet and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables, projected to ``columns``.

    The projection and any later filters reach the Parquet scan (``ReadSchema`` and
    ``PushedFilters`` in the plan), so only the needed column chunks are read.
    """
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A catalog table, bare or database-qualified (``db.table``; ``ns:table`` is accepted too)."""
    df = spark.table(name.replace(":", "."))
    return df.select(*columns) if columns else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Used where a job both publishes a result and writes it elsewhere: the result is
    computed once, later writes read the stored copy, and a lost executor costs a
    re-read of the file rather than a recomputation of the lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
