"""Intermediate tables written to the folder all executors share, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparktally.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs a re-read of shared files, not a recomputation,
    and a table used by several later steps is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
