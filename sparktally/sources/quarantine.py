"""Quarantine: rows a job cannot use are kept, with their raw text, instead of dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the quarantine table at ``path`` (Parquet)."""
    rows.write.mode("append").parquet(path)
