"""Shared plumbing for the ready-made jobs: input tables and output folders."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from sparktally.session import run_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run below the shared folder."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


LINE_COLUMNS = ["file_name", "line_no", "line"]


def table_name(prefix: str, out: str) -> str:
    """A catalog name for the table that a job keeps below ``out``; the folder may be named anything."""
    return f"{prefix}_{re.sub('[^0-9A-Za-z_]', '_', out.rstrip('/').rsplit('/', 1)[-1])}"
