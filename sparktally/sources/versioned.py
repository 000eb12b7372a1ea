"""Tables updated by merge: each merge writes a new snapshot and repoints the table.

Plain Parquet has no transactions, so a merge never rewrites the files it reads.
It writes the merged state to a fresh snapshot folder and then moves the catalog
table to it in one metadata step: readers see the old state or the new one, never
a half-written folder, and a merge that dies midway leaves the table as it was.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _snapshot(root: str) -> str:
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"


def create_table_if_absent(spark: SparkSession, name: str, root: str, schema: str,
                           properties: dict[str, str] | None = None, partition_by: str | None = None) -> bool:
    """Create an empty Parquet table ``name`` at a snapshot under ``root``; False if it exists."""
    if spark.catalog.tableExists(name):
        return False
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{part} "
              f"LOCATION '{_snapshot(root)}'{props}")
    return True


def merge_into_table(spark: SparkSession, name: str, root: str, batch: DataFrame,
                     reduce: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Merge ``batch`` into table ``name`` (created at ``root`` when absent) and return it.

    ``reduce`` maps the union of the current rows and the batch to the new state; it
    must be idempotent and order-independent (a max per key is), which makes replaying
    a batch, or merging batches in any split and order, give the same table.
    """
    create_table_if_absent(spark, name, root, schema)
    current = spark.table(name)
    merged = reduce(current.unionByName(batch.select(*current.columns)))
    location = _snapshot(root)
    merged.select(*current.columns).write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
