"""A wide-column table stored as a Spark catalog table of changes.

The table holds the changes - ``row_key, qualifier, value, seq, op`` - partitioned by
``family`` and by ``batch``, the identity of the batch that brought them: its row count
and two order-independent sums of row hashes.  Appending a batch
whose partition already exists does nothing, so a replayed batch leaves the table
unchanged at the cost of one pass over the batch, never a join against the stored
table.  Families and the version limit live in table properties.  Reads apply
:mod:`sparktally.operators.cells`, which ignores repeated changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import cells

CHANGE_SCHEMA = ("row_key string, qualifier string, value string, seq bigint, op string, family string, "
                 "batch string")


def table_name(name: str) -> str:
    """``namespace:table`` as Spark's ``namespace.table``."""
    return name.replace(":", ".")


LAYOUT = "USING parquet PARTITIONED BY (family, batch)"


def create_cell_table(spark: SparkSession, name: str, families: Sequence[str], location: str,
                      max_versions: int = 3) -> bool:
    """Create the table with fixed ``families`` at ``location``; False when it already exists."""
    name = table_name(name)
    if spark.catalog.tableExists(name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CHANGE_SCHEMA}) {LAYOUT} LOCATION '{location}' "
              f"TBLPROPERTIES ('cells.families' = '{','.join(families)}', 'cells.max_versions' = '{max_versions}')")
    return True


def cell_table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table exists."""
    return spark.catalog.tableExists(table_name(name))


def drop_cell_table(spark: SparkSession, name: str) -> bool:
    """Drop the table from the catalog; False when it was absent.  Its files stay."""
    name = table_name(name)
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def _property(spark: SparkSession, name: str, key: str) -> str:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table_name(name)} ('{key}')").collect()
    return rows[0]["value"]


def families(spark: SparkSession, name: str) -> list[str]:
    """The declared families."""
    return _property(spark, name, "cells.families").split(",")


def max_versions(spark: SparkSession, name: str) -> int:
    """How many versions per cell reads keep."""
    return int(_property(spark, name, "cells.max_versions"))


def changes(spark: SparkSession, name: str) -> DataFrame:
    """The stored changes: ``row_key, family, qualifier, value, seq, op``."""
    return spark.table(table_name(name)).select(*cells.CHANGE_COLUMNS)


def _batch_summary(batch: DataFrame, declared: Sequence[str]):
    """One pass over a batch: its identity and how many of its changes are invalid."""
    cols = [F.col(c) for c in cells.CHANGE_COLUMNS]
    checked = cells.with_validity(batch, declared)
    return checked.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("a"),
                       F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("b"),
                       F.count_if(F.col("reason").isNotNull()).alias("invalid")).first()


def batch_identity(batch: DataFrame) -> str:
    """Name of a batch's content: its row count and the sums of two hashes of its rows.

    Independent of row order and partitioning; one aggregation pass over the batch.
    """
    row = _batch_summary(batch, [])
    return f"{row.n}-{row.a or 0}-{row.b or 0}"


def append_changes(spark: SparkSession, name: str, batch: DataFrame) -> bool:
    """Append the distinct changes of ``batch``; False when the table already holds this batch.

    Applying the same batch twice leaves the table unchanged.  Invalid changes
    raise: filter them with :func:`sparktally.operators.cells.valid_changes` first.
    Checking and naming the batch take one pass over it, writing it a second.
    """
    name = table_name(name)
    summary = _batch_summary(batch, families(spark, name))
    if summary.invalid:
        example = cells.invalid_changes(batch, families(spark, name)).first()
        raise ValueError(f"{summary.invalid} invalid changes for {name}, such as {example.asDict()}")
    ident = f"{summary.n}-{summary.a or 0}-{summary.b or 0}"            # as batch_identity gives it
    if spark.sql(f"SHOW PARTITIONS {name}").where(F.col("partition").endswith(f"/batch={ident}")).count():
        return False
    incoming = batch.select(*cells.CHANGE_COLUMNS).distinct()
    # By name, never by position: the partition columns sit last in the stored schema.
    spark.sql(f"INSERT INTO {name} BY NAME SELECT *, '{ident}' AS batch FROM {{incoming}}", incoming=incoming)
    return True


def put_cells(spark: SparkSession, name: str, values: DataFrame, seq: int) -> None:
    """Put ``row_key, family, qualifier, value`` rows as versions with sequence ``seq``."""
    append_changes(spark, name, values.select(*cells.CELL, "value", F.lit(seq).cast("bigint").alias("seq"),
                                              F.lit(cells.PUT).alias("op")))


def delete_cells(spark: SparkSession, name: str, keys: DataFrame, seq: int) -> None:
    """Delete every version of the named cells up to ``seq``; the rest of each row stays."""
    append_changes(spark, name, keys.select(*cells.CELL, F.lit(None).cast("string").alias("value"),
                                            F.lit(seq).cast("bigint").alias("seq"),
                                            F.lit(cells.DELETE).alias("op")))


def scan_cells(spark: SparkSession, name: str) -> DataFrame:
    """Newest live value of every cell in the table."""
    return cells.scan(changes(spark, name))


def versions_cells(spark: SparkSession, name: str) -> DataFrame:
    """The newest live versions of every cell, as many as the table keeps, newest first."""
    return cells.versions(changes(spark, name), max_versions(spark, name))


def get_cells(spark: SparkSession, name: str, keys: DataFrame) -> DataFrame:
    """Newest live values of the requested cells."""
    return cells.get(changes(spark, name), keys)


def compact_cell_table(spark: SparkSession, name: str, location: str) -> int:
    """Rewrite the table at ``location`` keeping only what reads need; returns the rows kept.

    See :func:`sparktally.operators.cells.compacted`.  The compacted changes become a
    new table at ``location`` with the same properties, which then takes over the
    name; the old table is dropped from the catalog and its files stay where they
    were.  (Repointing the old table would not do: every partition keeps its own
    location.)  After compaction a replayed old batch is appended again, which reads
    ignore.
    """
    name = table_name(name)
    props = {k: _property(spark, name, k) for k in ("cells.families", "cells.max_versions")}
    keep = cells.compacted(changes(spark, name), int(props["cells.max_versions"]))
    tag = uuid.uuid4().hex[:8]
    staging, retired = f"{name}_compacted_{tag}", f"{name}_retired_{tag}"
    properties = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"CREATE TABLE {staging} {LAYOUT} LOCATION '{location}' TBLPROPERTIES ({properties}) AS "
              f"SELECT *, 'compacted-{tag}' AS batch FROM {{keep}}",
              keep=keep.select(*[c for c in cells.CHANGE_COLUMNS if c != "family"], "family"))
    spark.sql(f"ALTER TABLE {name} RENAME TO {retired}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    spark.sql(f"DROP TABLE {retired}")
    return spark.table(name).count()
