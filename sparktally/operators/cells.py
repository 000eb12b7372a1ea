"""Versioned wide-column tables kept as a change log.

A cell is (row_key, family, qualifier), compared as exact text.  Changes are puts
and deletes, each with a caller-supplied ``seq``.  For each cell let ``d`` be the
greatest delete ``seq``: a put is live when its ``seq`` is greater than ``d``, so a
delete wins a tie, removes every earlier version, and a later put revives the cell.
Live puts sharing a ``seq`` collapse to the one with the greatest value, so replaying
changes is harmless and the result never depends on row order.  Changes naming an
undeclared family, puts without a value and unknown operations are invalid.

Everything is a mergeable aggregate or a per-group limit that Spark applies before
the shuffle, so a hot row or cell costs no more shuffle than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.ranking import top_n_per_group

CELL = ["row_key", "family", "qualifier"]
CHANGE_COLUMNS = CELL + ["value", "seq", "op"]
PUT, DELETE = "put", "delete"


def with_validity(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Adds ``reason``: NULL for a valid change, else why it is invalid."""
    reason = (F.when(F.col("row_key").isNull() | F.col("qualifier").isNull() | F.col("seq").isNull(), "null_key")
              .when(~F.coalesce(F.col("family").isin(*families), F.lit(False)), "undeclared_family")
              .when(~F.coalesce(F.col("op").isin(PUT, DELETE), F.lit(False)), "unknown_op")
              .when((F.col("op") == PUT) & F.col("value").isNull(), "null_value"))
    return changes.withColumn("reason", reason)


def valid_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """The changes that may be applied."""
    return with_validity(changes, families).where(F.col("reason").isNull()).drop("reason")


def invalid_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """The changes to quarantine, with ``reason``."""
    return with_validity(changes, families).where(F.col("reason").isNotNull())


def scan(changes: DataFrame) -> DataFrame:
    """Newest live value of every cell: ``row_key, family, qualifier, value, seq``.

    One aggregation per cell: the greatest put by (seq, value) and the greatest
    delete seq.  If the greatest put is not newer than the delete, no put is.
    """
    best_put = F.max(F.when(F.col("op") == PUT, F.struct("seq", "value"))).alias("_put")
    last_delete = F.max(F.when(F.col("op") == DELETE, F.col("seq"))).alias("_del")
    per_cell = changes.groupBy(*CELL).agg(best_put, last_delete)
    live = per_cell.where(F.col("_put").isNotNull() & (F.col("_del").isNull() | (F.col("_put.seq") > F.col("_del"))))
    return live.select(*CELL, F.col("_put.value").alias("value"), F.col("_put.seq").alias("seq"))


def keys_frame(spark, keys: Sequence[tuple[str, str, str]] | DataFrame) -> DataFrame:
    """Requested cells as a DataFrame of distinct ``row_key, family, qualifier``."""
    if isinstance(keys, DataFrame):
        return keys.select(*CELL).distinct()
    return spark.createDataFrame(list(dict.fromkeys(map(tuple, keys))),
                                 "row_key string, family string, qualifier string")


def get(changes: DataFrame, keys: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """Newest live value of the requested cells; a cell without one gives no row.

    ``broadcast_keys`` is for key lists whose size the caller knows to be small: the
    changes are then cut to those cells by a broadcast semi join before the scan.
    Otherwise every cell is reduced to one row first and the keys join those rows,
    so a cell with a huge history never reaches a join task whole.
    """
    if broadcast_keys:
        return scan(changes.join(F.broadcast(keys), CELL, "left_semi"))
    return scan(changes).join(keys, CELL, "left_semi")


def versions(changes: DataFrame, max_versions: int = 3) -> DataFrame:
    """The newest ``max_versions`` live values per cell, version 1 the newest.

    Live puts are exactly those above the cell's last delete, so the newest live
    versions are the newest puts overall, filtered by that delete.  The per-cell
    limit therefore runs first - partially, before the shuffle - and only the
    survivors meet the delete markers.
    """
    puts = changes.where(F.col("op") == PUT).select(*CELL, "seq", "value")
    newest = top_n_per_group(puts, CELL, [F.desc("seq")], max_versions, rank_col="_r", ties=True)
    per_seq = newest.groupBy(*CELL, "seq").agg(F.max("value").alias("value"))
    deletes = changes.where(F.col("op") == DELETE).groupBy(*CELL).agg(F.max("seq").alias("_del"))
    live = per_seq.join(deletes, CELL, "left").where(F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
    ranked = top_n_per_group(live, CELL, [F.desc("seq")], max_versions, rank_col="version")
    return ranked.select(*CELL, "version", "seq", "value")


def render(cells: DataFrame) -> DataFrame:
    """``RK:<row>,CF:<family>,CN:<qualifier>,VALUE:<value>`` per cell, no escaping: ``line``."""
    return cells.select(*CELL, F.concat(F.lit("RK:"), "row_key", F.lit(",CF:"), "family", F.lit(",CN:"),
                                        "qualifier", F.lit(",VALUE:"), "value").alias("line"))


def rows_to_cells(df: DataFrame, row_key: str, families: Mapping[str, Sequence[str]]) -> DataFrame:
    """Spread wide records over cells: one per non-NULL field, named after its column.

    ``row_key`` and every value become text (integers in decimal).
    """
    parts = []
    for family, columns in families.items():
        long = df.select(F.col(row_key).cast("string").alias("row_key"),
                         *[F.col(c).cast("string").alias(c) for c in columns])
        cells = long.unpivot("row_key", list(columns), "qualifier", "value")
        parts.append(cells.where(F.col("value").isNotNull())
                     .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def get_rows(changes: DataFrame, row_keys: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """Newest live value of every cell of the requested rows (a whole-row get).

    Small key lists cut the changes first by a broadcast semi join; large ones join
    the per-cell results, as in :func:`get`.
    """
    wanted = row_keys.select("row_key").distinct()
    if broadcast_keys:
        return scan(changes.join(F.broadcast(wanted), "row_key", "left_semi"))
    return scan(changes).join(wanted, "row_key", "left_semi")


def compacted(changes: DataFrame, max_versions: int = 3) -> DataFrame:
    """The changes a table needs to keep, in change-log form.

    Per cell: the newest ``max_versions`` live puts (one per seq, the greatest value)
    and the last delete.  Every scan, get and versions read - now and after any later
    changes - gives the same answer on the result as on the full log: older puts are
    either dead already or ranked below versions that a later delete would remove first.
    """
    kept = versions(changes, max_versions).select(*CELL, "value", "seq", F.lit(PUT).alias("op"))
    last_delete = (changes.where(F.col("op") == DELETE).groupBy(*CELL).agg(F.max("seq").alias("seq"))
                   .select(*CELL, F.lit(None).cast("string").alias("value"), "seq", F.lit(DELETE).alias("op")))
    return kept.unionByName(last_delete).select(*CHANGE_COLUMNS)


def delta(changes: DataFrame, since: Column) -> DataFrame:
    """``row_key, family, qualifier, change, old_value, new_value``: what the changes with a seq above ``since`` did to each cell.

    ``change`` is 'added', 'changed' or 'removed'; a cell that ends up with its old value gives no row.
    Both states come from one aggregation per cell, so the log is read and shuffled once.
    """
    put, delete, old = F.col("op") == PUT, F.col("op") == DELETE, F.col("seq") <= since
    version = F.struct("seq", "value")
    per_cell = changes.groupBy(*CELL).agg(
        F.max(F.when(put & old, version)).alias("_old_put"), F.max(F.when(delete & old, F.col("seq"))).alias("_old_del"),
        F.max(F.when(put, version)).alias("_put"), F.max(F.when(delete, F.col("seq"))).alias("_del"))

    def live(put: str, delete: str) -> Column:
        return F.when(F.col(delete).isNull() | (F.col(f"{put}.seq") > F.col(delete)), F.col(f"{put}.value"))

    before, after = F.col("old_value"), F.col("new_value")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    return (per_cell.select(*CELL, live("_old_put", "_old_del").alias("old_value"), live("_put", "_del").alias("new_value"))
            .where(~before.eqNullSafe(after)).select(*CELL, change.alias("change"), "old_value", "new_value"))
