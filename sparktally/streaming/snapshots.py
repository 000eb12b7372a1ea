"""Result tables of streaming aggregations, published once per micro-batch.

``foreachBatch`` receives the rows whose aggregate changed in the batch.  The sink
merges them onto the previous snapshot (the newest one with a smaller batch id) and
writes the result to ``<root>/batch_id=<id>/attempt=<uuid>``.  A batch that runs again
after a failure - Spark replays it with the same id and the same rows - writes another
attempt with the same content, so publication is idempotent and nothing is ever
overwritten.  Readers take the newest batch with a committed attempt (one holding
Spark's ``_SUCCESS`` marker); committed attempts of one batch are identical.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from sparktally.sources.copy import filesystem

PREFIX = "batch_id="


ATTEMPT = "attempt="


def committed(root: str) -> dict[int, str]:
    """Batch id to the folder of one committed attempt, for every batch under ``root``."""
    from pyarrow import fs as pafs
    fs, path = filesystem(root)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return {}
    found = {}
    for batch in fs.get_file_info(pafs.FileSelector(path, recursive=False)):
        if batch.type != pafs.FileType.Directory or not batch.base_name.startswith(PREFIX):
            continue
        attempts = sorted(a.base_name for a in fs.get_file_info(pafs.FileSelector(batch.path, recursive=False))
                          if a.base_name.startswith(ATTEMPT)
                          and fs.get_file_info(f"{a.path}/_SUCCESS").type == pafs.FileType.File)
        if attempts:
            found[int(batch.base_name[len(PREFIX):])] = f"{root.rstrip('/')}/{batch.base_name}/{attempts[0]}"
    return found


def snapshot_ids(root: str) -> list[int]:
    """Batch ids of the committed snapshots under ``root``, ascending."""
    return sorted(committed(root))


def read_snapshot(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed snapshot (with an id below ``before`` when given), or no rows."""
    found = committed(root)
    ids = [i for i in sorted(found) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[ids[-1]])


def _attempt_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{batch_id}/{ATTEMPT}{uuid.uuid4().hex}"


def merge_snapshot(spark: SparkSession, root: str, schema: str, key: Sequence[str], updates: DataFrame,
                   batch_id: int, path: str | None = None) -> DataFrame:
    """Write ``updates`` over the previous snapshot as snapshot ``batch_id``; return it."""
    columns = [c.split()[0] for c in schema.split(",")]
    previous = read_snapshot(spark, root, schema, before=batch_id)
    fresh = updates.select(*columns)
    merged = previous.join(fresh.select(*key), list(key), "left_anti").unionByName(fresh)
    path = path or _attempt_path(root, batch_id)
    merged.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


class _Retention:
    """Snapshots one sink wrote in this run; all but the newest ``keep`` are removed.

    Only folders this sink created itself are ever deleted.  Keeping two means the
    snapshot a reader may be reading is never the one being removed.
    """

    def __init__(self, keep: int):
        self.keep = max(keep, 2)
        self.written: list[str] = []

    def add(self, path: str) -> None:
        self.written.append(path)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            fs, local = filesystem(old)
            fs.delete_dir(local)
            parent = local.rsplit("/", 1)[0]
            if not fs.get_file_info(pafs.FileSelector(parent, recursive=False)):
                fs.delete_dir(parent)


def upsert_sink(root: str, schema: str, key: Sequence[str], then: Callable[[DataFrame, int], None] | None = None,
                keep: int = 2) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch's changed rows into snapshots at ``root``.

    ``then`` runs on the merged snapshot, for example to publish a ranking from it.
    The merge reads the batch's rows twice, to replace old rows and to add the new ones.
    Of the snapshots written in this run, the newest ``keep`` (at least two) stay.
    """
    retention = _Retention(keep)

    def sink(updates: DataFrame, batch_id: int) -> None:
        path = _attempt_path(root, batch_id)
        merged = merge_snapshot(updates.sparkSession, root, schema, key, updates, batch_id, path)
        retention.add(path)
        if then is not None:
            then(merged, batch_id)
    return sink


def replace_sink(root: str, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """A function writing a whole table as snapshot ``batch_id`` at ``root``, pruned like :func:`upsert_sink`."""
    retention = _Retention(keep)

    def write(df: DataFrame, batch_id: int) -> None:
        path = _attempt_path(root, batch_id)
        df.write.parquet(path)
        retention.add(path)
    return write
