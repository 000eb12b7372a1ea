"""Parallel copy of a directory tree: ``source`` to ``target/<source name>``.

Listing and copying both run on executors through ``pyarrow.fs``, so the tree never
passes through the driver and any file system pyarrow reaches (local or mounted
shared storage, HDFS, S3, GCS) works.  The listing goes one directory level per
Spark job; each level is written as a manifest table, which cuts the lineage and
lets a lost executor's work be redone from the previous level.  Copies stream in
chunks to a temporary name and are renamed into place, so a retried task never
leaves a half-written file.  Nothing at the target is deleted or overwritten: a target
file that already holds the same bytes counts as copied (which makes retried tasks and
re-runs harmless), and one with other bytes is reported as a failure.  The number of copy
partitions is ``max_tasks``, which caps how many copy tasks run at once (as long as
speculative execution is off).

Empty files, dotfiles and names starting with '_' are copied like any other
(``binaryFile`` would skip some of them and cannot read past 2 GiB).
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.session import qualified, run_dir

CHUNK = 4 * 1024 * 1024
LISTING_SCHEMA = "path string, kind string, bytes bigint"
REPORT_SCHEMA = "path string, kind string, bytes bigint, status string, error string"


def _resolver():
    # Built as a nested function so that Spark ships it to executors by value: tasks
    # then need only pyarrow, not this package.
    def resolve(uri: str):
        from pyarrow import fs as pafs_
        if uri.startswith("file:"):
            return pafs_.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
        if "://" not in uri:
            return pafs_.LocalFileSystem(), uri
        return pafs_.FileSystem.from_uri(uri)
    return resolve


def filesystem(uri: str):
    """The pyarrow file system and path for a path or URI (``file:``, ``hdfs://``, ...), as Spark resolves it."""
    return _resolver()(qualified(uri))


def _list_level(root_uri: str):
    resolve = _resolver()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = resolve(root_uri)
        for batch in batches:
            rows = []
            for rel in batch["path"]:
                where = posixpath.join(root, rel) if rel else root
                for info in fs.get_file_info(pafs.FileSelector(where, recursive=False)):
                    child = posixpath.join(rel, info.base_name) if rel else info.base_name
                    if info.type == pafs.FileType.Directory:
                        rows.append((child, "dir", None))
                    else:
                        rows.append((child, "file", info.size))
            yield pd.DataFrame(rows, columns=["path", "kind", "bytes"]).astype({"bytes": "Int64"})
    return run


def list_tree(spark: SparkSession, source: str, manifest_dir: str, parallelism: int | None = None) -> DataFrame:
    """Every entry below ``source``: ``path`` (relative, '/'-separated), ``kind``, ``bytes``.

    One Spark job per directory level; levels are stored under ``manifest_dir``.
    """
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "path string")
    level = 0
    levels = []
    while True:
        path = f"{manifest_dir.rstrip('/')}/level={level}"
        listed = frontier.repartition(parallelism).mapInPandas(_list_level(source), LISTING_SCHEMA)
        listed.write.parquet(path)
        entries = spark.read.parquet(path)
        levels.append(path)
        frontier = entries.where(F.col("kind") == "dir").select("path")
        if frontier.isEmpty():
            break
        level += 1
    return spark.read.parquet(*levels)


def _copy_partition(source_uri: str, target_uri: str, ignore_failures: bool):
    resolve = _resolver()

    def same_bytes(fs_a, path_a, fs_b, path_b) -> bool:
        with fs_a.open_input_stream(path_a) as a, fs_b.open_input_stream(path_b) as b:
            while True:
                x, y = a.read(CHUNK), b.read(CHUNK)
                if x != y:
                    return False
                if not x:
                    return True

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_root = resolve(source_uri)
        dst_fs, dst_root = resolve(target_uri)
        for batch in batches:
            out = []
            for rel, kind, size in zip(batch["path"], batch["kind"], batch["bytes"]):
                dst = posixpath.join(dst_root, rel)
                try:
                    if kind == "dir":
                        dst_fs.create_dir(dst, recursive=True)
                        out.append((rel, kind, None, "copied", None))
                        continue
                    dst_fs.create_dir(posixpath.dirname(dst), recursive=True)
                    existing = dst_fs.get_file_info(dst)
                    if existing.type == pafs.FileType.Directory:
                        raise IsADirectoryError(f"a directory stands where file {rel} should go")
                    if existing.type == pafs.FileType.File:
                        if not same_bytes(src_fs, posixpath.join(src_root, rel), dst_fs, dst):
                            raise FileExistsError(f"{rel} exists at the target with other content")
                        out.append((rel, kind, existing.size, "copied", None))
                        continue
                    tmp = f"{posixpath.dirname(dst)}/.copying-{uuid.uuid4().hex}"
                    written = 0
                    with src_fs.open_input_stream(posixpath.join(src_root, rel)) as src, \
                            dst_fs.open_output_stream(tmp) as sink:
                        while chunk := src.read(CHUNK):
                            sink.write(chunk)
                            written += len(chunk)
                    dst_fs.move(tmp, dst)
                    out.append((rel, kind, written, "copied", None))
                except Exception as exc:
                    if not ignore_failures:
                        raise
                    out.append((rel, kind, None if kind == "dir" else size, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "kind", "bytes", "status", "error"]).astype({"bytes": "Int64"})
    return run


def copy_tree(spark: SparkSession, source: str, target: str, max_tasks: int, ignore_failures: bool = False,
              work_dir: str | None = None) -> DataFrame:
    """Copy ``source`` to ``target/<source name>`` and return the report.

    Report: ``path, kind, bytes, status, error`` per entry, written once to
    ``<work_dir>/report`` (``work_dir`` defaults to a fresh folder under the shared
    folder) so that reading it again copies nothing again.  With
    ``ignore_failures`` false the first failure fails the job (after Spark's task
    retries); with it true failures are reported and everything else is copied.
    """
    if max_tasks < 1:
        raise ValueError("max_tasks must be at least 1")
    work_dir = work_dir or run_dir(spark, "copy_tree")
    src = source.rstrip("/")
    name = posixpath.basename(src)
    dest = f"{target.rstrip('/')}/{name}"
    src_path, dst_path = filesystem(src)[1], filesystem(dest)[1]
    if dst_path == src_path or dst_path.startswith(src_path + "/"):
        raise ValueError("target lies inside source")
    filesystem(dest)[0].create_dir(dst_path, recursive=True)
    entries = list_tree(spark, src, f"{work_dir.rstrip('/')}/manifest")
    ordered = entries.repartition(max_tasks)
    report = ordered.mapInPandas(_copy_partition(src, dest, ignore_failures), REPORT_SCHEMA)
    report_path = f"{work_dir.rstrip('/')}/report"
    report.write.parquet(report_path)
    return spark.read.parquet(report_path)
