"""Parallel tree copy: bytes, layout, the task cap and both failure modes."""

import os

import pytest
from pyspark.errors import PythonException

from sparktally.sources.copy import copy_tree


def build_tree(root):
    # A small made-up tree: nested folders, binary and empty files, a dotfile, '_' and '+' names.
    layout = {
        "a/b/c.txt": b"deep\n",
        "a/blob.bin": bytes(range(256)) * 40,
        "a/empty.txt": b"",
        ".hidden": b"dot",
        "_SUCCESS": b"",
        "with space/x+y.txt": b"plus",
    }
    for rel, data in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    os.makedirs(os.path.join(root, "a/empty_dir"))
    return layout


def test_copy_tree(spark, scratch):
    src = os.path.join(scratch, "source")
    layout = build_tree(src)
    report = copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=3, work_dir=os.path.join(scratch, "work"))
    got = {r.path: r for r in report.collect()}
    assert set(got) == set(layout) | {"a", "a/b", "a/empty_dir", "with space"}
    assert {r.status for r in got.values()} == {"copied"}
    for rel, data in layout.items():
        with open(os.path.join(scratch, "target", "source", rel), "rb") as f:
            assert f.read() == data
        assert got[rel].bytes == len(data)
    assert os.path.isdir(os.path.join(scratch, "target", "source", "a", "empty_dir"))
    assert report.count() == len(got)          # reading the report again copies nothing
    assert spark.read.parquet(os.path.join(scratch, "work", "report")).rdd.getNumPartitions() <= 3


def test_copy_failures(spark, scratch):
    src = os.path.join(scratch, "source")
    build_tree(src)
    blocker = os.path.join(scratch, "target", "source", "a", "b", "c.txt")
    os.makedirs(os.path.join(blocker, "inner"))           # a non-empty folder where a file must land
    report = copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=2, work_dir=os.path.join(scratch, "work1"),
                       ignore_failures=True)
    failed = [r for r in report.collect() if r.status == "failed"]
    assert [r.path for r in failed] == ["a/b/c.txt"] and failed[0].error
    with pytest.raises(PythonException):
        copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=2, work_dir=os.path.join(scratch, "work2"))
    with pytest.raises(ValueError):
        copy_tree(spark, src, os.path.join(src, "inside"), max_tasks=2, work_dir=os.path.join(scratch, "work3"))


def test_copy_never_overwrites(spark, scratch):
    src = os.path.join(scratch, "source")
    layout = build_tree(src)
    first = copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=2, work_dir=os.path.join(scratch, "w1"))
    assert {r.status for r in first.collect()} == {"copied"}
    again = copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=2, work_dir=os.path.join(scratch, "w2"))
    assert {r.status for r in again.collect()} == {"copied"}          # identical bytes: a harmless re-run
    changed = os.path.join(scratch, "target", "source", "a", "b", "c.txt")
    with open(changed, "wb") as f:
        f.write(b"edited at the target")
    report = copy_tree(spark, src, os.path.join(scratch, "target"), max_tasks=2, work_dir=os.path.join(scratch, "w3"),
                       ignore_failures=True)
    failed = [r for r in report.collect() if r.status == "failed"]
    assert [r.path for r in failed] == ["a/b/c.txt"] and "other content" in failed[0].error
    with open(changed, "rb") as f:
        assert f.read() == b"edited at the target"                      # left as it was
    assert layout["a/b/c.txt"] == b"deep\n"
