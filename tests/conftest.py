"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from sparktally.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=4, shuffle_partitions=8, app_name="sparktally-tests",
                            checkpoint_dir=f"{scratch}/shared",
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and ``odd`` when present)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder below the session's shared folder."""
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=root)


def rows(df, *order):
    """Collected rows as tuples, sorted by the given columns (or fully)."""
    data = [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
    return data if order else sorted(data, key=repr)


def physical_plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
