"""Ready-made jobs over a folder of Parquet tables, one function per report.

Many jobs have a reference query in DuckDB SQL beside them (``<job>.sql``), written
independently of the Spark plan and used to check it; :func:`reference_sql` loads one.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, or None when there is none."""
    res = resources.files(__name__).joinpath(f"{name}.sql")
    return res.read_text(encoding="utf-8") if res.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
