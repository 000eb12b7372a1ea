"""Run a job from the command line: ``python -m sparktally run <job> --tables DIR --out DIR``.

Under ``spark-submit`` the session comes from the submit settings; run directly, a
local session is started.  The result is written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys


JOB_MODULES = ["actions", "ads", "cells", "logs", "lookup", "ratings", "recommend", "sketches", "text", "traffic"]


def jobs() -> dict[str, object]:
    """Every ready-made job: name to function of (spark, tables folder, ...)."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"sparktally.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list the jobs or run one; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m sparktally", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to (Parquet)")
    run.add_argument("--work", help="folder shared by all executors for the tables a job writes (spark.checkpoint.dir)")
    run.add_argument("--show", type=int, default=0, help="also print this many rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession
    from sparktally.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"sparktally-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if args.work:
        builder = builder.config("spark.checkpoint.dir", args.work)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        spark.read.parquet(args.out).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
