"""Run one job from the command line and write its result.

    python -m watchfloor kpi_monthly --raw s3://bucket/soc/raw --out s3://bucket/soc/kpi_monthly
    python -m watchfloor --list

The raw folder holds the tables as ``<folder>/<table>.parquet``.  The result
is written as Parquet (``--format`` picks another file format) and replaces
what was at ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from watchfloor.plans import jobs
from watchfloor.sources.store import VersionedStore


def available_jobs() -> dict:
    """Every job of ``watchfloor.plans.jobs``: public functions of (spark, root), some with a store."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="watchfloor", description="Run a watchfloor job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, e.g. kpi_monthly")
    parser.add_argument("--raw", help="folder holding the raw tables")
    parser.add_argument("--published", help="in place of --raw: folder of a table store whose published tables are read")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--store", help="folder of the table store that landing and rebuild jobs publish in")
    parser.add_argument("--format", default="parquet", help="output file format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if bool(args.raw) == bool(args.published) or not args.out:
        parser.error("--out and one of --raw and --published are required")
    options = {"store": args.store} if args.store else {}
    if options and "store" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} publishes no tables, so it takes no --store")
    spark = SparkSession.builder.appName(f"watchfloor-{args.job}").getOrCreate()
    source = args.raw or VersionedStore(spark, args.published)
    registry[args.job](spark, source, **options).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
