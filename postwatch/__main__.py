"""Run a job over an archive folder and write its result.

    python -m postwatch list
    python -m postwatch run JOB FOLDER OUT [--format parquet|json] [--partitions N]

Jobs are the functions of ``postwatch.plans.queries`` and
``postwatch.plans.arrival`` that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from postwatch.plans import arrival, queries


def jobs() -> dict:
    found = {}
    for module in (queries, arrival):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the archive tables")
    run.add_argument("out", help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--partitions", type=int, default=None, help="files to write (default: as computed)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job}; see `python -m postwatch list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"postwatch-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    df = available[args.job](spark, args.folder)
    if args.partitions:
        df = df.coalesce(args.partitions)
    df.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
