"""Command line: ``python -m newslens list`` or
``python -m newslens run JOB DATA_DIR OUTPUT [--format csv|parquet|json]``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from newslens import storage
from newslens.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newslens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.cmd == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m newslens list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"newslens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    fmt = storage.save_by_format(result, args.output, default="parquet")
    print(f"{args.job}: written as {fmt} to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
