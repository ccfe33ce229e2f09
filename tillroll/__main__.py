"""Command line: list the analyses or run one over a folder of raw Parquet tables.

    python -m tillroll list
    python -m tillroll run retail_segment_top_product /data/raw [--output /data/out/top] [--show 20]

Without ``--output`` the result is printed; with it, the result is written as
Parquet to a new folder (the command refuses an existing one).
"""

from __future__ import annotations

import argparse
import sys

from tillroll.jobs import JOBS, describe


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:45s} {describe(name)}")
        return 0

    if args.name not in JOBS:
        parser.error(f"unknown analysis {args.name!r}; see 'python -m tillroll list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll {args.name}").getOrCreate()
    result = JOBS[args.name](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
