"""Command line: ``python -m canopy list`` or ``python -m canopy run JOB TABLES_DIR [--out PATH] [--show N]``.

``run`` executes a job with its default parameters in the current Spark
configuration; ``--out`` writes the result as Parquet to a new folder,
``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m canopy")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    from canopy.plans.jobs import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see `python -m canopy list`")

    from pyspark.sql import SparkSession

    from canopy.session import configure
    from canopy.sources.storage import write_once

    spark = configure(SparkSession.builder.appName(f"canopy-{args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        write_once(result, args.out)
        print(f"wrote {args.out}")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
