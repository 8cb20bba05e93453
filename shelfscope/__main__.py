"""Run one job from the command line.

    python -m shelfscope JOB TABLES_DIR [--out PATH] [--show N] [--master local[8]]

The job's result is written as Parquet to ``--out`` (replacing it), or its first rows are shown.
"""

from __future__ import annotations

import argparse

from shelfscope.plans import find_job
from shelfscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfscope", description="Run one shelfscope job.")
    parser.add_argument("job", help="job name, for instance eligible_inventory or price_decisions")
    parser.add_argument("tables_dir", help="folder holding one Parquet folder per table")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"shelfscope-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
