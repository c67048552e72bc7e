"""Run one job from the command line.

    python -m postlens JOB TABLES_DIR [--out PATH] [--show N]

TABLES_DIR holds the stored Parquet tables (posts, messages, capture_runs).
With ``--out`` the result is written there as Parquet (replacing the folder);
otherwise the first rows are printed.  Jobs that keep state write below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from postlens import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m postlens", description="Run a postlens job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postlens-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
