"""Run one job from the command line and write its result.

    python -m storefold JOB SOURCE_DIR OUTPUT [--format parquet|csv|json]
    spark-submit storefold/__main__.py JOB SOURCE_DIR OUTPUT

The Spark session comes from the environment (``spark-submit`` settings or local
defaults); the result replaces whatever is at OUTPUT.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from storefold import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if not name.startswith("_") and fn.__module__ == jobs.__name__:
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    all_jobs = available_jobs()
    parser = argparse.ArgumentParser(
        prog="storefold",
        description="Run one storefold job.",
        epilog="jobs: " + ", ".join(sorted(all_jobs)),
    )
    parser.add_argument("job", metavar="JOB", choices=sorted(all_jobs), help="job name (listed below)")
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every raw table")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storefold-{args.job}").getOrCreate()
    result = all_jobs[args.job](spark, args.source_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
