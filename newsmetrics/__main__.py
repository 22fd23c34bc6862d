"""Command line: run the full refresh or any single job over a folder of input tables.

    python -m newsmetrics refresh --input /data/feed
    python -m newsmetrics run daily_sums --input /data/feed --output /data/out/daily_sums
    python -m newsmetrics list

Spark settings (master, checkpoint folder, warehouse) come from the usual
``spark-submit`` / ``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the batch and stream job modules, by name."""
    from newsmetrics.plans import jobs
    from newsmetrics.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newsmetrics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="store metrics, news and result in order")
    refresh.add_argument("--input", required=True, help="folder holding the input tables")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the input tables")
    run.add_argument("--output", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    sub.add_parser("list", help="list the jobs")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while running")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    spark = (SparkSession.builder.appName("newsmetrics")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    if args.command == "refresh":
        result = jobs["full_refresh"](spark, args.input)
        print(f"result rows: {result.count()}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    df = jobs[args.job](spark, args.input)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
