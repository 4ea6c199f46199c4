"""Run one job from the command line and print or store its result.

    spark-submit -m prognos daily_digest /data/snapshot --as-of 2026-11-30T04:15:00
    python -m prognos month_to_date_error /data/snapshot --as-of 2026-11-30T04:15:00 --show 20
    python -m prognos monthly_error_history /data/snapshot --as-of 2026-11-30T04:15:00 --output /data/out/history
"""

from __future__ import annotations

import argparse
import inspect
import sys

from prognos import jobs
from prognos.session import build_session


def available_jobs() -> list[str]:
    """The functions that turn a session and a source folder into a table."""
    shape = inspect.signature(jobs.daily_digest)
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and inspect.signature(fn) == shape)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="prognos", description="Run a forecast-monitoring job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--as-of", required=True, help="run time, ISO format; replaces the clock of every report")
    parser.add_argument("--exclude", help="comma-separated site names left out of the freshness reports")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    parser.add_argument("--output", help="write the result as parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    conf = {"spark.prognos.asOf": args.as_of}
    if args.exclude is not None:
        conf["spark.prognos.exclude"] = args.exclude
    spark = build_session(args.master, f"prognos-{args.job}", conf)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
