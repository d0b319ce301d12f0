"""Run one job from the command line.

    spark-submit run_job.py <table job> --base <feed folder> --out <result folder>
    spark-submit run_job.py <file job> --set src=<folder> --set out=<folder> ...
    python -m landfall --list

A table job's result is written as Parquet (or CSV with ``--format csv``); without ``--out``
the first rows are shown. A file job writes to the places that its arguments name and shows its
status. Its run time (``run_ts``, ``run_date``, ``load_dt``) is now unless it is set.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from landfall.plans import (analytics, approx, baskets, copies, customers, history, jobs, monitoring,
                                persons, sales, transactions)
    table = {}
    for module in (analytics, approx, baskets, copies, customers, history, jobs, monitoring, persons, sales,
                   transactions):
        for name in getattr(module, "JOB_NAMES", ()):
            table[name] = getattr(module, name)
    return table


def _file_jobs() -> dict:
    from landfall.plans import pipelines
    return {name: getattr(pipelines, name) for name in pipelines.JOB_NAMES}


def file_job_arguments(job: Callable, given: list[str]) -> dict:
    """The arguments of a file job from ``name=value`` texts. Raises ``ValueError`` where one is
    missing, unknown or malformed."""
    wanted = {n: p for n, p in inspect.signature(job).parameters.items() if n != "spark"}
    now = dt.datetime.now()
    found = {n: v for n, v in (("run_ts", now), ("run_date", now.date()),
                               ("load_dt", now.date().isoformat())) if n in wanted}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in wanted:
            raise ValueError(f"{text!r} is none of {', '.join(f'{n}=...' for n in wanted)}")
        if isinstance(wanted[name].default, bool):
            if value not in ("true", "false"):
                raise ValueError(f"{name} is true or false")
            found[name] = value == "true"
        elif name == "run_ts":
            found[name] = dt.datetime.fromisoformat(value)
        elif name == "run_date":
            found[name] = dt.date.fromisoformat(value)
        else:
            found[name] = value
    missing = [n for n, p in wanted.items() if p.default is p.empty and n not in found]
    if missing:
        raise ValueError(f"missing: {', '.join(missing)}")
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="landfall", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", help="job name, see --list")
    p.add_argument("--base", help="folder holding the feed tables as Parquet")
    p.add_argument("--out", help="folder to write the result to")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                   help="an argument of a file job")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    table, file_jobs = _jobs(), _file_jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*table, *file_jobs])))
        return 0
    if args.job in file_jobs:
        job = file_jobs[args.job]
        try:
            values = file_job_arguments(job, args.set)
        except ValueError as wrong:
            p.error(str(wrong))
        spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
        job(spark, **values).show(truncate=False)
        return 0
    if args.job not in table or not args.base:
        p.error("a known job and --base are required")
    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
    df = table[args.job](spark, args.base)
    if args.out:
        w = df.write.mode("errorifexists")
        (w.option("header", True).csv(args.out) if args.format == "csv" else w.parquet(args.out))
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
