"""Run a job from the command line.

    python -m viewrec list
    python -m viewrec run <job> --data <folder> [--out <folder>] [--show N]

``<folder>`` holds the tables as ``<table>.parquet``.  Without ``--out`` the
first rows are printed; with it the result is written there as Parquet,
replacing earlier output.  The same works through ``spark-submit`` with the
package on the Python path.
"""

from __future__ import annotations

import argparse
import inspect
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from viewrec.plans import (
    approx, audience, audit, evaluation, events, extracts, incremental, interactions, journeys, model, people, reports,
    returning, serving, shared_readers, traffic, variety,
)
from viewrec.streaming import jobs as streaming_jobs

_MODULES = (extracts, events, reports, journeys, approx, audit, people, interactions, model, serving, evaluation,
            incremental, audience, traffic, shared_readers, variety, returning, streaming_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>(spark, data_folder)`` job of the package, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewrec", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in jobs:
            print(name)
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'viewrec list'")
    spark = SparkSession.builder.appName(f"viewrec-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
