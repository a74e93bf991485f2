"""Command line: run one job over a folder of Parquet tables.

    python -m starloom list
    python -m starloom <job> <input folder> [--output FOLDER] [--show N] [--master local[8]]

``<job>`` is a job name such as ``marketing_elt_full_refresh`` or ``top_cities``. With ``--output``
the job's result is written there as a new Parquet table (the folder must not exist yet);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import (
    areas, attribution, audiences, changes, delta, fanout, identity, imputation, journeys, live_reports, normalise, paths, pipeline,
    profiles, propensity, reach, reports, sketches, star, structure,
)
from starloom.streaming import jobs as streaming
from starloom.streaming import sessions

MODULES = (
    normalise, profiles, pipeline, star, fanout, reports, live_reports, journeys, changes, paths, attribution, audiences, reach, areas,
    delta, identity, imputation, propensity, sketches, structure, streaming, sessions,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``*_job(spark, folder)`` function, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a marketing-warehouse job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("input", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.input:
        parser.error(f"unknown job or missing input folder; try: {sys.argv[0]} list")

    from starloom.session import local_session

    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    try:
        run_job(spark, args.job, args.input, args.output, args.show)
    finally:
        spark.stop()
    return 0


def run_job(spark: SparkSession, job: str, folder: str, output: str | None = None, show: int = 20) -> DataFrame:
    """Run one job; write its result as a new Parquet table at ``output`` or print ``show`` rows."""
    result = available_jobs()[job](spark, folder)
    if output:
        result.write.mode("errorifexists").parquet(output)
    else:
        result.show(show, truncate=False)
    return result


if __name__ == "__main__":
    raise SystemExit(main())
