"""Helpers shared by the jobs: where a job writes, and row-count summaries of written tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import output_dir
from starloom.sources import runs
from starloom.sources.tables import Layer


def job_root(spark: SparkSession, input_folder: str, purpose: str) -> str:
    """The stable folder holding every run of one job over one input folder."""
    tag = hashlib.sha1(input_folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{purpose}-{tag}"


def target_layer(spark: SparkSession, input_folder: str, purpose: str) -> Layer:
    """A fresh run folder for one run of a job over one input folder.

    Readers use the latest complete run (:func:`latest_layer`), so a rerun replaces the earlier
    output that readers see without touching its files.
    """
    return Layer(runs.new_run_folder(job_root(spark, input_folder, purpose)))


def finish_run(spark: SparkSession, layer: Layer) -> None:
    """Mark a run folder complete; it becomes the job's current output."""
    runs.mark_complete(spark, layer.folder)


def latest_layer(spark: SparkSession, input_folder: str, purpose: str) -> Layer | None:
    """The job's current output: its latest complete run, or None."""
    found = runs.latest_complete(spark, job_root(spark, input_folder, purpose))
    return Layer(found) if found else None


def table_counts(spark: SparkSession, layer: Layer, names: list[str]) -> DataFrame:
    """One row per written table: (table_name, row_count), counted from the stored files."""
    parts = [
        layer.read(spark, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.col("row_count").cast("long")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_concurrently(tasks: dict[str, Callable[[], DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
    """Run independent Spark jobs (for example table writes) from several threads at once.

    Each job still runs distributed; submitting them together lets the scheduler overlap their
    stages instead of leaving executors idle while one small job's tasks finish. The first failure
    is raised.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
