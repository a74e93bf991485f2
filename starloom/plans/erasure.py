"""Erasing everything held about people on an opt-out list.

The tables are written anew without the erased rows, in a folder of their own that counts only once it is complete. A
stop part-way therefore leaves no table half erased, and a restart begins with the untouched tables again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.common import run_concurrently
from starloom.sources.tables import Layer

BY_CONSUMER = ["consumers", "addresses", "demographics", "properties", "interests", "web_activity"]
BY_VISIT = ["geo_location", "visit_arrivals"]
TABLES = [*BY_CONSUMER, *BY_VISIT, "devices"]


def remaining_rows(tables: dict[str, DataFrame], opted_out: DataFrame) -> dict[str, DataFrame]:
    """Every table without the rows of people on the list ``opted_out``, a column ``sha256_email``.

    A consumer id goes with all that hangs on it if any of its records carries a listed hash. Devices go if only
    erased visits used them. Text compares exactly, and NULL never matches.
    """
    people = tables["consumers"].join(opted_out, "sha256_email", "left_semi").select("agrid20").dropna().distinct().checkpoint()
    visits = tables["web_activity"].select("activity_id", "agrid20", "device_id")
    erased, kept = (visits.join(people, "agrid20", how) for how in ("left_semi", "left_anti"))
    devices = erased.select("device_id").distinct().join(kept, "device_id", "left_anti")
    out = {name: tables[name].join(people, "agrid20", "left_anti") for name in BY_CONSUMER}
    out["consumers"] = out["consumers"].join(opted_out, "sha256_email", "left_anti")  # records without an id
    out |= {name: tables[name].join(erased, "activity_id", "left_anti") for name in BY_VISIT}
    out["devices"] = tables["devices"].join(devices, "device_id", "left_anti")
    return {name: df.select(*tables[name].columns) for name, df in out.items()}


def erase_people(spark: SparkSession, source: Layer, opted_out: DataFrame, target: Layer) -> DataFrame:
    """Write the tables of ``source`` to ``target`` without these people: ``(table_name, rows_before, rows_erased)``."""
    tables = {name: source.read(spark, name) for name in TABLES}
    remaining = remaining_rows(tables, opted_out)
    stored = run_concurrently({name: (lambda name=name: target.write(remaining[name], name=name)) for name in TABLES})
    counts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(part).alias("part"), "n")
        for part, side in (("before", tables), ("after", stored)) for name, df in side.items()
    ]
    before = F.sum(F.when(F.col("part") == "before", F.col("n")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        before.alias("rows_before"), (before - F.sum(F.when(F.col("part") == "after", F.col("n")))).alias("rows_erased")
    )
