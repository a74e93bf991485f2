"""What really identifies a row of each layer table, and which columns refer to which."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.structure import shared_values, smallest_keys
from starloom.plans.common import run_concurrently
from starloom.plans.delta import PROFILE_LOADS
from starloom.sources.tables import read_table

LAYER_TABLES = [*PROFILE_LOADS, "web_activity", "geo_location"]


def discover_table_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for every smallest key of the eight layer tables."""
    found = run_concurrently({name: (lambda name=name: smallest_keys(read_table(spark, sf_dir, name))) for name in LAYER_TABLES})
    rows = [(name, ",".join(key), len(key)) for name, keys in found.items() for key in keys]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int")


def discover_table_references_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of columns in two layer tables that share values, and whether the reference is declared."""
    pairs = shared_values({name: read_table(spark, sf_dir, name) for name in LAYER_TABLES})
    references = [(name, column, parent, key) for name in LAYER_TABLES for column, parent, key in schemas.ALL_TABLES[name].foreign_keys]
    columns = ["child_table", "child_column", "parent_table", "parent_column"]
    declared = F.struct(*columns).isin([F.struct(*map(F.lit, r)) for r in references])
    return pairs.select(*columns, "child_values", "found_values", "parent_unique", declared.alias("declared"))
