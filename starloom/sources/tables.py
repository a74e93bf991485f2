"""Reading and writing the warehouse's Parquet tables.

A *layer* is a folder holding one Parquet table per name (``<folder>/<name>.parquet``), the layout
of both the input data and everything the jobs write. A table is written once per folder; jobs
write each run into a fresh folder (see :mod:`starloom.sources.runs`), so no write ever replaces or
removes existing files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import SOURCE_COLUMN_NAMES, SOURCE_SCHEMA, TableDef

SOURCE_TABLE = "auto_marketing"


class MissingColumnsError(ValueError):
    """The source lacks columns that the loads read."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a layer folder. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def missing_source_columns(df: DataFrame) -> list[str]:
    """Source columns the loads need but ``df`` does not offer (names compared case-insensitively)."""
    present = {c.upper() for c in df.columns}
    return [c for c in SOURCE_COLUMN_NAMES if c not in present]


def select_source_columns(df: DataFrame) -> DataFrame:
    """The 44 load columns in their canonical order and case; fails when any is missing."""
    missing = missing_source_columns(df)
    if missing:
        raise MissingColumnsError(f"source lacks columns: {', '.join(missing)}")
    by_upper = {c.upper(): c for c in df.columns}
    return df.select([F.col(f"`{by_upper[n]}`").alias(n) for n in SOURCE_COLUMN_NAMES])


def read_source(spark: SparkSession, folder: str, name: str = SOURCE_TABLE) -> DataFrame:
    """Read the marketing source and check it offers the 44 columns the loads read."""
    return select_source_columns(read_table(spark, folder, name))



def checked_length(c: Column, limit: int, label: str) -> Column:
    """Pass ``c`` through, failing the task when a value is longer than ``limit`` characters.

    The check rides along in the same projection as the write, so it costs no extra pass.
    """
    return F.when(
        F.char_length(c) > F.lit(limit),
        F.raise_error(F.concat(F.lit(f"value longer than {limit} characters for {label}: "), c)),
    ).otherwise(c)


def conform(df: DataFrame, table: TableDef) -> DataFrame:
    """Select the table's columns by name, cast them to the declared types and check lengths.

    Casts follow ANSI rules, so a value that cannot be represented fails the job instead of being
    silently changed.
    """
    cols = []
    for name, dtype in table.columns:
        c = F.col(name).cast(dtype)
        if name in table.lengths:
            c = checked_length(c, table.lengths[name], f"{table.name}.{name}")
        cols.append(c.alias(name))
    return df.select(cols)


@dataclass(frozen=True)
class Layer:
    """A folder of Parquet tables that jobs read from and write to."""

    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.folder, name)

    def write(self, df: DataFrame, table: TableDef | None = None, name: str | None = None) -> DataFrame:
        """Write ``df`` (conformed to ``table`` when given) as a new table and read it back.

        Fails if the table already exists in this folder.
        """
        target = name or (table.name if table else None)
        if target is None:
            raise ValueError("a table definition or a name is needed")
        out = conform(df, table) if table is not None else df
        out.write.mode("errorifexists").parquet(self.path(target))
        return df.sparkSession.read.parquet(self.path(target))
