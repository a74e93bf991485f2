"""Key audits: the declared keys are not enforced on write, so these queries report violations.

Both audits aggregate before they join: the child side is reduced to one row per key value with
partial (map-side) aggregation, so a key value held by a huge number of rows never travels as
those rows through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(df: DataFrame, col: str):
    """A key rendered as text: integers in plain decimal, text unchanged."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return F.col(col)
    return F.col(col).cast("string")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, plus one row for NULL keys: (key_value, row_count, is_null)."""
    counts = df.groupBy(key_text(df, key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        "key_value", "row_count", F.col("key_value").isNull().alias("is_null")
    )


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child key values with no equal parent value: (key_value, child_rows)."""
    counts = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_k")).distinct()
    orphans = counts.join(parents, "_k", "left_anti")
    dtype = child.schema[key].dataType
    value = F.col("_k") if isinstance(dtype, T.StringType) else F.col("_k").cast("string")
    return orphans.select(value.alias("key_value"), "child_rows")


def declared_key(df: DataFrame, key: str, primary: bool) -> DataFrame:
    """One row on a declared key: (row_count, null_rows, repeated_values, holds). Only a primary key forbids NULL."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    found = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
    )
    broken = F.col("repeated_values") + (F.col("null_rows") if primary else F.lit(0))
    return found.withColumn("holds", broken == 0)
