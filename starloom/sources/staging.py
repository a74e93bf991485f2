"""Pre-load checks on the marketing source and the staging snapshot.

The staging snapshot isolates every later step from the live source: it is an unchanged copy of all
rows and columns, written once per run and replacing any earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import code_text
from starloom.schemas import SOURCE_COLUMN_NAMES, SOURCE_LENGTH_LIMITS
from starloom.sources.tables import MissingColumnsError, read_table, select_source_columns

PREVIEW_ROWS = 100


def preview(source: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` arbitrary source rows, all columns unchanged.

    ``limit`` stops scanning as soon as enough rows are found, so the cost does not grow with the
    source.
    """
    return select_source_columns(source).limit(n)


def schema_check(spark: SparkSession, source: DataFrame) -> DataFrame:
    """One row per expected column: whether the source has it and its Spark SQL type name.

    Built from the source's schema (metadata only); no data is scanned.
    """
    found = {f.name.upper(): f.dataType.simpleString() for f in source.schema.fields}
    rows = [(name, name in found, found.get(name)) for name in SOURCE_COLUMN_NAMES]
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("found_type", T.StringType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def require_source_columns(source: DataFrame) -> None:
    """Stop before loading when the source lacks an expected column."""
    found = {c.upper() for c in source.columns}
    missing = [c for c in SOURCE_COLUMN_NAMES if c not in found]
    if missing:
        raise MissingColumnsError(f"source lacks columns: {', '.join(missing)}")


def length_violations(source: DataFrame) -> DataFrame:
    """Per source column with a declared limit: rows longer than the limit and the longest value.

    One scan with one grouped aggregation over all columns (partial aggregation per task, so the
    shuffle carries one row per task). Numeric codes are measured as plain decimal text; length
    counts characters. Columns without violations are left out.
    """
    src = select_source_columns(source)
    types = {f.name: f.dataType for f in src.schema.fields}
    aggs = []
    for name, limit in SOURCE_LENGTH_LIMITS.items():
        length = F.char_length(code_text(F.col(name), types[name]))
        aggs.append(F.count_if(length > F.lit(limit)).alias(f"{name}__n"))
        aggs.append(F.max(F.when(length > F.lit(limit), length)).alias(f"{name}__max"))
    wide = src.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__n`, `{n}__max`" for n in SOURCE_LENGTH_LIMITS)
    long = wide.selectExpr(f"stack({len(SOURCE_LENGTH_LIMITS)}, {stack}) as (column_name, too_long_rows, longest)")
    return long.where(F.col("too_long_rows") > 0).select(
        "column_name", F.col("too_long_rows").cast("long"), F.col("longest").cast("int")
    )


def snapshot(source: DataFrame, path: str) -> DataFrame:
    """Copy every source row and column unchanged to a new table at ``path``.

    Each run snapshots into its own run folder, so later steps of the run read only this copy.
    """
    source.write.mode("errorifexists").parquet(path)
    return source.sparkSession.read.parquet(path)



# Expected columns with their presence and Spark type name, from DuckDB's catalogue of the source.
SOURCE_SCHEMA_CHECK_SQL = (
    "SELECT e.name AS column_name, c.column_name IS NOT NULL AS present, "
    "CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END "
    "AS found_type FROM (VALUES " + ", ".join(f"('{n}')" for n in SOURCE_COLUMN_NAMES) + ") e(name) "
    "LEFT JOIN information_schema.columns c ON upper(c.column_name) = e.name AND c.table_name = 'auto_marketing'"
)
