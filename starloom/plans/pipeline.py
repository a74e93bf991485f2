"""The whole ELT and its repeatable building steps.

``run_elt`` is a full refresh: it snapshots the source into staging, loads the eight normalised
tables from staging, then the four dimensions and the fact from those tables, each step writing
its table and reading it back before the next step uses it. Every run writes into a fresh run
folder and becomes the current output only when complete, so running it again over the same
source, or after a run stopped part-way, gives a current output with identical contents: nothing is
appended twice and no table keeps rows of an earlier run.

``append_visits`` extends an existing visits table with a new source snapshot. The existing table
is left where it is; each snapshot becomes a ``batch=<id>`` partition of a table beside it, written to a fresh attempt folder and published under
its final name only if that batch is not there yet, so a restarted append never adds a second
copy and existing batches are never touched. The new ids continue after the largest existing id
with no gaps.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.keys import with_dense_ids
from starloom.plans.common import finish_run, job_root, table_counts, target_layer
from starloom.sources import runs
from starloom.plans.normalise import visit_rows, write_normalised_layer
from starloom.plans.reports import chart_reports, report_union
from starloom.plans.star import write_star
from starloom.session import output_dir
from starloom.sources import staging
from starloom.sources.tables import Layer, conform, read_table, select_source_columns

STAGING_TABLE = "staging"
BATCH_COLUMN = "batch"


def run_elt(source: DataFrame, target: Layer) -> list[str]:
    """Full refresh into ``target``: staging, eight normalised tables, four dimensions and the fact."""
    spark = source.sparkSession
    staging.require_source_columns(source)
    staged = staging.snapshot(source, target.path(STAGING_TABLE))
    names = write_normalised_layer(select_source_columns(staged), target)
    names += write_star(spark, target, target)
    return [STAGING_TABLE, *names]


def create_layer_tables(spark: SparkSession, target: Layer) -> DataFrame:
    """Create the thirteen layer tables empty, with their declared types, in ``target``.

    Returns one row per table: name, number of columns and row count (zero).
    """
    for table in schemas.ALL_TABLES.values():
        spark.createDataFrame([], table.schema).write.mode("errorifexists").parquet(target.path(table.name))
    names = list(schemas.ALL_TABLES)
    counts = table_counts(spark, target, names)
    widths = spark.createDataFrame([(n, len(schemas.ALL_TABLES[n].columns)) for n in names], "table_name string, columns int")
    return widths.join(counts, "table_name")


def snapshot_id(spark: SparkSession, source_path: str) -> str:
    """A name for one source snapshot, used as its batch name.

    It depends on the path, length and modification time of every file, so new data at an old path is
    a new snapshot, and a restart over the same files is not.
    """
    files = sorted("|".join(map(str, f)) for f in runs.files(spark, source_path))
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


def append_visits(existing: DataFrame, source: DataFrame, table_path: str, batch: str) -> DataFrame:
    """Append the visits of ``source`` to those of ``existing`` as batch ``batch`` of ``table_path``.

    Appended ids are exactly ``M+1 .. M+n`` where ``M`` is the largest id of ``existing`` and earlier
    batches (0 if none) and ``n`` the number of source rows. Returns the appended rows. All visits are
    those of ``existing`` and of every batch.
    """
    spark = source.sparkSession
    final = batch_path(table_path, batch)
    if not runs.exists(spark, final):
        ids = existing.select("activity_id")
        earlier = published_batches(spark, table_path)
        if earlier:
            ids = ids.unionByName(spark.read.schema(schemas.WEB_ACTIVITY.schema).parquet(*earlier).select("activity_id"))
        max_id = ids.agg(F.max("activity_id")).first()[0] or 0
        new_rows = with_dense_ids(visit_rows(select_source_columns(source)), "activity_id", start=max_id + 1)
        publish_batch(conform(new_rows, schemas.WEB_ACTIVITY), final)
    return spark.read.parquet(final)


def batch_path(table_path: str, batch: str) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch}"


def published_batches(spark: SparkSession, table_path: str) -> list[str]:
    """The folders of all batches of a table. There are none while its first batch is still being written."""
    return [f"{table_path.rstrip('/')}/{name}" for name in runs.folders(spark, table_path) if name.startswith(f"{BATCH_COLUMN}=")]


def publish_batch(rows: DataFrame, final: str) -> None:
    """Write ``rows`` as the folder ``final`` unless it is already there."""
    spark = rows.sparkSession
    if runs.exists(spark, final):
        return
    attempt = runs.attempt_folder(final)
    rows.write.mode("errorifexists").parquet(attempt)
    runs.publish_once(spark, attempt, final)


def refresh_as(source: DataFrame, name: str) -> None:
    """Run a full refresh into a new run folder under ``name``; readers find it there once it is complete."""
    target = Layer(runs.new_run_folder(f"{output_dir(source.sparkSession)}/named/{name}"))
    run_elt(source, target)
    finish_run(source.sparkSession, target)


def newest_refresh(spark: SparkSession, name: str) -> Layer:
    """The tables of the newest complete refresh under ``name``."""
    found = runs.latest_complete(spark, f"{output_dir(spark)}/named/{name}")
    if found is None:
        raise LookupError(f"no finished refresh is named {name!r}")
    return Layer(found)


# --- jobs ---------------------------------------------------------------------------------------

def stage_source_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the source in ``sf_dir`` to a staging table (replacing any earlier copy); return it."""
    out = target_layer(spark, sf_dir, "staging")
    src = read_table(spark, sf_dir, "auto_marketing")
    staging.require_source_columns(src)
    staged = staging.snapshot(src, out.path(STAGING_TABLE))
    finish_run(spark, out)
    return staged


def create_layer_tables_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the empty typed layer tables in the job's namespace folder for ``sf_dir``."""
    out = target_layer(spark, sf_dir, "namespace")
    created = create_layer_tables(spark, out)
    finish_run(spark, out)
    return created


def marketing_elt_full_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full refresh from the source in ``sf_dir``; return the row count of each table."""
    target = target_layer(spark, sf_dir, "elt")
    names = run_elt(read_table(spark, sf_dir, "auto_marketing"), target)
    finish_run(spark, target)
    return table_counts(spark, target, names)


def incremental_visit_append_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the source snapshot of ``sf_dir`` to the visits of its web_activity."""
    table = f"{job_root(spark, sf_dir, 'visits')}/web_activity.parquet"
    source_path = f"{sf_dir.rstrip('/')}/auto_marketing.parquet"
    return append_visits(
        read_table(spark, sf_dir, "web_activity"),
        read_table(spark, sf_dir, "auto_marketing"),
        table,
        snapshot_id(spark, source_path),
    )


def named_run_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the layer under a name of its own, then report on the newest refresh of that name."""
    name = f"reports-{hashlib.sha1(sf_dir.encode()).hexdigest()[:12]}"
    refresh_as(read_table(spark, sf_dir, "auto_marketing"), name)
    return report_union(chart_reports(spark, newest_refresh(spark, name).folder))


# --- DuckDB statements of the same results ------------------------------------------------------

def _elt_counts_sql() -> str:
    from starloom.plans import normalise as N
    from starloom.plans import star as S

    layer = f"""
    web_activity AS (SELECT row_number() OVER () AS activity_id, * FROM ({N.VISIT_ROWS_SQL})),
    geo_location AS (
      SELECT row_number() OVER () AS geo_id, w.activity_id, s.GEOCITY AS geo_city,
             CAST(s.GEOPOSTALCODE AS VARCHAR) AS geo_postal_code,
             CAST(s.GEOLAT AS DECIMAL(10,8)) AS geo_lat, CAST(s.GEOLONG AS DECIMAL(11,8)) AS geo_long
      FROM (SELECT *, {N.VISIT_TIME_SQL.format(c="DATETIME")} AS ts FROM auto_marketing) s
      JOIN web_activity w ON s.AGRID20 = w.agrid20 AND s.DEVICEID = w.device_id AND s.ts = w.activity_timestamp),
    consumers AS ({N.LOAD_CONSUMERS_SQL}),
    addresses AS ({N.ADDRESS_ROWS_SQL}),
    demographics AS ({N.LOAD_DEMOGRAPHICS_SQL}),
    properties AS ({N.LOAD_PROPERTIES_SQL}),
    interests AS ({N.LOAD_INTERESTS_SQL})"""
    return f"""
WITH {layer}
SELECT 'staging' AS table_name, (SELECT count(*) FROM auto_marketing) AS row_count
UNION ALL SELECT table_name, row_count FROM ({N.NORMALISED_LAYER_COUNTS_SQL})
UNION ALL SELECT table_name, row_count FROM ({S.STAR_SCHEMA_COUNTS_SQL})
"""


# Row counts of the fourteen tables a full refresh writes from the source.
MARKETING_ELT_COUNTS_SQL = _elt_counts_sql()

STAGE_SOURCE_SNAPSHOT_SQL = "SELECT * FROM auto_marketing"
