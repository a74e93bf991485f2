"""Structured Streaming versions of the ingest, counting, dedup and profile jobs.

Every query keeps its progress (source offsets and operator state) in a checkpoint folder, so a
stopped job restarted on the same folders continues where it left off. Sinks are exactly-once:
either Spark's file sink, or ``foreachBatch`` writers that publish one folder per micro-batch id
only if it is not there yet, so a micro-batch replayed after a failure is written once.

Aggregations run as stateful streaming aggregations (partial aggregation before the state
shuffle); deduplication keeps a 32-byte digest of each row as state rather than the row itself.
For large state use the RocksDB state store (see :func:`starloom.session.recommended_conf`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import (
    device_brand,
    row_digest,
    instant_wall_clock,
    month_start,
    parse_visit_time,
    wall_clock_instant,
)
from starloom.operators.keys import with_dense_ids
from starloom.plans.common import job_root
from starloom.plans.normalise import visit_rows
from starloom.schemas import SOURCE_COLUMN_NAMES, SOURCE_SCHEMA, WEB_ACTIVITY
from starloom.sources import runs
from starloom.sources.tables import conform, read_table, table_path

# Ids of one micro-batch start at batch_id * BATCH_ID_SPAN + 1, so batches never collide.
BATCH_ID_SPAN = 1 << 40
BATCH_COLUMN = "batch_id"
DEFAULT_LATENESS = "1 day"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    sink: str
    checkpoint: str


def paths_for(spark: SparkSession, sf_dir: str, name: str) -> StreamPaths:
    root = job_root(spark, sf_dir, f"stream-{name}")
    return StreamPaths(sink=f"{root}/sink", checkpoint=f"{root}/checkpoint")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream: a folder whose new files are new rows, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The marketing source read as a stream, with its declared 44-column schema."""
    return parquet_stream(spark, path, SOURCE_SCHEMA, max_files_per_trigger)


def run_stream(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def batch_numbers(spark: SparkSession, sink: str) -> list[int]:
    """The numbers of the micro-batches published so far."""
    return [int(name.split("=")[1]) for name in runs.folders(spark, sink) if name.startswith(f"{BATCH_COLUMN}=")]


def _publish_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write a micro-batch's output once: to a fresh attempt folder, then published under its id."""
    spark = df.sparkSession
    final = batch_folder(sink, batch_id)
    if runs.exists(spark, final):
        return
    attempt = runs.attempt_folder(final)
    df.write.mode("errorifexists").parquet(attempt)
    runs.publish_once(spark, attempt, final)


# --- visit ingest -------------------------------------------------------------------------------

def start_visit_ingest(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Turn arriving source rows into visits with parsed times and ids, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        visits = with_dense_ids(visit_rows(batch), "activity_id", start=batch_id * BATCH_ID_SPAN + 1)
        _publish_batch(conform(visits, WEB_ACTIVITY), paths.sink, batch_id)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return run_stream(writer, available_now)


def read_ingested_visits(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(WEB_ACTIVITY.schema.add(BATCH_COLUMN, T.LongType())).parquet(sink).drop(BATCH_COLUMN)


# --- running counts -----------------------------------------------------------------------------

def start_complete_table(result: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep an aggregated table current: each micro-batch writes the complete result to its own
    folder; readers take the folder of the latest micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _publish_batch(batch, paths.sink, batch_id)

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return run_stream(writer, available_now)


def read_latest_complete(spark: SparkSession, sink: str) -> DataFrame:
    """The complete result written by the latest micro-batch; no other folder is opened."""
    return spark.read.parquet(batch_folder(sink, max(batch_numbers(spark, sink))))


def monthly_visit_counts(source: DataFrame) -> DataFrame:
    """Running visit counts per calendar month of the parsed visit time (NULL month kept)."""
    month = month_start(parse_visit_time(F.col("DATETIME"))).alias("activity_month")
    return source.groupBy(month).agg(F.count(F.lit(1)).alias("visits"))


def device_brand_counts(visits: DataFrame, devices: DataFrame) -> DataFrame:
    """Running visit counts per device brand, looking each visit's device up in a fixed table."""
    brands = devices.where(F.col("device_id").isNotNull()).select(
        "device_id", device_brand(F.col("device_type")).alias("device_brand")
    )
    matched = visits.where(F.col("device_id").isNotNull()).select("device_id").join(brands, "device_id")
    return matched.groupBy("device_brand").agg(F.count(F.lit(1)).alias("session_count"))


# --- dedup --------------------------------------------------------------------------------------

def start_source_dedup(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Pass every distinct source row on once, however far apart its repeats arrive."""
    keyed = source.withColumn("_row_digest", row_digest(source.select(SOURCE_COLUMN_NAMES)))
    unique = keyed.dropDuplicates(["_row_digest"]).select(*SOURCE_COLUMN_NAMES)
    writer = (
        unique.writeStream.format("parquet").outputMode("append")
        .option("path", paths.sink).option("checkpointLocation", paths.checkpoint)
    )
    return run_stream(writer, available_now)


# --- event-time hourly counts with a watermark --------------------------------------------------

def hourly_visits(source: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Visits per hour of event time; an hour is emitted once the watermark (latest event time seen
    minus ``lateness``) passes its end, and rows older than the watermark are dropped."""
    event = wall_clock_instant(parse_visit_time(F.col("DATETIME"))).alias("event_time")
    timed = source.select(event).where(F.col("event_time").isNotNull())
    counted = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return counted.select(
        instant_wall_clock(F.col("window.start")).alias("hour_start"),
        instant_wall_clock(F.col("window.end")).alias("hour_end"),
        "visits",
    )


def start_append_files(result: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    writer = (
        result.writeStream.format("parquet").outputMode("append")
        .option("path", paths.sink).option("checkpointLocation", paths.checkpoint)
    )
    return run_stream(writer, available_now)


# --- profile upsert -----------------------------------------------------------------------------

_OLDEST = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def profile_updates(source: DataFrame) -> DataFrame:
    """Current profile per consumer id as a streaming aggregation (the state is the profile).

    ``last_seen`` is the latest parsed visit time; names and e-mail come from a row with that time
    (from any row when no time parses).
    """
    seen = parse_visit_time(F.col("DATETIME"))
    rows = source.where(F.col("AGRID20").isNotNull()).select(
        F.col("AGRID20").alias("agrid20"),
        seen.alias("seen"),
        F.struct(F.col("FIRST_NAME").alias("first_name"), F.col("LAST_NAME").alias("last_name"),
                 F.col("EMAIL").alias("email")).alias("who"),
    )
    prof = rows.groupBy("agrid20").agg(
        F.max("seen").alias("last_seen"),
        F.max_by("who", F.coalesce(F.col("seen"), F.expr(_OLDEST))).alias("who"),
    )
    return prof.select("agrid20", "who.first_name", "who.last_name", "who.email", "last_seen")


def start_profile_upsert(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep the profile table current: every micro-batch stores one row per consumer id."""
    return start_complete_table(profile_updates(source), paths, available_now)


# --- jobs: run each stream over the data in sf_dir until everything has arrived -------------------

def _source_path(sf_dir: str) -> str:
    return table_path(sf_dir, "auto_marketing")


def stream_visit_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "visit_ingest")
    start_visit_ingest(source_stream(spark, _source_path(sf_dir)), paths).awaitTermination()
    return read_ingested_visits(spark, paths.sink)


def stream_monthly_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "monthly_visits")
    start_complete_table(monthly_visit_counts(source_stream(spark, _source_path(sf_dir))), paths).awaitTermination()
    return read_latest_complete(spark, paths.sink)


def stream_device_brand_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "device_brand_visits")
    visits = parquet_stream(spark, table_path(sf_dir, "web_activity"), WEB_ACTIVITY.schema)
    counts = device_brand_counts(visits, read_table(spark, sf_dir, "devices"))
    start_complete_table(counts, paths).awaitTermination()
    return read_latest_complete(spark, paths.sink)


def stream_source_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "source_dedup")
    start_source_dedup(source_stream(spark, _source_path(sf_dir)), paths).awaitTermination()
    return spark.read.schema(SOURCE_SCHEMA).parquet(paths.sink)


def stream_hourly_visits_watermark_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "hourly_visits")
    start_append_files(hourly_visits(source_stream(spark, _source_path(sf_dir))), paths).awaitTermination()
    return spark.read.parquet(paths.sink)


def stream_consumer_profile_upsert_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = paths_for(spark, sf_dir, "profile_upsert")
    start_profile_upsert(source_stream(spark, _source_path(sf_dir)), paths).awaitTermination()
    return read_latest_complete(spark, paths.sink)


# --- DuckDB statements of the final results -----------------------------------------------------

def _visit_time_sql() -> str:
    from starloom.plans.normalise import VISIT_TIME_SQL

    return VISIT_TIME_SQL.format(c="DATETIME")


# Visits per month of the parsed time once every source row has arrived.
STREAM_MONTHLY_VISITS_SQL = (
    f"SELECT CAST(date_trunc('month', {_visit_time_sql()}) AS TIMESTAMP) AS activity_month, count(*) AS visits "
    "FROM auto_marketing GROUP BY 1"
)

# Every distinct source row once.
STREAM_SOURCE_DEDUP_SQL = "SELECT DISTINCT * FROM auto_marketing"
