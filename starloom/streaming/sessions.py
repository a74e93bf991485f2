"""Live sessions of delivered visits.

Visits and their delivery notices are two streams; a visit counts once both of its rows are there. They can come in
either order and any time apart, so the join keeps all rows as state (in RocksDB, see :mod:`starloom.session`).

The session table is dealt into shards of consumers. Every micro-batch merges its visits into the sessions of the shards
that it touches, and publishes these shards anew under its own number, once. A late visit can so join, extend or merge
sessions, and readers take the newest version of each shard. A micro-batch that runs again after a stop starts from the
shards as they were before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.skew import BUCKET, range_buckets, with_running_total
from starloom.schemas import WEB_ACTIVITY
from starloom.session import work_dir
from starloom.sources import runs
from starloom.sources.tables import table_path
from starloom.streaming.jobs import StreamPaths, batch_folder, batch_numbers, parquet_stream, paths_for, run_stream

SHARDS = 64
GAP = "INTERVAL 30 MINUTES"
ARRIVALS = T.StructType([T.StructField("activity_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())])
SESSIONS = "agrid20 string, session_start timestamp_ntz, session_end timestamp_ntz, visits long, complete_at timestamp_ntz"


def delivered_visits(visits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Visits whose consumer, time and delivery are known, joined as their rows arrive."""
    timed = visits.select("activity_id", "agrid20", "activity_timestamp").dropna()
    return timed.join(arrivals.select("activity_id", "arrived_at").dropna(), "activity_id")


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join sessions, and single visits given as such, that are at most 30 minutes apart.

    A busy consumer is followed in buckets; the latest end so far is carried from one to the next.
    """
    order = ["session_start", "session_end"]
    ordered = range_buckets(parts, ["agrid20"], [F.col(c).asc() for c in order])
    before = Window.partitionBy("agrid20", BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("agrid20").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ends = ordered.groupBy("agrid20", BUCKET).agg(F.max("session_end").alias("_end"))
    carried = ends.select("agrid20", BUCKET, F.max("_end").over(earlier).alias("_carried"))
    last = F.greatest("_before", "_carried")
    opened = ordered.withColumn("_before", F.max("session_end").over(before)).join(carried, ["agrid20", BUCKET]).withColumn(
        "opens", F.when(last.isNull() | (F.col("session_start") > last + F.expr(GAP)), 1).otherwise(0)
    ).drop("_before", "_carried")
    return with_running_total(opened, ["agrid20"], order, "opens", "number").groupBy("agrid20", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("visits").alias("visits"), F.max("complete_at").alias("complete_at"),
    ).drop("number")


def newest_shards(spark: SparkSession, sink: str, before: int | None = None) -> dict[str, str]:
    """The folder of each shard's newest version, or of the newest from a micro-batch earlier than ``before``."""
    found: dict[str, str] = {}
    for number in sorted(batch_numbers(spark, sink)):
        if before is None or number < before:
            folder = batch_folder(sink, number)
            found |= {name: f"{folder}/{name}" for name in runs.folders(spark, folder) if name.startswith("shard=")}
    return found


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return _read(spark, list(newest_shards(spark, sink).values()))


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(SESSIONS).parquet(*folders) if folders else spark.createDataFrame([], SESSIONS)


def start_sessions(visits: DataFrame, arrivals: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep the session table in ``paths.sink`` current while both streams arrive."""

    def write(batch: DataFrame, number: int) -> None:
        spark, final = batch.sparkSession, batch_folder(paths.sink, number)
        if runs.exists(spark, final):
            return
        work_dir(spark)
        shard = F.pmod(F.xxhash64("agrid20"), F.lit(SHARDS)).alias("shard")
        new = batch.groupBy("agrid20", F.col("activity_timestamp").alias("session_start"), F.col("activity_timestamp").alias("session_end")).agg(
            F.count(F.lit(1)).alias("visits"), F.max("arrived_at").alias("complete_at")
        ).checkpoint()
        touched = {f"shard={r.shard}" for r in new.select(shard).distinct().collect()}
        if not touched:
            return
        known = [folder for name, folder in newest_shards(spark, paths.sink, number).items() if name in touched]
        attempt = runs.attempt_folder(final)
        merged = merge_sessions(new.unionByName(_read(spark, known)))
        merged.select("*", shard).repartition("shard").write.partitionBy("shard").parquet(attempt)
        runs.publish_once(spark, attempt, final)

    joined = delivered_visits(visits, arrivals)
    return run_stream(joined.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint), available_now)


def stream_delivered_sessions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow the visits and deliveries in ``sf_dir`` until all have arrived; return the session table."""
    paths = paths_for(spark, sf_dir, "delivered_sessions")
    visits = parquet_stream(spark, table_path(sf_dir, "web_activity"), WEB_ACTIVITY.schema)
    arrivals = parquet_stream(spark, table_path(sf_dir, "visit_arrivals"), ARRIVALS)
    start_sessions(visits, arrivals, paths).awaitTermination()
    return read_sessions(spark, paths.sink)


# --- DuckDB statement of the final result -------------------------------------------------------

STREAM_DELIVERED_SESSIONS_SQL = """
WITH v AS (SELECT agrid20, activity_id, activity_timestamp AS t, arrived_at FROM web_activity JOIN visit_arrivals USING (activity_id)
           WHERE agrid20 IS NOT NULL AND t IS NOT NULL AND arrived_at IS NOT NULL),
p AS (SELECT *, lag(t) OVER (PARTITION BY agrid20 ORDER BY t, activity_id) AS before FROM v),
s AS (SELECT *, count(*) FILTER (before IS NULL OR t > before + INTERVAL 30 MINUTE)
                OVER (PARTITION BY agrid20 ORDER BY t, activity_id) AS n FROM p)
SELECT agrid20, min(t) AS session_start, max(t) AS session_end, count(*) AS visits, max(arrived_at) AS complete_at
FROM s GROUP BY agrid20, n
"""
