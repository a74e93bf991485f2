"""Customer-journey queries: per-consumer visit order, sessions and late arrivals.

All three are ordered scans within a consumer's visits. A crawler or test identity can hold a
large share of all visits, so none of them uses a window over the whole consumer: rows are
range-bucketed on (consumer, order) by :func:`starloom.operators.skew.range_buckets`, each
(consumer, bucket) is scanned on its own, and a per-(consumer, bucket) summary — at most one row
per bucket for even the busiest consumer — carries counts, last times and running maxima across
bucket borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import minutes_between
from starloom.operators.skew import BUCKET, range_buckets, rank_within_groups
from starloom.sources.tables import read_table

SESSION_GAP = "INTERVAL 30 MINUTES"
LATENESS = "INTERVAL 24 HOURS"


def consumer_visit_rank(web_activity: DataFrame) -> DataFrame:
    """Number each consumer's visits 1..n by time (unparsed times last; ties by activity id)."""
    rows = web_activity.select("activity_id", "agrid20", "activity_timestamp")
    order = [F.col("activity_timestamp").asc_nulls_last(), F.col("activity_id").asc()]
    return rank_within_groups(rows, ["agrid20"], order, "visit_rank")


def consumer_visit_sessions(web_activity: DataFrame) -> DataFrame:
    """Split each consumer's visits into sessions broken by gaps of more than 30 minutes.

    A visit starts a session when the previous visit of the same consumer (in time order) is more
    than 30 minutes earlier. Each visit's session is named by the time of the latest session start
    at or before it; within a bucket that is a running maximum, and a bucket that opens inside a
    session inherits the latest start of the buckets before it.
    """
    ts = F.col("activity_timestamp")
    rows = web_activity.where(F.col("agrid20").isNotNull() & ts.isNotNull()).select("activity_id", "agrid20", ts)
    b = range_buckets(rows, ["agrid20"], [ts.asc(), F.col("activity_id").asc()])

    in_bucket = Window.partitionBy("agrid20", BUCKET).orderBy(ts.asc(), F.col("activity_id").asc())
    bucket_last = b.groupBy("agrid20", BUCKET).agg(F.max(ts).alias("_last"))
    prev_bucket = bucket_last.select(
        "agrid20", BUCKET, F.lag("_last").over(Window.partitionBy("agrid20").orderBy(BUCKET)).alias("_carry_prev")
    )
    stepped = b.withColumn("_prev", F.lag(ts).over(in_bucket)).join(prev_bucket, ["agrid20", BUCKET])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    starts = stepped.withColumn(
        "_start", F.when(prev.isNull() | (ts > prev + F.expr(SESSION_GAP)), ts)
    ).withColumn(
        "_open", F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    bucket_start = starts.groupBy("agrid20", BUCKET).agg(F.max("_start").alias("_bucket_start"))
    carried = bucket_start.select(
        "agrid20", BUCKET,
        F.max("_bucket_start").over(
            Window.partitionBy("agrid20").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry_start"),
    )
    labelled = starts.join(carried, ["agrid20", BUCKET]).withColumn(
        "_session", F.coalesce(F.col("_open"), F.col("_carry_start"))
    )
    return labelled.groupBy("agrid20", "_session").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("visits")
    ).select("agrid20", "session_start", "session_end", "visits")


def late_visit_detection(web_activity: DataFrame) -> DataFrame:
    """Visits that arrived at least a day after a newer visit of the same consumer was recorded.

    Arrival order is ``activity_id`` order. For each visit the latest time among the consumer's
    earlier-arrived visits is a running maximum: within a bucket an exclusive window maximum,
    across buckets the maximum of all earlier buckets.
    """
    ts = F.col("activity_timestamp")
    rows = web_activity.where(F.col("agrid20").isNotNull() & ts.isNotNull()).select("activity_id", "agrid20", ts)
    b = range_buckets(rows, ["agrid20"], [F.col("activity_id").asc()])
    before = Window.partitionBy("agrid20", BUCKET).orderBy("activity_id").rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_max", F.max(ts).over(before))
    bucket_max = b.groupBy("agrid20", BUCKET).agg(F.max(ts).alias("_bmax"))
    carried = bucket_max.select(
        "agrid20", BUCKET,
        F.max("_bmax").over(
            Window.partitionBy("agrid20").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry_max"),
    )
    seen = local.join(carried, ["agrid20", BUCKET]).withColumn(
        "_newest_before", F.greatest(F.col("_local_max"), F.col("_carry_max"))
    )
    late = seen.where(F.col("_newest_before") >= ts + F.expr(LATENESS))
    return late.select(
        "activity_id", "agrid20", ts,
        minutes_between(ts, F.col("_newest_before")).alias("lateness_minutes"),
    )


def consumer_session_summary(sessions: DataFrame) -> DataFrame:
    """Per consumer: number of sessions, visits per session on average, and the longest session in
    minutes, from the output of :func:`consumer_visit_sessions`."""
    length = minutes_between(F.col("session_start"), F.col("session_end"))
    return sessions.groupBy("agrid20").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.round(F.avg("visits"), 6).alias("avg_visits_per_session"),
        F.max(length).cast("long").alias("longest_session_minutes"),
    )


def consumer_visit_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_visit_rank(read_table(spark, sf_dir, "web_activity"))


def consumer_visit_sessions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_visit_sessions(read_table(spark, sf_dir, "web_activity"))


def consumer_session_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_session_summary(consumer_visit_sessions(read_table(spark, sf_dir, "web_activity")))


def late_visit_detection_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_visit_detection(read_table(spark, sf_dir, "web_activity"))


# --- DuckDB statements of the same results ------------------------------------------------------

CONSUMER_VISIT_SESSIONS_SQL = """
WITH r AS (
  SELECT agrid20, activity_id, activity_timestamp AS ts,
         lag(activity_timestamp) OVER (PARTITION BY agrid20 ORDER BY activity_timestamp, activity_id) AS prev
  FROM web_activity WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL),
s AS (
  SELECT agrid20, ts, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY agrid20 ORDER BY ts, activity_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM r)
SELECT agrid20, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits
FROM s GROUP BY agrid20, sid
"""

LATE_VISIT_DETECTION_SQL = """
WITH r AS (
  SELECT activity_id, agrid20, activity_timestamp,
         max(activity_timestamp) OVER (PARTITION BY agrid20 ORDER BY activity_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM web_activity WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL)
SELECT activity_id, agrid20, activity_timestamp,
       CAST(date_diff('minute', activity_timestamp, newest) AS BIGINT) AS lateness_minutes
FROM r WHERE newest >= activity_timestamp + INTERVAL 24 HOUR
"""

# Visit ranks with ties broken by activity id, as this module breaks them.
CONSUMER_VISIT_RANK_SQL = """
SELECT activity_id, agrid20, activity_timestamp,
       row_number() OVER (PARTITION BY agrid20 ORDER BY activity_timestamp ASC NULLS LAST, activity_id) AS visit_rank
FROM web_activity
"""

CONSUMER_SESSION_SUMMARY_SQL = f"""
SELECT agrid20, count(*) AS sessions, round(avg(visits), 6) AS avg_visits_per_session,
       CAST(max(date_diff('minute', session_start, session_end)) AS BIGINT) AS longest_session_minutes
FROM ({CONSUMER_VISIT_SESSIONS_SQL}) GROUP BY agrid20
"""
