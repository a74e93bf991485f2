"""Streaming jobs: final results equal the batch results, across several micro-batches and a
restart from saved progress with more files arriving in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import normalise as N
from starloom.plans import reports as R
from starloom.streaming import jobs as S
from tests.conftest import assert_same_rows, duck_for, rows_of


@pytest.fixture(scope="module")
def arrivals(small):
    """The sf0.001 source split into three files in arrival order, plus a scratch folder."""
    folder = tempfile.mkdtemp(prefix="starloom-stream-")
    src = os.path.join(small, "auto_marketing.parquet")
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
    cut = [0, n // 3, 2 * n // 3, n]
    parts = []
    for i in range(3):
        path = os.path.join(folder, f"part{i}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' LIMIT {cut[i + 1] - cut[i]} OFFSET {cut[i]}) TO '{path}' (FORMAT parquet)")
        parts.append(path)
    con.close()
    return folder, incoming, parts


def _arrive(incoming, parts, k):
    for i, p in enumerate(parts[:k]):
        target = os.path.join(incoming, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _run_twice(spark, arrivals, name, start):
    """Process two files, stop, let the third arrive, restart from the same progress folders."""
    folder, incoming, parts = arrivals
    sub = os.path.join(folder, name)
    inc = os.path.join(sub, "in")
    os.makedirs(inc)
    paths = S.StreamPaths(sink=os.path.join(sub, "sink"), checkpoint=os.path.join(sub, "cp"))
    _arrive(inc, parts, 2)
    start(S.source_stream(spark, inc, max_files_per_trigger=1), paths).awaitTermination()
    _arrive(inc, parts, 3)
    start(S.source_stream(spark, inc, max_files_per_trigger=1), paths).awaitTermination()
    return paths


def test_visit_ingest_survives_restart(spark, small, arrivals):
    paths = _run_twice(spark, arrivals, "ingest", S.start_visit_ingest)
    out = S.read_ingested_visits(spark, paths.sink)
    assert out.select("activity_id").distinct().count() == out.count()
    assert_same_rows(out.drop("activity_id"), duck_for(small), N.VISIT_ROWS_SQL)


def test_monthly_counts_survive_restart(spark, small, arrivals):
    paths = _run_twice(spark, arrivals, "monthly",
                       lambda src, p: S.start_complete_table(S.monthly_visit_counts(src), p))
    got = S.read_latest_complete(spark, paths.sink)
    assert_same_rows(got, duck_for(small), f"""
        SELECT CAST(date_trunc('month', {N.VISIT_TIME_SQL.format(c='DATETIME')}) AS TIMESTAMP) AS m, count(*)
        FROM auto_marketing GROUP BY 1""")


def test_source_dedup_survives_restart(spark, small, arrivals):
    paths = _run_twice(spark, arrivals, "dedup", S.start_source_dedup)
    got = spark.read.parquet(paths.sink)
    assert_same_rows(got, duck_for(small), "SELECT DISTINCT * FROM auto_marketing")


def test_profile_upsert_survives_restart(spark, small, arrivals):
    paths = _run_twice(spark, arrivals, "profile", S.start_profile_upsert)
    got = S.read_latest_complete(spark, paths.sink)
    assert len({f.rsplit("/", 2)[1] for f in got.inputFiles()}) == 1
    con = duck_for(small)
    assert_same_rows(got.select("agrid20", "last_seen"), con, f"""
        SELECT AGRID20, max({N.VISIT_TIME_SQL.format(c='DATETIME')}) FROM auto_marketing
        WHERE AGRID20 IS NOT NULL GROUP BY 1""")
    # the identity fields come from a row carrying the latest parsed time
    allowed = {tuple(r) for r in con.sql(f"""
        WITH s AS (SELECT *, {N.VISIT_TIME_SQL.format(c='DATETIME')} AS ts FROM auto_marketing WHERE AGRID20 IS NOT NULL),
        m AS (SELECT AGRID20, max(ts) AS ts FROM s GROUP BY 1)
        SELECT s.AGRID20, s.FIRST_NAME, s.LAST_NAME, s.EMAIL FROM s JOIN m ON s.AGRID20 = m.AGRID20
        WHERE s.ts = m.ts OR m.ts IS NULL""").fetchall()}
    assert all(tuple(r) in allowed for r in got.select("agrid20", "first_name", "last_name", "email").collect())


def test_hourly_watermark_counts_never_exceed_exact(spark, small, arrivals):
    paths = _run_twice(spark, arrivals, "hourly", lambda src, p: S.start_append_files(S.hourly_visits(src), p))
    got = {r["hour_start"]: r["visits"] for r in spark.read.parquet(paths.sink).collect()}
    exact = dict(duck_for(small).sql(f"""
        SELECT date_trunc('hour', {N.VISIT_TIME_SQL.format(c='DATETIME')}) AS h, count(*) FROM auto_marketing
        WHERE h IS NOT NULL GROUP BY 1""").fetchall())
    assert got and all(0 < v <= exact[h] for h, v in got.items())
    assert all((h.minute, h.second) == (0, 0) for h in got)


def test_stream_jobs_over_a_folder(spark, small):
    assert_same_rows(S.stream_device_brand_visits_job(spark, small), duck_for(small), R.DEVICE_BRAND_VISITS_SQL)
    again = S.stream_device_brand_visits_job(spark, small)  # a rerun restarts from its progress
    assert_same_rows(again, duck_for(small), R.DEVICE_BRAND_VISITS_SQL)
    monthly = S.stream_monthly_visits_job(spark, small)
    assert monthly.agg(F.sum("visits")).first()[0] == spark.read.parquet(os.path.join(small, "auto_marketing.parquet")).count()
    assert rows_of(S.stream_source_dedup_job(spark, small).select("AGRID20").distinct())


def test_hourly_watermark_single_batch_is_exact(spark, small):
    """With everything arriving at once nothing is late: every hour that closes before the
    watermark (latest event time minus one day) is emitted with its exact count."""
    got = {r["hour_start"]: r["visits"] for r in S.stream_hourly_visits_watermark_job(spark, small).collect()}
    con = duck_for(small)
    exact = dict(con.sql(f"""
        SELECT date_trunc('hour', {N.VISIT_TIME_SQL.format(c='DATETIME')}) AS h, count(*) FROM auto_marketing
        WHERE h IS NOT NULL GROUP BY 1""").fetchall())
    newest = con.sql(f"SELECT max({N.VISIT_TIME_SQL.format(c='DATETIME')}) FROM auto_marketing").fetchall()[0][0]
    closed = {h: n for h, n in exact.items() if h + dt.timedelta(hours=1) <= newest - dt.timedelta(days=1)}
    assert got and all(got[h] == exact[h] for h in got)
    assert set(closed) <= set(got)
