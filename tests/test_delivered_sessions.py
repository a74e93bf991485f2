"""Sessions built from two streams whose rows arrive out of order, with a stop in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.schemas import WEB_ACTIVITY
from starloom.sources.tables import read_table
from starloom.streaming import sessions as S
from starloom.streaming.jobs import StreamPaths, parquet_stream
from tests.conftest import assert_same_rows, duck_for


def test_any_order_of_arrival_and_a_stopped_batch(spark, small, tmp_path, monkeypatch):
    parts = {}
    for name in ("web_activity", "visit_arrivals"):
        table = read_table(spark, small, name).withColumn("part", F.pmod(F.xxhash64(F.lit(name), "activity_id"), F.lit(4)))
        parts[name] = [table.where(F.col("part") == i).drop("part") for i in range(4)]

    def arrive(name: str, *which: int):
        for i in which:
            parts[name][i].coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def follow():
        visits = parquet_stream(spark, f"{tmp_path}/web_activity", WEB_ACTIVITY.schema, 1)
        arrivals = parquet_stream(spark, f"{tmp_path}/visit_arrivals", S.ARRIVALS, 1)
        S.start_sessions(visits, arrivals, StreamPaths(f"{tmp_path}/sink", f"{tmp_path}/progress")).awaitTermination()

    arrive("web_activity", 0, 1)
    arrive("visit_arrivals", 3, 0)
    follow()
    assert S.read_sessions(spark, f"{tmp_path}/sink").count() > 0
    arrive("web_activity", 2, 3)
    with monkeypatch.context() as stopped:
        stopped.setattr(S.runs, "publish_once", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division"):
            follow()
    arrive("visit_arrivals", 1, 2)
    follow()
    assert_same_rows(S.read_sessions(spark, f"{tmp_path}/sink"), duck_for(small), S.STREAM_DELIVERED_SESSIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql_and_a_rerun_changes_nothing(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    for _ in range(2):
        assert_same_rows(S.stream_delivered_sessions_job(spark, path), duck_for(path), S.STREAM_DELIVERED_SESSIONS_SQL)
