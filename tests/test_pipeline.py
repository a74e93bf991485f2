"""The full refresh, the staging snapshot, the layer creation and the incremental append."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.plans import normalise as N
from starloom.plans import pipeline as E
from starloom.plans import star as S
from starloom.sources import runs
from starloom.sources.tables import Layer, MissingColumnsError, read_table
from tests.conftest import assert_same_rows, duck_for, rows_of


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_full_refresh_counts_and_repeatability(spark, small):
    first = _counts(E.marketing_elt_full_refresh_job(spark, small))
    second = _counts(E.marketing_elt_full_refresh_job(spark, small))
    assert first == second
    assert set(first) == {"staging", *[t.name for t in schemas.NORMALISED_TABLES + schemas.STAR_TABLES]}
    src_rows = read_table(spark, small, "auto_marketing").count()
    assert first["staging"] == first["web_activity"] == src_rows


def test_full_refresh_star_matches_sql_over_its_own_layer(spark, small):
    target = Layer(tempfile.mkdtemp(prefix="starloom-elt-"))
    E.run_elt(read_table(spark, small, "auto_marketing"), target)
    con = duck_for(target.folder)
    try:
        want_counts = {r[0]: r[1] for r in con.sql(S.STAR_SCHEMA_COUNTS_SQL).fetchall()}
        for name, n in want_counts.items():
            assert target.read(spark, name).count() == n, name
        assert_same_rows(target.read(spark, "dim_source"), con, S.DIM_SOURCE_SQL)
        # the fact's keys point at rows of the dimensions written by the same run
        fact = target.read(spark, "fact_marketing")
        for key, dim in [("Consumer_ID", "dim_consumer"), ("Geo_ID", "dim_geography"), ("Source_ID", "dim_source")]:
            assert fact.join(target.read(spark, dim), key, "left_anti").count() == 0
        # locations point at the stored visits
        assert target.read(spark, "geo_location").join(target.read(spark, "web_activity"), "activity_id", "left_anti").count() == 0
    finally:
        con.close()


def test_normalised_layer_counts(spark, sf, duck):
    assert_same_rows(N.normalised_layer_load_job(spark, sf), duck, N.NORMALISED_LAYER_COUNTS_SQL)


def test_length_limits_fail_the_load(spark, small):
    src = read_table(spark, small, "auto_marketing").withColumn("STATE", F.lit("CAL"))
    target = Layer(tempfile.mkdtemp(prefix="starloom-len-"))
    with pytest.raises(Exception, match="longer than 2"):
        target.write(N.load_addresses(src), schemas.ADDRESSES)


def test_missing_column_stops_the_load(spark, small):
    src = read_table(spark, small, "auto_marketing").drop("GEOLAT")
    with pytest.raises(MissingColumnsError):
        E.run_elt(src, Layer(tempfile.mkdtemp(prefix="starloom-miss-")))


def test_staging_is_an_unchanged_copy(spark, small):
    E.stage_source_snapshot_job(spark, small)
    staged = E.stage_source_snapshot_job(spark, small)  # a rerun replaces the first copy
    src = read_table(spark, small, "auto_marketing")
    assert staged.schema == src.schema
    assert staged.count() == src.count()
    assert staged.exceptAll(src).count() == 0 and src.exceptAll(staged).count() == 0


def test_create_layer_tables(spark, small):
    out = {r["table_name"]: (r["columns"], r["row_count"]) for r in E.create_layer_tables_job(spark, small).collect()}
    assert len(out) == 13 and all(v[1] == 0 for v in out.values())
    assert out["fact_marketing"][0] == 7


def test_incremental_append_continues_ids_and_is_idempotent(spark, small):
    first = E.incremental_visit_append_job(spark, small)
    n_src = read_table(spark, small, "auto_marketing").count()
    max_existing = read_table(spark, small, "web_activity").agg(F.max("activity_id")).first()[0]
    ids = sorted(r[0] for r in first.select("activity_id").collect())
    assert ids == list(range(max_existing + 1, max_existing + n_src + 1))
    assert_same_rows(first.drop("activity_id"), duck_for(small), N.VISIT_ROWS_SQL)
    first_rows = rows_of(first)
    # a restart finds the batch instead of adding a second copy
    again = E.incremental_visit_append_job(spark, small)
    assert rows_of(again) == first_rows


def test_new_data_at_an_old_path_is_appended(spark, small, tmp_path):
    visits, source = read_table(spark, small, "web_activity"), read_table(spark, small, "auto_marketing")
    path, table = str(tmp_path / "snapshot.parquet"), str(tmp_path / "visits")
    last = visits.agg(F.max("activity_id")).first()[0]
    for n in (100, 250):
        source.limit(n).write.mode("overwrite").parquet(path)
        for _ in range(2):  # the second run is a restart
            rows = E.append_visits(visits, spark.read.parquet(path), table, E.snapshot_id(spark, path))
            assert sorted(r.activity_id for r in rows.collect()) == list(range(last + 1, last + n + 1))
        last += n
    assert spark.read.parquet(table).count() == 350


def test_an_append_stopped_in_its_first_run_is_completed_by_the_next(spark, small, tmp_path, monkeypatch):
    visits, source, table = read_table(spark, small, "web_activity"), read_table(spark, small, "auto_marketing"), str(tmp_path / "visits")
    with monkeypatch.context() as stopped:
        stopped.setattr(runs, "publish_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            E.append_visits(visits, source, table, "first")
    last = visits.agg(F.max("activity_id")).first()[0]
    ids = sorted(r.activity_id for r in E.append_visits(visits, source, table, "first").collect())
    assert ids == list(range(last + 1, last + source.count() + 1))


def test_a_failed_move_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="missing"):
        runs.publish_once(spark, str(tmp_path / "missing"), str(tmp_path / "table" / "batch=1"))
