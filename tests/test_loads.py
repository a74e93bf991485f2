"""Normalisation loads against their DuckDB statements, plus the laws of the id-bearing tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import normalise as N
from starloom.sources.tables import read_source
from tests.conftest import assert_same_rows, duck_rows, rows_of


def test_distinct_loads_match_sql(spark, sf, duck):
    src = read_source(spark, sf)
    assert_same_rows(N.load_consumers(src), duck, N.LOAD_CONSUMERS_SQL)
    assert_same_rows(N.load_devices(src), duck, N.LOAD_DEVICES_SQL)
    assert_same_rows(N.load_demographics(src), duck, N.LOAD_DEMOGRAPHICS_SQL)
    assert_same_rows(N.load_properties(src), duck, N.LOAD_PROPERTIES_SQL)
    assert_same_rows(N.load_interests(src), duck, N.LOAD_INTERESTS_SQL)


def test_addresses_rows_and_dense_ids(spark, sf, duck):
    src = read_source(spark, sf)
    out = N.load_addresses(src)
    assert_same_rows(out.drop("address_id"), duck, N.ADDRESS_ROWS_SQL)
    assert_same_rows(N.load_addresses_job(spark, sf), duck, N.LOAD_ADDRESSES_SQL)
    ids = [r[0] for r in out.select("address_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_web_activity_one_row_per_source_row(spark, sf, duck):
    src = read_source(spark, sf)
    out = N.load_web_activity(src)
    assert_same_rows(out.drop("activity_id"), duck, N.VISIT_ROWS_SQL)
    agg = out.agg(F.count("*"), F.countDistinct("activity_id"), F.min("activity_id")).first()
    assert agg[0] == agg[1] == src.count() and agg[2] >= 1


def test_geo_location_reattaches_by_value(spark, sf, duck):
    job = N.load_geo_location_job(spark, sf)
    expected = duck_rows(duck, f"""
        WITH s AS (SELECT *, {N.VISIT_TIME_SQL.format(c='DATETIME')} AS ts FROM auto_marketing)
        SELECT a.GEOCITY, CAST(a.GEOPOSTALCODE AS VARCHAR), CAST(a.GEOLAT AS DECIMAL(10,8)),
               CAST(a.GEOLONG AS DECIMAL(11,8))
        FROM s a JOIN s b ON a.AGRID20 = b.AGRID20 AND a.DEVICEID = b.DEVICEID AND a.ts = b.ts""")
    got = rows_of(job.select("geo_city", "geo_postal_code", "geo_lat", "geo_long"))
    assert got == expected
    assert job.select("geo_id").distinct().count() == job.count()
    # every location points at a stored visit with the same consumer, device and minute
    wa = spark.read.parquet(job.inputFiles()[0].rsplit("/", 2)[0] + "/web_activity.parquet")
    assert job.join(wa, "activity_id", "left_anti").count() == 0
