"""Eight hand-made source rows through the whole ELT, against results worked out by hand.

The rows are invented for this test. They cover a repeated visit, a shared e-mail, a NULL e-mail,
a visit without a device, an unparseable time, a visit without a category and a consumer who
moved. Expected: 4 consumers, 5 addresses, 8 visits, 8 locations, 6 days (one all-NULL), 4
consumer rows, 4 geography rows, 3 sources and 19 fact rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import pipeline, profiles, reports
from starloom.schemas import SOURCE_COLUMN_NAMES, SOURCE_SCHEMA
from starloom.sources.tables import Layer

# AGRID20, FIRST_NAME, EMAIL, DEVICEID, DEVICETYPE, DATETIME, CITY, STATE, DOMAIN, PAGELEVELCATEGORY1,
# GEOCITY, GEOPOSTALCODE, GEOLAT, DEMO_ESTIMATEDINCOMECODE, IL_VETERANS, PROP_PURCHASE_PRICE
GOLDEN = [
    ("a1", "Ann", "x@example.com", "d1", "IDFA", "03/03/2024 10:00", "Fresno", "CA", "s1", "auto", "G1", 1, 10.0, "N", 1, 100.50),
    ("a1", "Ann", "x@example.com", "d1", "IDFA", "03/03/2024 10:00", "Fresno", "CA", "s1", "auto", "G1", 1, 10.0, "N", 1, 100.50),
    ("a2", "Bob", "x@example.com", "d2", "GAID", "02/29/2024 09:30", "Austin", "TX", "s1", "auto", "G2", 2, 20.0, "N", None, None),
    ("a3", "Cy", None, "d3", "WEB", "03/04/2024 08:00", "Fresno", "CA", "s2", "news", "G1", 1, 11.0, None, 2, 300.0),
    ("a4", "Di", "z@example.com", None, None, "03/04/2024 09:00", "Miami", "FL", "s2", "news", "G3", 3, 30.0, "A", 0, 400.0),
    ("a4", "Di", "z@example.com", "d4", "IDFA", "bad", "Miami", "FL", "s2", "news", "G3", 3, 30.0, "A", 0, 400.0),
    ("a4", "Di", "z@example.com", "d4", "IDFA", "03/05/2024 09:00", "Miami", "FL", "s2", None, "G3", 3, 30.0, "A", 0, 400.0),
    ("a4", "Di", "z@example.com", "d4", "IDFA", "03/06/2024 09:00", "Tampa", "FL", "s2", "news", "G3", 3, 30.0, "A", 0, 400.0),
]
SHOWN = ["AGRID20", "FIRST_NAME", "EMAIL", "DEVICEID", "DEVICETYPE", "DATETIME", "CITY", "STATE", "DOMAIN",
         "PAGELEVELCATEGORY1", "GEOCITY", "GEOPOSTALCODE", "GEOLAT", "DEMO_ESTIMATEDINCOMECODE", "IL_VETERANS",
         "PROP_PURCHASE_PRICE"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [tuple(dict(zip(SHOWN, r)).get(c) for c in SOURCE_COLUMN_NAMES) for r in GOLDEN]
    source = spark.createDataFrame(rows, SOURCE_SCHEMA)
    layer = Layer(tempfile.mkdtemp(prefix="starloom-golden-"))
    pipeline.run_elt(source, layer)
    return layer


def test_table_sizes(spark, golden):
    sizes = {n: golden.read(spark, n).count() for n in [
        "consumers", "devices", "addresses", "demographics", "properties", "interests", "web_activity",
        "geo_location", "dim_date", "dim_consumer", "dim_geography", "dim_source", "fact_marketing"]}
    assert sizes == {"consumers": 4, "devices": 4, "addresses": 5, "demographics": 4, "properties": 4,
                     "interests": 4, "web_activity": 8, "geo_location": 8, "dim_date": 6, "dim_consumer": 4,
                     "dim_geography": 4, "dim_source": 3, "fact_marketing": 19}


def test_star_details(spark, golden):
    days = {r["Date_ID"]: r["DayOfWeek"] for r in golden.read(spark, "dim_date").collect()}
    assert days[20240303] == 0 and days[20240229] == 4 and None in days
    vets = {r["FirstName"]: r["Is_Veteran"] for r in golden.read(spark, "dim_consumer").collect()}
    assert vets == {"Ann": "Y", "Bob": "N", "Cy": "N", "Di": "N"}
    g1 = golden.read(spark, "dim_geography").where("City = 'G1'").select("Latitude").collect()
    assert sorted(r[0] for r in g1) == [10.0, 11.0]
    assert golden.read(spark, "dim_source").where("Domain = 's2' AND Category IS NULL").count() == 1


def test_fact_rows(spark, golden):
    fact = golden.read(spark, "fact_marketing")
    dc = golden.read(spark, "dim_consumer")
    by_name = fact.join(dc, "Consumer_ID").groupBy("FirstName").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("User_Visit_Rank")).alias("ranks"),
        F.max("Purchase_Price").alias("price"))
    got = {r["FirstName"]: (r["n"], r["ranks"], r["price"]) for r in by_name.collect()}
    # a1's two visits: 2 e-mail matches x 2 locations x 2 geography rows each, ranked 1..16
    assert got["Ann"][0] + got["Bob"][0] == 18
    assert got["Di"] == (1, [1], 400.0)
    per_consumer = fact.where(F.col("Visit_Timestamp") == dt.datetime(2024, 3, 3, 10, 0))
    assert sorted(r[0] for r in per_consumer.select("User_Visit_Rank").collect()) == list(range(1, 17))
    assert fact.where(F.col("Visit_Timestamp") == dt.datetime(2024, 2, 29, 9, 30)).where(
        F.col("Purchase_Price").isNull()).count() == 2


def test_reports(spark, golden):
    wa, addresses = golden.read(spark, "web_activity"), golden.read(spark, "addresses")
    assert [tuple(r) for r in reports.income_distribution(golden.read(spark, "demographics")).collect()] == [("A", 1), ("N", 2)]
    assert [tuple(r) for r in reports.monthly_visits(wa).collect()] == [
        (dt.datetime(2024, 2, 1), 1), (dt.datetime(2024, 3, 1), 6), (None, 1)]
    brands = {r[0]: r[1] for r in reports.device_brand_visits(wa, golden.read(spark, "devices")).collect()}
    assert brands == {"Apple": 5, "Android": 1, "Other": 1}
    assert [tuple(r) for r in reports.top_states(addresses).collect()] == [("CA", 2), ("FL", 2), ("TX", 1)]
    assert [tuple(r) for r in reports.top_cities(addresses).collect()] == [
        ("Fresno", "CA", 2), ("Austin", "TX", 1), ("Miami", "FL", 1), ("Tampa", "FL", 1)]


def test_key_audits(spark, golden):
    tables = {n: golden.read(spark, n) for n in [
        "consumers", "addresses", "demographics", "properties", "interests", "devices", "web_activity", "geo_location"]}
    assert profiles.audit_foreign_keys(tables).count() == 0
    dd = golden.read(spark, "dim_date")
    assert dd.where(F.col("Date_ID").isNull()).count() == 1
    assert dd.groupBy("Date_ID").count().where("count > 1").count() == 0
