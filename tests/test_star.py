"""Star schema: dimensions and keys against DuckDB, the fact's multiset and rank laws, star reports,
and the same fact built without broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import skew
from starloom.plans import fanout
from starloom.plans import star as S
from starloom.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (S.build_dim_date_job, S.DIM_DATE_SQL),
    (S.build_dim_consumer_job, S.DIM_CONSUMER_SQL),
    (S.build_dim_geography_job, S.DIM_GEOGRAPHY_SQL),
    (S.build_dim_source_job, S.DIM_SOURCE_SQL),
    (fanout.consumer_email_fanout_job, fanout.CONSUMER_EMAIL_FANOUT_SQL),
    (S.dense_surrogate_keys_job, S.DENSE_SURROGATE_KEYS_SQL),
    (S.star_visits_by_state_job, S.STAR_VISITS_BY_STATE_SQL),
    (S.star_visits_by_income_code_job, S.STAR_VISITS_BY_INCOME_CODE_SQL),
    (S.star_visits_by_category_job, S.STAR_VISITS_BY_CATEGORY_SQL),
    (S.star_schema_load_job, S.STAR_SCHEMA_COUNTS_SQL),
    (S.geography_lookup_fanout_job, S.GEOGRAPHY_LOOKUP_FANOUT_SQL),
    (S.visits_lost_before_fact_job, S.VISITS_LOST_BEFORE_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


def _check_fact(fact, duck):
    want = duck_rows(duck, f"SELECT Consumer_ID, Geo_ID, Source_ID, Purchase_Price, Visit_Timestamp FROM ({S.FACT_ROWS_SQL})")
    got = rows_of(fact.select("Consumer_ID", "Geo_ID", "Source_ID", "Purchase_Price", "Visit_Timestamp"))
    assert got == want
    assert fact.select("Fact_ID").distinct().count() == fact.count()
    assert tuple(fact.agg(F.min("Fact_ID"), F.max("Fact_ID")).first()) == (1, len(want))


def test_fact_rows_and_ranks(spark, sf, duck):
    fact = S.build_fact_marketing_job(spark, sf)
    _check_fact(fact, duck)
    # ranks: per consumer id a permutation of 1..n that never decreases with time
    consumers, visits, places = (read_table(spark, sf, t) for t in ("consumers", "web_activity", "geo_location"))
    placed = S.placed_visits(
        visits, places, S.dim_geography(places, visits, read_table(spark, sf, "addresses")), S.dim_source(visits)
    )
    dimension = S.dim_consumer(consumers, *(read_table(spark, sf, t) for t in ("demographics", "interests")))
    profiles = S.numbered_profiles(consumers, dimension, read_table(spark, sf, "properties"))
    ranked = S.fact_rows(placed, profiles).select(F.col("agrid20").alias("_agrid"), "User_Visit_Rank", "Visit_Timestamp").cache()
    stats = ranked.groupBy("_agrid").agg(F.count("*").alias("n"), F.min("User_Visit_Rank").alias("lo"),
                                         F.max("User_Visit_Rank").alias("hi"),
                                         F.countDistinct("User_Visit_Rank").alias("d"))
    assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    w = Window.partitionBy("_agrid").orderBy("User_Visit_Rank")
    prev = ranked.withColumn("_prev", F.lag("Visit_Timestamp").over(w))
    bad = prev.where(F.col("_prev").isNotNull() & (F.col("Visit_Timestamp").isNull() == F.lit(False))
                     & (F.col("_prev") > F.col("Visit_Timestamp")))
    assert bad.count() == 0
    assert prev.where(F.col("_prev").isNull() & F.col("Visit_Timestamp").isNotNull() & (F.col("User_Visit_Rank") > 1)).count() == 0


def test_fact_without_broadcasts(spark, sf, duck):
    """The joins of large tables, which shuffle both sides, give the same rows."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _check_fact(S.build_fact_marketing_job(spark, sf), duck)
        assert_same_rows(S.visits_lost_before_fact_job(spark, sf), duck, S.VISITS_LOST_BEFORE_FACT_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_rank_within_groups_matches_window(spark):
    # made-up rows: one hot group split over many buckets, a NULL group and tied times
    rows = [("hot", i // 3, i) for i in range(500)] + [("a", 5, 1), ("a", None, 2), ("a", 1, 3), (None, 2, 4), (None, 1, 5)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    order = [F.col("t").asc_nulls_last(), F.col("id")]
    got = skew.rank_within_groups(df.repartition(7), ["k"], order, "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_rows_of_a_shared_key_are_joined_in_several_tasks(spark):
    # made-up rows: one e-mail that 500 rows share, one that a single row has, and one without a match
    left = spark.createDataFrame([("shared", 1, i) for i in range(500)] + [("own", 1, 1), ("lone", 1, 2), (None, 1, 3)], "mail string, k int, a int")
    right = spark.createDataFrame([("shared", 1, i) for i in range(20)] + [("own", 1, 7)] * 2 + [("own", 2, 8), (None, 1, 9)], "mail string, k int, b int")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = skew.join_shared(left, right, ["mail", "k"], rows_per_task=50)
        assert rows_of(got.select("mail", "k", "a", "b")) == rows_of(left.join(right, ["mail", "k"]))
        assert got.where("mail = 'shared'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
