"""Shared e-mails that multiply visits in the marketing fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star import DIM_CONSUMER_SQL, FACT_ROWS_SQL, STAR_INPUTS, dim_consumer_rows, dim_geography_rows
from starloom.sources.tables import read_table


def consumer_email_fanout(tables: dict[str, DataFrame]) -> DataFrame:
    """E-mails of several consumers for which the fact finds more than one consumer row, with the rows this adds.

    The fact repeats a visit for every consumer row with the visitor's e-mail. Its rows are counted by multiplying
    counts per key, so neither the fact nor its dimensions are built.
    """
    def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    place = ["geo_city", "geo_postal_code"]
    visits = tables["web_activity"].dropna(subset=["agrid20", "domain", "page_level_cat1"]).select("activity_id", "agrid20")
    geography = dim_geography_rows(tables["geo_location"], tables["web_activity"], tables["addresses"])
    places = counted(geography.select(F.col("City").alias("geo_city"), F.col("Zip").alias("geo_postal_code")), place, "places")
    placed = counted(visits.join(tables["geo_location"], "activity_id"), ["agrid20", *place], "visits").join(places, place).groupBy(
        "agrid20"
    ).agg(F.sum(F.col("visits") * F.col("places")).alias("placed"))
    homes = counted(tables["properties"], ["agrid20"], "homes")
    versions = counted(tables["consumers"].dropna(subset=["agrid20", "email"]), ["agrid20", "email"], "versions")
    once = F.sum(F.col("versions") * F.col("placed") * F.coalesce("homes", F.lit(1)))
    mails = versions.join(placed, "agrid20", "left").join(homes, "agrid20", "left").groupBy("email").agg(
        F.count(F.lit(1)).alias("consumer_ids"), once.alias("once")
    ).where("consumer_ids > 1 AND once > 0")
    dimension = dim_consumer_rows(tables["consumers"], tables["demographics"], tables["interests"])
    dim_rows = counted(dimension.select(F.col("Email").alias("email")), ["email"], "dim_rows").where("dim_rows > 1")
    return mails.join(dim_rows, "email").select(
        "email", "consumer_ids", "dim_rows", F.expr("once * dim_rows").alias("fact_rows"), F.expr("once * (dim_rows - 1)").alias("added_rows")
    )


def consumer_email_fanout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_email_fanout({name: read_table(spark, sf_dir, name) for name in STAR_INPUTS})


# The same from the fact as built, in DuckDB.
CONSUMER_EMAIL_FANOUT_SQL = f"""
WITH dc AS ({DIM_CONSUMER_SQL}),
f AS (SELECT Consumer_ID, count(*) AS n FROM ({FACT_ROWS_SQL}) GROUP BY 1),
m AS (SELECT Email AS email, count(*) AS dim_rows, CAST(sum(f.n) AS BIGINT) AS fact_rows FROM dc LEFT JOIN f USING (Consumer_ID) GROUP BY 1),
s AS (SELECT email, count(DISTINCT agrid20) AS consumer_ids FROM consumers GROUP BY 1)
SELECT email, consumer_ids, dim_rows, fact_rows, fact_rows * (dim_rows - 1) // dim_rows AS added_rows
FROM m JOIN s USING (email) WHERE consumer_ids > 1 AND dim_rows > 1 AND fact_rows > 0
"""
