"""Exact reach: how many different consumers any choice of domains had in any range of days.

Consumers get dense numbers. The stored summary has, for each domain and day, one bit for each consumer who visited,
in pieces of 32,768 consumers. Pieces of several days or domains are combined by OR, and their bits counted, so every
question is answered exactly from the summary. The busiest consumers have neighbouring numbers: most visits fall into
few pieces, and a day with few consumers stores few.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import with_dense_ids
from starloom.plans.common import finish_run, target_layer
from starloom.sources.tables import read_table

DAYS = (1, 7, 30)


def reach_summary(web_activity: DataFrame) -> DataFrame:
    """``(domain, visit_day, piece, bits)``; visits without a consumer, a time or a domain are ignored."""
    day = F.col("activity_timestamp").cast("date").alias("visit_day")
    visits = web_activity.select("agrid20", "domain", day).dropna().distinct()
    busiest = visits.groupBy("agrid20").agg(F.count(F.lit(1)).alias("visits"))
    number = F.col("number")
    numbered = visits.join(with_dense_ids(busiest, "number", [F.desc("visits"), F.col("agrid20").asc()]), "agrid20")
    return numbered.groupBy("domain", "visit_day", F.bitmap_bucket_number(number).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )


def reach(summary: DataFrame, first_day: dt.date, last_day: dt.date, domains: Sequence[str] | None = None) -> int:
    """Different consumers who visited any of ``domains`` (all, if None) from ``first_day`` to ``last_day``."""
    chosen = summary.where(F.col("visit_day").between(first_day, last_day))
    if domains is not None:
        chosen = chosen.where(F.col("domain").isin(list(domains)))
    return chosen.groupBy("piece").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def rolling_reach(summary: DataFrame, days: Sequence[int] = DAYS) -> DataFrame:
    """Consumers in the ``days`` days up to each day with a visit, for each domain and (domain NULL) all together."""
    together = summary.groupBy("visit_day", "piece").agg(F.bitmap_or_agg("bits").alias("bits"))
    rows = summary.withColumn("every", F.lit(False)).unionByName(
        together.select(F.lit("").alias("domain"), "visit_day", "piece", "bits", F.lit(True).alias("every"))
    )
    # A piece also counts on later days, if its domain had visits then, though perhaps of other consumers.
    asked = rows.select("every", "domain", "visit_day").distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1)))
    places = rows.select("every", "domain", "piece", "visit_day", later.alias("later")).select(
        "every", "domain", "piece", F.date_add("visit_day", F.col("later")).alias("visit_day")
    ).distinct().join(asked, ["every", "domain", "visit_day"])
    filled = places.join(rows, ["every", "domain", "visit_day", "piece"], "left").withColumn("at", F.unix_date("visit_day"))
    order = Window.partitionBy("every", "domain", "piece").orderBy("at")
    counts = [F.bitmap_count(F.bitmap_or_agg("bits").over(order.rangeBetween(1 - n, 0))).alias(f"n{n}") for n in days]
    names = [f"consumers_{n}_day{'s' * (n > 1)}" for n in days]
    return filled.select("every", "domain", "visit_day", *counts).groupBy("every", "domain", "visit_day").agg(
        *(F.sum(f"n{n}").alias(name) for n, name in zip(days, names, strict=True))
    ).select(F.when(~F.col("every"), F.col("domain")).alias("domain"), "visit_day", *names)


def audience_reach_by_range_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the summary of the visits in ``sf_dir`` and answer from it."""
    out = target_layer(spark, sf_dir, "reach")
    summary = out.write(reach_summary(read_table(spark, sf_dir, "web_activity")), name="reach_summary")
    finish_run(spark, out)
    return rolling_reach(summary)


# --- DuckDB statement of the same result --------------------------------------------------------

AUDIENCE_REACH_BY_RANGE_SQL = """
WITH v AS (SELECT DISTINCT agrid20, domain, CAST(activity_timestamp AS DATE) AS d FROM web_activity
           WHERE agrid20 IS NOT NULL AND domain IS NOT NULL AND activity_timestamp IS NOT NULL),
a AS (SELECT domain AS k, * FROM v UNION ALL SELECT NULL, * FROM v),
q AS (SELECT DISTINCT k, d FROM a)
SELECT q.k AS domain, q.d AS visit_day,
       count(DISTINCT a.agrid20) FILTER (a.d = q.d) AS consumers_1_day,
       count(DISTINCT a.agrid20) FILTER (a.d > q.d - 7) AS consumers_7_days,
       count(DISTINCT a.agrid20) AS consumers_30_days
FROM q JOIN a ON a.k IS NOT DISTINCT FROM q.k AND a.d BETWEEN q.d - 29 AND q.d
GROUP BY q.k, q.d
"""
