"""Who comes back, whom domains share, how large each audience is, and which late visits a live count would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import month_start, parse_visit_time
from starloom.plans.normalise import VISIT_TIME_SQL
from starloom.sources.tables import read_table


def visitor_retention_cohorts(web_activity: DataFrame) -> DataFrame:
    """Consumers of each first-visit month who visit again in later months.

    Visits are first reduced to one row per consumer and month, so busy consumers weigh no more than others.
    """
    months = web_activity.dropna(subset=["agrid20", "activity_timestamp"]).select(
        "agrid20", F.expr("make_timestamp_ntz(year(activity_timestamp), month(activity_timestamp), 1, 0, 0, 0)").alias("month")
    ).distinct()
    first = months.groupBy("agrid20").agg(F.min("month").alias("cohort_month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.join(first, "agrid20").groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_consumers")
    )
    own = F.max(F.when(F.col("months_later") == 0, F.col("active_consumers")))
    return active.withColumn("cohort_size", own.over(Window.partitionBy("cohort_month")))


def domain_audience_overlap(web_activity: DataFrame) -> DataFrame:
    """Consumers that two domains share, with the size of both audiences.

    Consumers with the same set of domains are counted together before pairs are formed. The pairs of each domain of a
    set are formed apart, so that a crawler's very large set is spread over tasks.
    """
    visits = web_activity.dropna(subset=["agrid20", "domain"]).select("agrid20", "domain").distinct()
    sizes = visits.groupBy("domain").agg(F.count(F.lit(1)).alias("audience"))
    sets = visits.groupBy("agrid20").agg(F.sort_array(F.collect_set("domain")).alias("domains")).groupBy("domains").agg(
        F.count(F.lit(1)).alias("consumers")
    )
    firsts = sets.select("domains", "consumers", F.posexplode("domains").alias("at", "domain_a")).select(
        "domain_a", F.expr("slice(domains, at + 2, size(domains))").alias("others"), "consumers"
    ).repartition("domain_a", "others")
    pairs = firsts.select("domain_a", F.explode("others").alias("domain_b"), "consumers")
    shared = pairs.groupBy("domain_a", "domain_b").agg(F.sum("consumers").alias("shared_consumers"))
    named = {k: sizes.select(F.col("domain").alias(f"domain_{k}"), F.col("audience").alias(f"audience_{k}")) for k in "ab"}
    return shared.join(named["a"], "domain_a").join(named["b"], "domain_b").select(
        "domain_a", "domain_b", "audience_a", "audience_b", "shared_consumers"
    )


def late_rows_dropped_by_watermark(web_activity: DataFrame, visit_arrivals: DataFrame, days: int = 7) -> DataFrame:
    """Visits whose hour had closed when they arrived, if hours stay open for ``days`` days.

    The latest visit time seen before each delivery is a running maximum over delivery times, of which
    there is one every quarter of an hour whatever the number of visits.
    """
    arrived = web_activity.select("activity_id", "activity_timestamp").join(
        visit_arrivals.select("activity_id", "arrived_at"), "activity_id"
    ).dropna()
    before = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = arrived.groupBy("arrived_at").agg(F.max("activity_timestamp").alias("latest")).select(
        "arrived_at", (F.max("latest").over(before) - F.expr(f"INTERVAL {days} DAYS")).alias("watermark")
    )
    hour = F.expr("activity_timestamp - make_dt_interval(0, 0, minute(activity_timestamp), second(activity_timestamp))")
    late = F.expr(
        "floor(extract(DAY FROM late) * 1440 + extract(HOUR FROM late) * 60 + extract(MINUTE FROM late) + extract(SECOND FROM late) / 60)"
    )
    return arrived.join(seen, "arrived_at").withColumns(
        {"hour_start": hour, "late": F.col("arrived_at") - F.col("activity_timestamp")}
    ).where("hour_start + INTERVAL 1 HOUR <= watermark").select(
        "activity_id", "activity_timestamp", "hour_start", "arrived_at", late.cast("long").alias("lateness_minutes")
    )


def marketing_cube(source: DataFrame) -> DataFrame:
    """Visits and distinct consumers by month, home state, income code and page category, with all subtotals.

    ``grouped_by`` names the columns that a row is grouped by, which tells a subtotal from a missing value.
    Visits are counted per consumer first, so that the subtotals multiply those counts and not the visits.
    """
    axes = ["month", "state", "income_code", "category"]
    visits = source.select(
        month_start(parse_visit_time(F.col("DATETIME"))).alias("month"), F.col("STATE").alias("state"),
        F.col("DEMO_ESTIMATEDINCOMECODE").alias("income_code"), F.col("PAGELEVELCATEGORY1").alias("category"), "AGRID20",
    ).groupBy(*axes, "AGRID20").agg(F.count(F.lit(1)).alias("visits"))
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in axes])
    return visits.cube(*axes).agg(
        grouped_by.alias("grouped_by"), F.sum("visits").alias("visits"), F.count_distinct("AGRID20").alias("consumers")
    ).select("grouped_by", *axes, "visits", "consumers")


def visitor_retention_cohorts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visitor_retention_cohorts(read_table(spark, sf_dir, "web_activity"))


def domain_audience_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return domain_audience_overlap(read_table(spark, sf_dir, "web_activity"))


def late_rows_dropped_by_watermark_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_rows_dropped_by_watermark(*(read_table(spark, sf_dir, t) for t in ("web_activity", "visit_arrivals")))


def marketing_cube_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marketing_cube(read_table(spark, sf_dir, "auto_marketing"))


# --- DuckDB statements of the same results ------------------------------------------------------

VISITOR_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT agrid20, date_trunc('month', activity_timestamp) AS m FROM web_activity
           WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL),
f AS (SELECT agrid20, min(m) AS c FROM v GROUP BY 1)
SELECT CAST(c AS TIMESTAMP) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_later,
       count(DISTINCT agrid20) AS active_consumers, (SELECT count(*) FROM f AS g WHERE g.c = f.c) AS cohort_size
FROM v JOIN f USING (agrid20) GROUP BY c, m
"""

DOMAIN_AUDIENCE_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT agrid20, domain FROM web_activity WHERE agrid20 IS NOT NULL AND domain IS NOT NULL),
s AS (SELECT domain, count(*) AS n FROM v GROUP BY 1)
SELECT a.domain AS domain_a, b.domain AS domain_b, any_value(x.n) AS audience_a, any_value(y.n) AS audience_b, count(*) AS shared_consumers
FROM v AS a JOIN v AS b ON a.agrid20 = b.agrid20 AND a.domain < b.domain
JOIN s AS x ON x.domain = a.domain JOIN s AS y ON y.domain = b.domain GROUP BY 1, 2
"""

LATE_ROWS_DROPPED_BY_WATERMARK_SQL = """
WITH v AS (SELECT activity_id, activity_timestamp AS t, arrived_at FROM web_activity JOIN visit_arrivals USING (activity_id)
           WHERE activity_timestamp IS NOT NULL AND arrived_at IS NOT NULL),
w AS (SELECT *, max(t) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest FROM v)
SELECT activity_id, t AS activity_timestamp, date_trunc('hour', t) AS hour_start, arrived_at,
       CAST(floor(date_diff('second', t, arrived_at) / 60.0) AS BIGINT) AS lateness_minutes
FROM w WHERE date_trunc('hour', t) + INTERVAL 1 HOUR <= latest - INTERVAL 7 DAY
"""

MARKETING_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(income_code) = 0 THEN 'income_code' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
       month, state, income_code, category, count(*) AS visits, count(DISTINCT AGRID20) AS consumers
FROM (SELECT CAST(date_trunc('month', {VISIT_TIME_SQL.format(c="DATETIME")}) AS TIMESTAMP) AS month, STATE AS state,
             DEMO_ESTIMATEDINCOMECODE AS income_code, PAGELEVELCATEGORY1 AS category, AGRID20 FROM auto_marketing)
GROUP BY CUBE (month, state, income_code, category)
"""
