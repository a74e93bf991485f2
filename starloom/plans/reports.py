"""Chart reports over the normalised layer.

All reports are grouped counts. Where a report joins a large table to a lookup (visits to devices,
visits to interests), the large side is first counted per lookup key with partial aggregation, so
the join sees one row per key instead of every visit; a device or consumer holding a large share of
the visits costs no more than any other. Top-k reports sort only the grouped counts and keep ``k``
rows (``TakeOrderedAndProject``), never sorting the table itself.

Counts are of rows: "residents" are address versions and "sessions" are visits. Ties at a top-k
cut are broken by the label, ascending, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import date_key, day_of_week, device_brand, month_start
from starloom.plans.common import finish_run, target_layer
from starloom.sources.tables import read_table

TOP_K = 10


def income_distribution(demographics: DataFrame) -> DataFrame:
    """Rows per non-NULL income code (counting non-NULL ids), ordered by code."""
    return (
        demographics.where(F.col("estimated_income_code").isNotNull())
        .groupBy("estimated_income_code")
        .agg(F.count("agrid20").alias("consumer_count"))
        .orderBy(F.col("estimated_income_code").asc_nulls_last())
    )


def monthly_visits(web_activity: DataFrame) -> DataFrame:
    """Visits per calendar month; the NULL month (unparsed times) is kept and sorted last."""
    return (
        web_activity.groupBy(month_start(F.col("activity_timestamp")).alias("activity_date"))
        .agg(F.count("activity_id").alias("total_visits"))
        .orderBy(F.col("activity_date").asc_nulls_last())
    )


def _visits_per_device(web_activity: DataFrame, *extra) -> DataFrame:
    return (
        web_activity.where(F.col("device_id").isNotNull())
        .groupBy("device_id", *extra)
        .agg(F.count("activity_id").alias("_visits"))
    )


def _device_brands(devices: DataFrame) -> DataFrame:
    return devices.where(F.col("device_id").isNotNull()).select(
        "device_id", device_brand(F.col("device_type")).alias("device_brand")
    )


def device_brand_visits(web_activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Visits per device brand over (visit, device row) pairs; a device with two types counts twice."""
    pairs = _visits_per_device(web_activity).join(_device_brands(devices), "device_id")
    return pairs.groupBy("device_brand").agg(F.sum("_visits").cast("long").alias("session_count"))


def monthly_visits_by_device_brand(web_activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Visits per (calendar month, device brand) over (visit, device row) pairs."""
    per_device = _visits_per_device(web_activity, month_start(F.col("activity_timestamp")).alias("activity_month"))
    pairs = per_device.join(_device_brands(devices), "device_id")
    return pairs.groupBy("activity_month", "device_brand").agg(F.sum("_visits").cast("long").alias("visits"))


def _top(df: DataFrame, labels: list[str], measure: str, k: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in labels]).limit(k)


def top_states(addresses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` states with the most address rows (NULL state is a group of its own)."""
    counts = addresses.groupBy("state").agg(F.count("agrid20").alias("resident_count"))
    return _top(counts, ["state"], "resident_count", k)


def top_cities(addresses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` (city, state) pairs with the most address rows; namesake cities stay apart."""
    counts = addresses.groupBy("city", "state").agg(F.count("agrid20").alias("resident_count"))
    return _top(counts, ["city", "state"], "resident_count", k)


def top_domains(web_activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` domains (exact text) with the most visits."""
    counts = web_activity.where(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("visits"))
    return _top(counts, ["domain"], "visits", k)


def top_consumers_by_visits(web_activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` consumer ids with the most visits, to spot crawlers and test identities."""
    counts = web_activity.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(F.count(F.lit(1)).alias("visits"))
    return _top(counts, ["agrid20"], "visits", k)


def visits_by_weekday(web_activity: DataFrame) -> DataFrame:
    """Visits per weekday, Sunday 0 to Saturday 6; unparsed times form the NULL group."""
    return web_activity.groupBy(day_of_week(F.col("activity_timestamp")).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def visits_by_quarter(web_activity: DataFrame) -> DataFrame:
    """Visits per (year, quarter), in calendar order with the NULL group last."""
    ts = F.col("activity_timestamp")
    return (
        web_activity.groupBy(F.year(ts).alias("year"), F.quarter(ts).alias("quarter"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last())
    )


def daily_visits_by_date_key(web_activity: DataFrame) -> DataFrame:
    """Visits per day keyed ``yyyyMMdd`` like the date dimension, so the two can be joined."""
    return web_activity.groupBy(date_key(F.col("activity_timestamp")).alias("Date_ID")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def income_by_state(demographics: DataFrame, addresses: DataFrame) -> DataFrame:
    """Pairs of (demographic row, address row) of one consumer, counted per (state, income code).

    Each side is first reduced to counts per (consumer, value); the join then multiplies the counts,
    which gives exactly the number of row pairs without materialising them.
    """
    d = demographics.where(F.col("agrid20").isNotNull()).groupBy("agrid20", "estimated_income_code").agg(
        F.count(F.lit(1)).alias("_d")
    )
    a = addresses.where(F.col("agrid20").isNotNull()).groupBy("agrid20", "state").agg(F.count(F.lit(1)).alias("_a"))
    return d.join(a, "agrid20").groupBy("state", "estimated_income_code").agg(
        F.sum(F.col("_d") * F.col("_a")).cast("long").alias("pairs")
    )


def veteran_visits_by_month(web_activity: DataFrame, interests: DataFrame) -> DataFrame:
    """Visits per (month, veteran flag); a visitor is a veteran if any interests row says so."""
    vet = interests.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(
        F.bool_or(F.col("il_veterans")).alias("_vet")
    )
    per = web_activity.groupBy("agrid20", month_start(F.col("activity_timestamp")).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = per.join(vet, "agrid20", "left")
    return joined.groupBy("activity_month", F.coalesce(F.col("_vet"), F.lit(False)).alias("is_veteran")).agg(
        F.sum("_n").cast("long").alias("visits")
    )


def monthly_visits_by_category(web_activity: DataFrame) -> DataFrame:
    """Visits per (calendar month, first-level page category), the trend view of traffic sources.

    NULL month (unparsed time) and NULL category are groups of their own.
    """
    return web_activity.groupBy(
        month_start(F.col("activity_timestamp")).alias("activity_month"), F.col("page_level_cat1").alias("category")
    ).agg(F.count(F.lit(1)).alias("visits"))


def visits_by_category_and_state(web_activity: DataFrame, addresses: DataFrame) -> DataFrame:
    """Pairs of (visit, home-address version) of one consumer, counted per (category, home state).

    Shows which page categories draw visitors from which states. Like the income cross-tab, each
    side is first counted per (consumer, value) and the join multiplies the counts, so a busy
    consumer is one row per category and state rather than one per visit. NULL category and NULL
    state are groups of their own; visits of consumers without an address are not counted.
    """
    v = web_activity.where(F.col("agrid20").isNotNull()).groupBy(
        "agrid20", F.col("page_level_cat1").alias("category")
    ).agg(F.count(F.lit(1)).alias("_v"))
    a = addresses.where(F.col("agrid20").isNotNull()).groupBy("agrid20", "state").agg(F.count(F.lit(1)).alias("_a"))
    return v.join(a, "agrid20").groupBy("category", "state").agg(
        F.sum(F.col("_v") * F.col("_a")).cast("long").alias("pairs")
    )


# Purchase-price bands: (label, lower bound inclusive); a price falls in the last band it reaches.
PRICE_BANDS = [
    ("under 100k", 0),
    ("100k-250k", 100_000),
    ("250k-500k", 250_000),
    ("500k-1m", 500_000),
    ("1m and over", 1_000_000),
]
NO_PRICE_BAND = "unknown"


def price_band(price):
    """Band label of a purchase price; NULL (no property price) is 'unknown'."""
    out = F.when(price.isNull(), F.lit(NO_PRICE_BAND))
    for label, lower in reversed(PRICE_BANDS):
        out = out.when(price >= F.lit(lower), F.lit(label))
    return out.otherwise(F.lit(PRICE_BANDS[0][0]))


def consumer_value_bands(properties: DataFrame, web_activity: DataFrame) -> DataFrame:
    """Consumers with visits bucketed by their highest property purchase price, with visit counts.

    A targeting view: how many visiting consumers and how many of their visits fall in each price
    band. Each consumer id with at least one visit counts once, in the band of the largest price
    among its property versions ('unknown' when it has none). Visits are counted per consumer first,
    so the join sees one row per consumer.
    """
    visits = web_activity.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(F.count(F.lit(1)).alias("_v"))
    prices = properties.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(F.max("purchase_price").alias("_p"))
    joined = visits.join(prices, "agrid20", "left")
    return joined.groupBy(price_band(F.col("_p")).alias("price_band")).agg(
        F.count(F.lit(1)).alias("consumers"), F.sum("_v").cast("long").alias("visits")
    )


def report_union(reports: dict[str, DataFrame]) -> DataFrame:
    """The five chart reports recast to (report, label_1, label_2, value)."""
    shaped = {
        "income_distribution": lambda d: d.select(
            F.col("estimated_income_code").alias("label_1"), F.lit(None).cast("string").alias("label_2"),
            F.col("consumer_count").alias("value")),
        "monthly_visits": lambda d: d.select(
            F.date_format(F.col("activity_date"), "yyyy-MM-dd").alias("label_1"),
            F.lit(None).cast("string").alias("label_2"), F.col("total_visits").alias("value")),
        "device_brand_visits": lambda d: d.select(
            F.col("device_brand").alias("label_1"), F.lit(None).cast("string").alias("label_2"),
            F.col("session_count").alias("value")),
        "top_states": lambda d: d.select(
            F.col("state").alias("label_1"), F.lit(None).cast("string").alias("label_2"),
            F.col("resident_count").alias("value")),
        "top_cities": lambda d: d.select(
            F.col("city").alias("label_1"), F.col("state").alias("label_2"), F.col("resident_count").alias("value")),
    }
    out = None
    for name, df in reports.items():
        part = shaped[name](df).select(F.lit(name).alias("report"), "label_1", "label_2",
                                       F.col("value").cast("long").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


# --- jobs over a layer folder -------------------------------------------------------------------

def _wa(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "web_activity")


def income_distribution_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return income_distribution(read_table(spark, sf_dir, "demographics"))


def monthly_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_visits(_wa(spark, sf_dir))


def device_brand_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return device_brand_visits(_wa(spark, sf_dir), read_table(spark, sf_dir, "devices"))


def monthly_visits_by_device_brand_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_visits_by_device_brand(_wa(spark, sf_dir), read_table(spark, sf_dir, "devices"))


def top_states_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_states(read_table(spark, sf_dir, "addresses"))


def top_cities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_cities(read_table(spark, sf_dir, "addresses"))


def top_domains_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_domains(_wa(spark, sf_dir))


def top_consumers_by_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_consumers_by_visits(_wa(spark, sf_dir))


def visits_by_weekday_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visits_by_weekday(_wa(spark, sf_dir))


def visits_by_quarter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visits_by_quarter(_wa(spark, sf_dir))


def daily_visits_by_date_key_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_visits_by_date_key(_wa(spark, sf_dir))


def income_by_state_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return income_by_state(read_table(spark, sf_dir, "demographics"), read_table(spark, sf_dir, "addresses"))


def veteran_visits_by_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return veteran_visits_by_month(_wa(spark, sf_dir), read_table(spark, sf_dir, "interests"))


def monthly_visits_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_visits_by_category(_wa(spark, sf_dir))


def visits_by_category_and_state_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visits_by_category_and_state(_wa(spark, sf_dir), read_table(spark, sf_dir, "addresses"))


def consumer_value_bands_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_value_bands(read_table(spark, sf_dir, "properties"), _wa(spark, sf_dir))


def chart_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five chart reports on the tables in ``folder``, by name."""
    wa, addresses = _wa(spark, folder), read_table(spark, folder, "addresses")
    return {
        "income_distribution": income_distribution(read_table(spark, folder, "demographics")),
        "monthly_visits": monthly_visits(wa),
        "device_brand_visits": device_brand_visits(wa, read_table(spark, folder, "devices")),
        "top_states": top_states(addresses),
        "top_cities": top_cities(addresses),
    }


def report_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the five chart reports, write each as its own output, and return them as one table."""
    reports = chart_reports(spark, sf_dir)
    layer = target_layer(spark, sf_dir, "reports")
    written = {name: layer.write(df, name=name) for name, df in reports.items()}
    finish_run(spark, layer)
    return report_union(written)


# --- DuckDB statements of the same results ------------------------------------------------------

INCOME_DISTRIBUTION_SQL = """
SELECT estimated_income_code, count(agrid20) AS consumer_count FROM demographics
WHERE estimated_income_code IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_VISITS_SQL = """
SELECT CAST(date_trunc('month', activity_timestamp) AS TIMESTAMP) AS activity_date,
       count(activity_id) AS total_visits
FROM web_activity GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DEVICE_BRAND_VISITS_SQL = """
SELECT CASE WHEN d.device_type = 'IDFA' THEN 'Apple' WHEN d.device_type = 'GAID' THEN 'Android'
            ELSE 'Other' END AS device_brand,
       count(w.activity_id) AS session_count
FROM web_activity w JOIN devices d ON w.device_id = d.device_id GROUP BY 1
"""

MONTHLY_VISITS_BY_DEVICE_BRAND_SQL = """
SELECT CAST(date_trunc('month', w.activity_timestamp) AS TIMESTAMP) AS activity_month,
       CASE WHEN d.device_type = 'IDFA' THEN 'Apple' WHEN d.device_type = 'GAID' THEN 'Android'
            ELSE 'Other' END AS device_brand,
       count(*) AS visits
FROM web_activity w JOIN devices d ON w.device_id = d.device_id GROUP BY 1, 2
"""

TOP_STATES_SQL = """
SELECT state, count(agrid20) AS resident_count FROM addresses
GROUP BY state ORDER BY resident_count DESC, state ASC NULLS LAST LIMIT 10
"""

TOP_CITIES_SQL = """
SELECT city, state, count(agrid20) AS resident_count FROM addresses
GROUP BY city, state ORDER BY resident_count DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 10
"""

TOP_DOMAINS_SQL = """
SELECT domain, count(*) AS visits FROM web_activity WHERE domain IS NOT NULL
GROUP BY domain ORDER BY visits DESC, domain LIMIT 10
"""

TOP_CONSUMERS_BY_VISITS_SQL = """
SELECT agrid20, count(*) AS visits FROM web_activity WHERE agrid20 IS NOT NULL
GROUP BY agrid20 ORDER BY visits DESC, agrid20 LIMIT 10
"""

VISITS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(activity_timestamp) AS INTEGER) AS day_of_week, count(*) AS visits
FROM web_activity GROUP BY 1
"""

VISITS_BY_QUARTER_SQL = """
SELECT CAST(year(activity_timestamp) AS INTEGER) AS year, CAST(quarter(activity_timestamp) AS INTEGER) AS quarter,
       count(*) AS visits
FROM web_activity GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

DAILY_VISITS_BY_DATE_KEY_SQL = """
SELECT CAST(strftime(activity_timestamp, '%Y%m%d') AS INTEGER) AS Date_ID, count(*) AS visits
FROM web_activity GROUP BY 1
"""

INCOME_BY_STATE_SQL = """
SELECT a.state, d.estimated_income_code, count(*) AS pairs
FROM demographics d JOIN addresses a ON a.agrid20 = d.agrid20 GROUP BY 1, 2
"""

VETERAN_VISITS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', w.activity_timestamp) AS TIMESTAMP) AS activity_month,
       coalesce(v.vet, false) AS is_veteran, count(*) AS visits
FROM web_activity w
LEFT JOIN (SELECT agrid20, bool_or(il_veterans) AS vet FROM interests GROUP BY agrid20) v
  ON v.agrid20 = w.agrid20
GROUP BY 1, 2
"""

REPORT_REFRESH_SQL = f"""
SELECT 'income_distribution' AS report, estimated_income_code AS label_1, CAST(NULL AS VARCHAR) AS label_2,
       consumer_count AS value FROM ({INCOME_DISTRIBUTION_SQL})
UNION ALL SELECT 'monthly_visits', strftime(activity_date, '%Y-%m-%d'), NULL, total_visits FROM ({MONTHLY_VISITS_SQL})
UNION ALL SELECT 'device_brand_visits', device_brand, NULL, session_count FROM ({DEVICE_BRAND_VISITS_SQL})
UNION ALL SELECT 'top_states', state, NULL, resident_count FROM ({TOP_STATES_SQL})
UNION ALL SELECT 'top_cities', city, state, resident_count FROM ({TOP_CITIES_SQL})
"""

MONTHLY_VISITS_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', activity_timestamp) AS TIMESTAMP) AS activity_month, page_level_cat1 AS category,
       count(*) AS visits
FROM web_activity GROUP BY 1, 2
"""

VISITS_BY_CATEGORY_AND_STATE_SQL = """
SELECT w.page_level_cat1 AS category, a.state, count(*) AS pairs
FROM web_activity w JOIN addresses a ON a.agrid20 = w.agrid20 GROUP BY 1, 2
"""

CONSUMER_VALUE_BANDS_SQL = """
WITH v AS (SELECT agrid20, count(*) AS n FROM web_activity WHERE agrid20 IS NOT NULL GROUP BY 1),
p AS (SELECT agrid20, max(purchase_price) AS price FROM properties WHERE agrid20 IS NOT NULL GROUP BY 1)
SELECT CASE WHEN p.price IS NULL THEN 'unknown' WHEN p.price >= 1000000 THEN '1m and over'
            WHEN p.price >= 500000 THEN '500k-1m' WHEN p.price >= 250000 THEN '250k-500k'
            WHEN p.price >= 100000 THEN '100k-250k' ELSE 'under 100k' END AS price_band,
       count(*) AS consumers, CAST(sum(v.n) AS BIGINT) AS visits
FROM v LEFT JOIN p ON p.agrid20 = v.agrid20 GROUP BY 1
"""
