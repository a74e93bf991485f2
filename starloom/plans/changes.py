"""What changes from one visit of a consumer to the next: page category, place and profile.

A test or crawler identity may hold a large share of all visits, so consumers are followed in pieces
(:mod:`starloom.operators.skew`) and never by a window over all visits of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import flag_true, minutes_between, parse_visit_time, yes_no
from starloom.operators.asof import with_latest
from starloom.operators.skew import range_buckets, with_previous, with_running_total
from starloom.plans.common import finish_run, target_layer
from starloom.plans.normalise import VISIT_TIME_SQL
from starloom.sources.tables import read_table

EARTH_RADIUS_KM = 6371
MAX_KM_PER_HOUR = 1000
ATTRIBUTES = ["FirstName", "LastName", "Email", "Income_Code", "MaritalStatus", "Is_Veteran"]


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    return range_buckets(rows, ["agrid20"], [F.col(c).asc() for c in order])


def journey_category_steps(web_activity: DataFrame) -> DataFrame:
    """How often consumers go from one page category to the next, and the share of each way out of a category."""
    order = ["activity_timestamp", "activity_id"]
    visits = web_activity.dropna(subset=["agrid20", "activity_timestamp"]).select("agrid20", *order, "page_level_cat1")
    steps = with_previous(_in_order(visits, order), ["agrid20"], order, F.struct("page_level_cat1"), "before").where("before IS NOT NULL")
    per_consumer = steps.groupBy(
        F.col("before.page_level_cat1").alias("from_category"), F.col("page_level_cat1").alias("to_category"), "agrid20"
    ).agg(F.count(F.lit(1)).alias("steps"))
    pairs = per_consumer.groupBy("from_category", "to_category").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("consumers"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_category")))


def implausible_travel(source: DataFrame) -> DataFrame:
    """Moves between a consumer's sightings that would need more than 1000 km/h.

    Every place at one time is compared with every place at the consumer's next time only.
    """
    sightings = source.select(
        F.col("AGRID20").alias("agrid20"), parse_visit_time(F.col("DATETIME")).alias("time"),
        F.col("GEOLAT").cast("double").alias("lat"), F.col("GEOLONG").cast("double").alias("long"),
    ).dropna().where("lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180").distinct()
    times = _in_order(sightings.select("agrid20", "time").distinct(), ["time"])
    legs = with_previous(times, ["agrid20"], ["time"], F.col("time"), "from_time").where("from_time IS NOT NULL").select(
        "agrid20", "from_time", F.col("time").alias("to_time")
    )
    for end in ("from", "to"):
        legs = legs.join(sightings.withColumnsRenamed({c: f"{end}_{c}" for c in ("time", "lat", "long")}), ["agrid20", f"{end}_time"])
    lat = {end: F.radians(f"{end}_lat") for end in ("from", "to")}
    half_chord = F.sin((lat["to"] - lat["from"]) / 2) ** 2 + F.cos(lat["from"]) * F.cos(lat["to"]) * (
        F.sin(F.radians(F.col("to_long") - F.col("from_long")) / 2) ** 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_chord)))
    hours = minutes_between(F.col("from_time"), F.col("to_time")) / 60
    return legs.withColumn("distance_km", distance).where(F.col("distance_km") > MAX_KM_PER_HOUR * hours).select(
        "agrid20", "from_time", "from_lat", "from_long", "to_time", "to_lat", "to_long", "distance_km"
    )


def consumer_dimension_history(source: DataFrame) -> DataFrame:
    """Every version of a consumer's attributes with the time from which, and until which, it held.

    Attributes that return after a change start a new version. Visits of one consumer at one time with equal
    attributes are counted before they are put in order.
    """
    order = ["seen", *ATTRIBUTES]
    rows = source.select(
        F.col("AGRID20").alias("agrid20"), parse_visit_time(F.col("DATETIME")).alias("seen"),
        F.col("FIRST_NAME").alias("FirstName"), F.col("LAST_NAME").alias("LastName"), F.col("EMAIL").alias("Email"),
        F.col("DEMO_ESTIMATEDINCOMECODE").alias("Income_Code"), F.col("DEMO_PERSONMARITALSTATUS").alias("MaritalStatus"),
        yes_no(flag_true(F.col("IL_VETERANS"))).alias("Is_Veteran"),
    ).dropna(subset=["agrid20", "seen"]).groupBy("agrid20", *order).agg(F.count(F.lit(1)).alias("visits"))
    profile = F.struct(*ATTRIBUTES)
    followed = with_previous(_in_order(rows, order), ["agrid20"], order, profile, "before")
    changed = followed.withColumn("changed", (~profile.eqNullSafe(F.col("before"))).cast("long"))
    versions = with_running_total(changed, ["agrid20"], order, "changed", "version_no").groupBy("agrid20", "version_no", *ATTRIBUTES).agg(
        F.min("seen").alias("valid_from"), F.sum("visits").alias("visits")
    )
    following = versions.select("agrid20", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["agrid20", "version_no"], "left").select(
        "agrid20", "version_no", *ATTRIBUTES, "valid_from", "valid_to", "visits"
    )


def historical_fact(source: DataFrame) -> DataFrame:
    """One row per visit with the profile version that held at its time, and its place among the consumer's visits.

    A minute in which several versions start counts for the last of them.
    """
    versions = consumer_dimension_history(source).groupBy("agrid20", F.col("valid_from").alias("Visit_Timestamp")).agg(
        F.max(F.struct("version_no", "Income_Code", "MaritalStatus", "Is_Veteran")).alias("v")
    ).select("agrid20", "Visit_Timestamp", "v.*")
    visits = source.select(
        F.col("AGRID20").alias("agrid20"), parse_visit_time(F.col("DATETIME")).alias("Visit_Timestamp"),
        F.col("DOMAIN").alias("Domain"), F.col("PAGELEVELCATEGORY1").alias("Category"), F.col("GEOCITY").alias("City"),
        F.col("STATE").alias("State"), F.col("PROP_PURCHASE_PRICE").alias("Purchase_Price"), F.lit(1).alias("visit"),
    ).dropna(subset=["agrid20", "Visit_Timestamp"])
    judged = with_latest(visits, versions, ["agrid20"], "Visit_Timestamp", "profile")
    return with_running_total(judged, ["agrid20"], ["Visit_Timestamp"], "visit", "User_Visit_Rank").select(
        "agrid20", "profile.*", "Visit_Timestamp", "Domain", "Category", "City", "State", "Purchase_Price", "User_Visit_Rank"
    )


def journey_category_steps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return journey_category_steps(read_table(spark, sf_dir, "web_activity"))


def implausible_travel_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return implausible_travel(read_table(spark, sf_dir, "auto_marketing"))


def consumer_dimension_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history of the source in ``sf_dir`` as a table and return it."""
    out = target_layer(spark, sf_dir, "consumer-history")
    written = out.write(consumer_dimension_history(read_table(spark, sf_dir, "auto_marketing")), name="consumer_history")
    finish_run(spark, out)
    return written


def build_historical_fact_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact of the source in ``sf_dir`` as a table and return it."""
    out = target_layer(spark, sf_dir, "historical-fact")
    written = out.write(historical_fact(read_table(spark, sf_dir, "auto_marketing")), name="historical_fact")
    finish_run(spark, out)
    return written


# --- DuckDB statements of the same results ------------------------------------------------------

JOURNEY_CATEGORY_STEPS_SQL = """
WITH v AS (SELECT agrid20, page_level_cat1 AS c, lag(page_level_cat1) OVER o AS p, row_number() OVER o AS n FROM web_activity
           WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL
           WINDOW o AS (PARTITION BY agrid20 ORDER BY activity_timestamp, activity_id))
SELECT p AS from_category, c AS to_category, count(*) AS steps, count(DISTINCT agrid20) AS consumers,
       count(*) / sum(count(*)) OVER (PARTITION BY p) AS share
FROM v WHERE n > 1 GROUP BY p, c
"""

IMPLAUSIBLE_TRAVEL_SQL = f"""
WITH s AS (SELECT DISTINCT AGRID20 AS agrid20, {VISIT_TIME_SQL.format(c="DATETIME")} AS t, GEOLAT AS y, GEOLONG AS x FROM auto_marketing
           WHERE agrid20 IS NOT NULL AND t IS NOT NULL AND y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180),
n AS (SELECT agrid20, t, lead(t) OVER (PARTITION BY agrid20 ORDER BY t) AS later FROM (SELECT DISTINCT agrid20, t FROM s)),
m AS (SELECT a.agrid20, a.t AS from_time, a.y AS from_lat, a.x AS from_long, b.t AS to_time, b.y AS to_lat, b.x AS to_long,
             6371 * acos(least(1, greatest(-1, sin(radians(a.y)) * sin(radians(b.y))
                                               + cos(radians(a.y)) * cos(radians(b.y)) * cos(radians(b.x - a.x))))) AS distance_km
      FROM s AS a JOIN n USING (agrid20, t) JOIN s AS b ON b.agrid20 = a.agrid20 AND b.t = n.later)
SELECT * FROM m WHERE distance_km > 1000 * date_diff('minute', from_time, to_time) / 60
"""

CONSUMER_DIMENSION_HISTORY_SQL = f"""
WITH r AS (SELECT AGRID20 AS agrid20, {VISIT_TIME_SQL.format(c="DATETIME")} AS t,
                  {{'a': FIRST_NAME, 'b': LAST_NAME, 'c': EMAIL, 'd': DEMO_ESTIMATEDINCOMECODE, 'e': DEMO_PERSONMARITALSTATUS,
                    'f': CASE WHEN IL_VETERANS = 1 THEN 'Y' ELSE 'N' END}} AS w
           FROM auto_marketing WHERE agrid20 IS NOT NULL AND t IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY agrid20 ORDER BY t, w.a NULLS FIRST, w.b NULLS FIRST, w.c NULLS FIRST,
                                   w.d NULLS FIRST, w.e NULLS FIRST, w.f) AS n FROM r),
c AS (SELECT *, n = 1 OR w IS DISTINCT FROM lag(w) OVER (PARTITION BY agrid20 ORDER BY n) AS changed FROM o),
v AS (SELECT *, sum(changed::INT) OVER (PARTITION BY agrid20 ORDER BY n) AS k FROM c)
SELECT agrid20, CAST(k AS BIGINT) AS version_no, w.a AS FirstName, w.b AS LastName, w.c AS Email, w.d AS Income_Code,
       w.e AS MaritalStatus, w.f AS Is_Veteran, min(t) AS valid_from,
       lead(min(t)) OVER (PARTITION BY agrid20 ORDER BY k) AS valid_to, count(*) AS visits
FROM v GROUP BY agrid20, k, w
"""

# Visits of one minute can take their ranks in any order; this statement takes the order of its rows.
HISTORICAL_FACT_SQL = f"""
WITH h AS ({CONSUMER_DIMENSION_HISTORY_SQL}),
s AS (SELECT *, {VISIT_TIME_SQL.format(c="DATETIME")} AS t FROM auto_marketing WHERE AGRID20 IS NOT NULL AND t IS NOT NULL),
n AS (SELECT *, (SELECT max(version_no) FROM h WHERE h.agrid20 = s.AGRID20 AND valid_from <= t) AS k FROM s)
SELECT h.agrid20, version_no, Income_Code, MaritalStatus, Is_Veteran, t AS Visit_Timestamp, DOMAIN AS Domain,
       PAGELEVELCATEGORY1 AS Category, GEOCITY AS City, STATE AS State, PROP_PURCHASE_PRICE AS Purchase_Price,
       row_number() OVER (PARTITION BY h.agrid20 ORDER BY t) AS User_Visit_Rank
FROM n JOIN h ON h.agrid20 = n.AGRID20 AND version_no = k
"""
