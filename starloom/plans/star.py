"""Star schema: four dimensions and the marketing fact, built from the normalised layer.

Dimensions are ``DISTINCT`` projections of the layer, keyed 1..N in the ascending order of all
their columns (NULLs last), so the same layer always gives the same keys. The date dimension is
keyed by its ``yyyyMMdd`` day number instead.

The fact reproduces the layer's join semantics exactly: it is not a visit table. A visit is
repeated once per consumer version, per consumer-dimension row sharing its e-mail, per location
re-attached to it, per geography row of its (city, postal code) and per property version; visits
whose consumer, e-mail, location, geography or source finds no match are dropped. The joins on
consumer id and on place are where hot keys live (a crawler identity, a popular city); adaptive
execution splits their partitions. Ids and visit ranks are worked out before the fact is multiplied
(:func:`fact_rows`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import date_key, day_of_week, to_double, yes_no
from starloom.operators.audits import declared_key
from starloom.operators.keys import ordered_dense_keys
from starloom.operators.skew import BUCKET, join_shared, range_buckets
from starloom.plans.common import finish_run, run_concurrently, table_counts, target_layer
from starloom.sources.tables import Layer, read_table

STAR_INPUTS = ["web_activity", "consumers", "demographics", "interests", "geo_location", "addresses", "properties"]


def dim_date(web_activity: DataFrame) -> DataFrame:
    """One row per observed day (not a calendar); unparsed times add one all-NULL row."""
    ts = F.col("activity_timestamp")
    return web_activity.select(
        date_key(ts).alias("Date_ID"),
        ts.cast("date").alias("Full_Date"),
        F.year(ts).alias("Year"),
        F.month(ts).alias("Month"),
        F.quarter(ts).alias("Quarter"),
        day_of_week(ts).alias("DayOfWeek"),
    ).distinct()


def dim_consumer_rows(consumers: DataFrame, demographics: DataFrame, interests: DataFrame) -> DataFrame:
    """Distinct (name, e-mail, income code, marital status, veteran Y/N) over consumer versions.

    Demographics and interests are optional (left joins); a missing interests row means 'N'. Every side is reduced to
    its distinct rows first, so that the versions of an id multiply by the few codes there are, not by one another.
    """
    veteran = yes_no(F.col("il_veterans")).alias("veteran")
    c = consumers.select("agrid20", "first_name", "last_name", "email").distinct()
    d = demographics.where(F.col("agrid20").isNotNull()).select("agrid20", "estimated_income_code", "marital_status").distinct()
    i = interests.where(F.col("agrid20").isNotNull()).select("agrid20", veteran).distinct()
    joined = c.join(d, "agrid20", "left").join(i, "agrid20", "left")
    return joined.select(
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("email").alias("Email"),
        F.col("estimated_income_code").alias("Income_Code"),
        F.col("marital_status").alias("MaritalStatus"),
        F.coalesce("veteran", F.lit("N")).alias("Is_Veteran"),
    ).distinct()


def dim_consumer(consumers: DataFrame, demographics: DataFrame, interests: DataFrame) -> DataFrame:
    rows = dim_consumer_rows(consumers, demographics, interests)
    return ordered_dense_keys(rows, "Consumer_ID", rows.columns)


def dim_geography_rows(geo_location: DataFrame, web_activity: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (visit city, home state, visit postal code, latitude, longitude).

    Because the result is distinct, both sides are deduplicated per consumer before the address
    join: locations shrink to the distinct places each consumer visited from, addresses to each
    consumer's distinct states. A busy consumer then contributes a handful of rows, not its visits.
    """
    places = (
        geo_location.select("activity_id", "geo_city", "geo_postal_code", "geo_lat", "geo_long")
        .join(web_activity.where(F.col("agrid20").isNotNull()).select("activity_id", "agrid20"), "activity_id")
        .select("agrid20", "geo_city", "geo_postal_code", "geo_lat", "geo_long")
        .distinct()
    )
    states = addresses.where(F.col("agrid20").isNotNull()).select("agrid20", "state").distinct()
    return places.join(states, "agrid20").select(
        F.col("geo_city").alias("City"),
        F.col("state").alias("State"),
        F.col("geo_postal_code").alias("Zip"),
        to_double(F.col("geo_lat")).alias("Latitude"),
        to_double(F.col("geo_long")).alias("Longitude"),
    ).distinct()


def dim_geography(geo_location: DataFrame, web_activity: DataFrame, addresses: DataFrame) -> DataFrame:
    rows = dim_geography_rows(geo_location, web_activity, addresses)
    return ordered_dense_keys(rows, "Geo_ID", rows.columns)


def dim_source_rows(web_activity: DataFrame) -> DataFrame:
    """Distinct (domain, first-level category), NULLs included, exact text."""
    return web_activity.select(F.col("domain").alias("Domain"), F.col("page_level_cat1").alias("Category")).distinct()


def dim_source(web_activity: DataFrame) -> DataFrame:
    rows = dim_source_rows(web_activity)
    return ordered_dense_keys(rows, "Source_ID", rows.columns)


def dense_surrogate_keys(web_activity: DataFrame) -> DataFrame:
    """Traffic sources numbered 1..N by (domain, category), code-point order, NULLs last."""
    pairs = web_activity.select("domain", F.col("page_level_cat1").alias("category")).distinct()
    return ordered_dense_keys(pairs, "source_key", ["domain", "category"])


def placed_visits(
    web_activity: DataFrame, geo_location: DataFrame, dim_geography_df: DataFrame, dim_source_df: DataFrame
) -> DataFrame:
    """A row for every visit, location of it and geography row of that place, with the source's key."""
    visits = web_activity.dropna(subset=["agrid20", "domain", "page_level_cat1"]).select(
        "activity_id", "agrid20", "domain", "page_level_cat1", "activity_timestamp"
    )
    sources = dim_source_df.select(F.col("Domain").alias("domain"), F.col("Category").alias("page_level_cat1"), "Source_ID")
    locations = geo_location.select("activity_id", F.col("geo_id").alias("location_id"), "geo_city", "geo_postal_code")
    places = dim_geography_df.select(F.col("City").alias("geo_city"), F.col("Zip").alias("geo_postal_code"), "Geo_ID")
    return (
        visits.join(sources, ["domain", "page_level_cat1"]).join(locations, "activity_id")
        .join(places, ["geo_city", "geo_postal_code"])
        .select("agrid20", "activity_timestamp", "activity_id", "location_id", "Geo_ID", "Source_ID")
    )


def numbered_profiles(consumers: DataFrame, dim_consumer_df: DataFrame, properties: DataFrame) -> DataFrame:
    """The consumer rows that each visit of a consumer is repeated for, numbered 1, 2, ... per consumer.

    There is one per consumer version, consumer-dimension row with its e-mail and property version (or none).
    """
    versions = consumers.dropna(subset=["agrid20", "email"]).select("agrid20", "email")
    by_mail = dim_consumer_df.select(F.col("Email").alias("email"), "Consumer_ID")
    prices = properties.select("agrid20", to_double(F.col("purchase_price")).alias("Purchase_Price"))
    rows = join_shared(versions, by_mail, ["email"]).select("agrid20", "Consumer_ID").join(prices, "agrid20", "left")
    number = F.row_number().over(Window.partitionBy("agrid20").orderBy("Consumer_ID", "Purchase_Price"))
    return rows.withColumn("_number", number)


def fact_rows(placed: DataFrame, profiles: DataFrame) -> DataFrame:
    """The fact with the consumer id: every placed visit with every profile row of its consumer.

    ``Fact_ID`` counts 1..N by consumer and time (NULL times last), and ``User_Visit_Rank`` starts again at 1 for
    each consumer. Both follow from the number of rows that earlier visits will have, so only the placed visits are
    put in order. The fact itself, which may be many times larger, is neither sorted nor shuffled after the join.
    """
    order = [F.col("activity_timestamp").asc_nulls_last(), F.col("activity_id"), F.col("location_id"), F.col("Geo_ID")]
    copies = profiles.groupBy("agrid20").agg(F.count(F.lit(1)).alias("_copies"))
    ordered = range_buckets(placed.join(copies, "agrid20"), ["agrid20"], order)
    upto = Window.partitionBy(BUCKET).orderBy("agrid20", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = ordered.groupBy(BUCKET).agg(F.sum("_copies").alias("_n")).select(
        BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    counted = ordered.withColumn("_upto", F.sum("_copies").over(upto)).join(F.broadcast(offsets), BUCKET).withColumn(
        "_before", F.col("_offset") + F.col("_upto") - F.col("_copies")
    )
    first = counted.groupBy("agrid20").agg(F.min("_before").alias("_first"))
    return counted.join(profiles.join(first, "agrid20"), "agrid20").select(
        "agrid20",
        (F.col("_before") + F.col("_number")).alias("Fact_ID"),
        "Consumer_ID", "Geo_ID", "Source_ID", "Purchase_Price",
        F.col("activity_timestamp").alias("Visit_Timestamp"),
        (F.col("_before") - F.col("_first") + F.col("_number")).alias("User_Visit_Rank"),
    )


# --- writing the star ---------------------------------------------------------------------------

def write_dimensions(spark: SparkSession, src: Layer, out: Layer) -> dict[str, DataFrame]:
    """Build and write the four dimensions from the layer in ``src``; return them as stored."""
    wa = src.read(spark, "web_activity")
    return run_concurrently({
        "dim_date": lambda: out.write(dim_date(wa), schemas.DIM_DATE),
        "dim_consumer": lambda: out.write(
            dim_consumer(src.read(spark, "consumers"), src.read(spark, "demographics"), src.read(spark, "interests")),
            schemas.DIM_CONSUMER,
        ),
        "dim_geography": lambda: out.write(
            dim_geography(src.read(spark, "geo_location"), wa, src.read(spark, "addresses")), schemas.DIM_GEOGRAPHY
        ),
        "dim_source": lambda: out.write(dim_source(wa), schemas.DIM_SOURCE),
    })


def write_star(spark: SparkSession, src: Layer, out: Layer) -> list[str]:
    """Write the dimensions, then the fact whose keys point at them; returns the table names."""
    dims = write_dimensions(spark, src, out)
    placed = placed_visits(
        src.read(spark, "web_activity"), src.read(spark, "geo_location"), dims["dim_geography"], dims["dim_source"]
    )
    profiles = numbered_profiles(src.read(spark, "consumers"), dims["dim_consumer"], src.read(spark, "properties"))
    out.write(fact_rows(placed, profiles), schemas.FACT_MARKETING)
    return [t.name for t in schemas.STAR_TABLES]


def _star(spark: SparkSession, sf_dir: str) -> Layer:
    out = target_layer(spark, sf_dir, "star")
    write_star(spark, Layer(sf_dir), out)
    finish_run(spark, out)
    return out


def _one_table(spark: SparkSession, sf_dir: str, df: DataFrame, table) -> DataFrame:
    out = target_layer(spark, sf_dir, table.name)
    written = out.write(df, table)
    finish_run(spark, out)
    return written


def build_dim_date_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _one_table(spark, sf_dir, dim_date(read_table(spark, sf_dir, "web_activity")), schemas.DIM_DATE)


def build_dim_consumer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = dim_consumer(*(read_table(spark, sf_dir, t) for t in ("consumers", "demographics", "interests")))
    return _one_table(spark, sf_dir, df, schemas.DIM_CONSUMER)


def build_dim_geography_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = dim_geography(*(read_table(spark, sf_dir, t) for t in ("geo_location", "web_activity", "addresses")))
    return _one_table(spark, sf_dir, df, schemas.DIM_GEOGRAPHY)


def build_dim_source_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _one_table(spark, sf_dir, dim_source(read_table(spark, sf_dir, "web_activity")), schemas.DIM_SOURCE)


def build_fact_marketing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dimensions and then the fact from the layer in ``sf_dir``; return the fact."""
    return _star(spark, sf_dir).read(spark, "fact_marketing")


def star_schema_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole star from the layer in ``sf_dir``; return the row count of each table."""
    out = target_layer(spark, sf_dir, "star")
    names = write_star(spark, Layer(sf_dir), out)
    finish_run(spark, out)
    return table_counts(spark, out, names)


def dense_surrogate_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dense_surrogate_keys(read_table(spark, sf_dir, "web_activity"))


STAR_KEYS = [
    ("dim_date", "Date_ID", True), ("dim_date", "Full_Date", False), ("dim_consumer", "Consumer_ID", True),
    ("dim_geography", "Geo_ID", True), ("dim_source", "Source_ID", True), ("fact_marketing", "Fact_ID", True),
]


def star_key_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the star from the layer in ``sf_dir`` and check every key that it declares."""
    star = _star(spark, sf_dir)
    rows = [
        declared_key(star.read(spark, table), key, primary).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*")
        for table, key, primary in STAR_KEYS
    ]
    return reduce(DataFrame.unionByName, rows)


# --- star reports and lookup diagnostics --------------------------------------------------------

def fact_rows_by(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """``(label, fact_rows)``: fact rows per ``State``, ``Income_Code`` or ``Category``.

    The fact holds every combination of a visit's places with its consumer's rows, so its rows are
    counted by multiplying counts per key. Neither the fact nor a dimension is built.
    """
    def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        keys = keys + [label] * (label in rows.columns and label not in keys)
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    visits = tables["web_activity"].dropna(subset=["agrid20", "domain", "page_level_cat1"]).select(
        "activity_id", "agrid20", F.col("page_level_cat1").alias("Category")
    )
    located = counted(visits.join(tables["geo_location"], "activity_id"), ["agrid20", "geo_city", "geo_postal_code"], "_visits")
    geography = dim_geography_rows(tables["geo_location"], tables["web_activity"], tables["addresses"])
    places = counted(
        geography.withColumnsRenamed({"City": "geo_city", "Zip": "geo_postal_code"}), ["geo_city", "geo_postal_code"], "_places"
    )
    dimension = dim_consumer_rows(tables["consumers"], tables["demographics"], tables["interests"])
    mails = counted(dimension.withColumnRenamed("Email", "email"), ["email"], "_mails")
    versions = tables["consumers"].groupBy("agrid20", "email").agg(F.count(F.lit(1)).alias("_versions")).join(mails, "email")
    consumers = versions.groupBy("agrid20", *[label] * (label in versions.columns)).agg(F.sum(F.col("_versions") * F.col("_mails")).alias("_rows"))
    homes = tables["properties"].groupBy("agrid20").agg(F.count(F.lit(1)).alias("_homes"))
    rows = F.col("_visits") * F.col("_places") * F.col("_rows") * F.coalesce("_homes", F.lit(1))
    return (
        located.join(places, ["geo_city", "geo_postal_code"]).join(consumers.join(homes, "agrid20", "left"), "agrid20")
        .groupBy(label).agg(F.sum(rows).cast("long").alias("fact_rows"))
    )


def star_visits_by_state_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows per geography state (counts repeated visits where lookups fan out)."""
    return fact_rows_by({n: read_table(spark, sf_dir, n) for n in STAR_INPUTS}, "State")


def star_visits_by_income_code_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows per consumer income code."""
    return fact_rows_by({n: read_table(spark, sf_dir, n) for n in STAR_INPUTS}, "Income_Code")


def star_visits_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows per first-level page category."""
    return fact_rows_by({n: read_table(spark, sf_dir, n) for n in STAR_INPUTS}, "Category")


def geography_lookup_fanout(geo_location: DataFrame, web_activity: DataFrame, addresses: DataFrame) -> DataFrame:
    """(City, Zip) lookups that hit several geography rows, and how many."""
    rows = dim_geography_rows(geo_location, web_activity, addresses)
    return (
        rows.where(F.col("City").isNotNull() & F.col("Zip").isNotNull())
        .groupBy("City", "Zip")
        .agg(F.count(F.lit(1)).alias("dim_rows"))
        .where(F.col("dim_rows") > 1)
    )


def geography_lookup_fanout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geography_lookup_fanout(*(read_table(spark, sf_dir, t) for t in ("geo_location", "web_activity", "addresses")))


def visits_lost_before_fact(
    web_activity: DataFrame,
    consumers: DataFrame,
    dim_consumer_rows_df: DataFrame,
    geo_location: DataFrame,
    dim_geography_rows_df: DataFrame,
    dim_source_rows_df: DataFrame,
) -> DataFrame:
    """Visits with no fact row and the first lookup that drops them.

    Each lookup is reduced to one flag row per key (per consumer id, per activity, per source pair)
    before it meets the visits, so the visit side is joined once per lookup with no fan-out.
    """
    mails = dim_consumer_rows_df.where(F.col("Email").isNotNull()).select(F.col("Email").alias("email")).distinct()
    per_consumer = (
        consumers.where(F.col("agrid20").isNotNull())
        .select("agrid20", "email")
        .join(mails.withColumn("_mail_ok", F.lit(True)), "email", "left")
        .groupBy("agrid20")
        .agg(F.bool_or(F.coalesce(F.col("_mail_ok"), F.lit(False))).alias("_has_email"))
    )
    places = (
        dim_geography_rows_df.where(F.col("City").isNotNull() & F.col("Zip").isNotNull())
        .select(F.col("City").alias("geo_city"), F.col("Zip").alias("geo_postal_code"))
        .distinct()
        .withColumn("_place_ok", F.lit(True))
    )
    per_activity = (
        geo_location.select("activity_id", "geo_city", "geo_postal_code")
        .join(places, ["geo_city", "geo_postal_code"], "left")
        .groupBy("activity_id")
        .agg(F.bool_or(F.coalesce(F.col("_place_ok"), F.lit(False))).alias("_has_geography"))
    )
    sources = (
        dim_source_rows_df.where(F.col("Domain").isNotNull() & F.col("Category").isNotNull())
        .select(F.col("Domain").alias("domain"), F.col("Category").alias("page_level_cat1"))
        .distinct()
        .withColumn("_source_ok", F.lit(True))
    )
    w = web_activity.select("activity_id", "agrid20", "domain", "page_level_cat1")
    flagged = w.join(per_consumer, ["agrid20"], "left")
    flagged = flagged.join(per_activity, "activity_id", "left")
    flagged = flagged.join(sources, ["domain", "page_level_cat1"], "left")
    reason = (
        F.when(F.col("_has_email").isNull(), F.lit("no_consumer"))
        .when(~F.col("_has_email"), F.lit("no_email"))
        .when(F.col("_has_geography").isNull(), F.lit("no_location"))
        .when(~F.col("_has_geography"), F.lit("no_geography"))
        .when(F.col("_source_ok").isNull(), F.lit("no_source"))
    )
    return flagged.select("activity_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def visits_lost_before_fact_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = {n: read_table(spark, sf_dir, n) for n in STAR_INPUTS}
    return visits_lost_before_fact(
        t["web_activity"],
        t["consumers"],
        dim_consumer_rows(t["consumers"], t["demographics"], t["interests"]),
        t["geo_location"],
        dim_geography_rows(t["geo_location"], t["web_activity"], t["addresses"]),
        dim_source_rows(t["web_activity"]),
    )


# --- DuckDB statements of the same results ------------------------------------------------------

DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(activity_timestamp, '%Y%m%d') AS INTEGER) AS Date_ID,
       CAST(activity_timestamp AS DATE) AS Full_Date, CAST(year(activity_timestamp) AS INTEGER) AS Year,
       CAST(month(activity_timestamp) AS INTEGER) AS Month, CAST(quarter(activity_timestamp) AS INTEGER) AS Quarter,
       CAST(dayofweek(activity_timestamp) AS INTEGER) AS DayOfWeek
FROM web_activity
"""

DIM_CONSUMER_ROWS_SQL = """
SELECT DISTINCT c.first_name AS FirstName, c.last_name AS LastName, c.email AS Email,
       d.estimated_income_code AS Income_Code, d.marital_status AS MaritalStatus,
       CASE WHEN i.il_veterans THEN 'Y' ELSE 'N' END AS Is_Veteran
FROM consumers c LEFT JOIN demographics d ON c.agrid20 = d.agrid20
LEFT JOIN interests i ON c.agrid20 = i.agrid20
"""

DIM_GEOGRAPHY_ROWS_SQL = """
SELECT DISTINCT g.geo_city AS City, a.state AS State, g.geo_postal_code AS Zip,
       CAST(g.geo_lat AS DOUBLE) AS Latitude, CAST(g.geo_long AS DOUBLE) AS Longitude
FROM geo_location g JOIN web_activity w ON g.activity_id = w.activity_id
JOIN addresses a ON w.agrid20 = a.agrid20
"""

DIM_SOURCE_ROWS_SQL = "SELECT DISTINCT domain AS Domain, page_level_cat1 AS Category FROM web_activity"


def _keyed(rows_sql: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, * FROM ({rows_sql})"


# Dimensions with the keys this module assigns: ascending order of all columns, NULLs last.
DIM_CONSUMER_SQL = _keyed(DIM_CONSUMER_ROWS_SQL, "Consumer_ID",
                          ["FirstName", "LastName", "Email", "Income_Code", "MaritalStatus", "Is_Veteran"])
DIM_GEOGRAPHY_SQL = _keyed(DIM_GEOGRAPHY_ROWS_SQL, "Geo_ID", ["City", "State", "Zip", "Latitude", "Longitude"])
DIM_SOURCE_SQL = _keyed(DIM_SOURCE_ROWS_SQL, "Source_ID", ["Domain", "Category"])

DENSE_SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY domain ASC NULLS LAST, category ASC NULLS LAST) AS BIGINT) AS source_key,
       domain, category
FROM (SELECT DISTINCT domain, page_level_cat1 AS category FROM web_activity)
"""

# Fact rows without their ids and ranks, plus the consumer id each is ranked under.
FACT_ROWS_SQL = f"""
SELECT w.agrid20, dc.Consumer_ID, dg.Geo_ID, ds.Source_ID, CAST(p.purchase_price AS DOUBLE) AS Purchase_Price,
       w.activity_timestamp AS Visit_Timestamp
FROM web_activity w
JOIN consumers c ON w.agrid20 = c.agrid20
JOIN ({DIM_CONSUMER_SQL}) dc ON c.email = dc.Email
JOIN geo_location g ON w.activity_id = g.activity_id
JOIN ({DIM_GEOGRAPHY_SQL}) dg ON g.geo_city = dg.City AND g.geo_postal_code = dg.Zip
JOIN ({DIM_SOURCE_SQL}) ds ON w.domain = ds.Domain AND w.page_level_cat1 = ds.Category
LEFT JOIN properties p ON w.agrid20 = p.agrid20
"""

STAR_VISITS_BY_STATE_SQL = f"""
SELECT dg.State, count(*) AS fact_rows FROM ({FACT_ROWS_SQL}) f
JOIN ({DIM_GEOGRAPHY_SQL}) dg ON f.Geo_ID = dg.Geo_ID GROUP BY 1
"""

STAR_VISITS_BY_INCOME_CODE_SQL = f"""
SELECT dc.Income_Code, count(*) AS fact_rows FROM ({FACT_ROWS_SQL}) f
JOIN ({DIM_CONSUMER_SQL}) dc ON f.Consumer_ID = dc.Consumer_ID GROUP BY 1
"""

STAR_VISITS_BY_CATEGORY_SQL = f"""
SELECT ds.Category, count(*) AS fact_rows FROM ({FACT_ROWS_SQL}) f
JOIN ({DIM_SOURCE_SQL}) ds ON f.Source_ID = ds.Source_ID GROUP BY 1
"""

STAR_SCHEMA_COUNTS_SQL = f"""
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM ({DIM_DATE_SQL})) AS row_count
UNION ALL SELECT 'dim_consumer', (SELECT count(*) FROM ({DIM_CONSUMER_ROWS_SQL}))
UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM ({DIM_GEOGRAPHY_ROWS_SQL}))
UNION ALL SELECT 'dim_source', (SELECT count(*) FROM ({DIM_SOURCE_ROWS_SQL}))
UNION ALL SELECT 'fact_marketing', (SELECT count(*) FROM ({FACT_ROWS_SQL}))
"""

GEOGRAPHY_LOOKUP_FANOUT_SQL = f"""
SELECT City, Zip, count(*) AS dim_rows FROM ({DIM_GEOGRAPHY_ROWS_SQL})
WHERE City IS NOT NULL AND Zip IS NOT NULL GROUP BY City, Zip HAVING count(*) > 1
"""

VISITS_LOST_BEFORE_FACT_SQL = f"""
WITH dc AS ({DIM_CONSUMER_ROWS_SQL}), dg AS ({DIM_GEOGRAPHY_ROWS_SQL}), ds AS ({DIM_SOURCE_ROWS_SQL}),
flags AS (
  SELECT w.activity_id,
    EXISTS (SELECT 1 FROM consumers c WHERE c.agrid20 = w.agrid20) AS has_consumer,
    EXISTS (SELECT 1 FROM consumers c JOIN dc ON c.email = dc.Email WHERE c.agrid20 = w.agrid20) AS has_email,
    EXISTS (SELECT 1 FROM geo_location g WHERE g.activity_id = w.activity_id) AS has_location,
    EXISTS (SELECT 1 FROM geo_location g JOIN dg ON g.geo_city = dg.City AND g.geo_postal_code = dg.Zip
            WHERE g.activity_id = w.activity_id) AS has_geography,
    EXISTS (SELECT 1 FROM ds WHERE ds.Domain = w.domain AND ds.Category = w.page_level_cat1) AS has_source
  FROM web_activity w)
SELECT activity_id,
  CASE WHEN NOT has_consumer THEN 'no_consumer' WHEN NOT has_email THEN 'no_email'
       WHEN NOT has_location THEN 'no_location' WHEN NOT has_geography THEN 'no_geography'
       WHEN NOT has_source THEN 'no_source' END AS reason
FROM flags
WHERE NOT (has_consumer AND has_email AND has_location AND has_geography AND has_source)
"""
