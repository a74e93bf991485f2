"""Normalisation: split the wide staged rows into the eight entity tables.

Each ``load_*`` function is a pure ``DataFrame -> DataFrame`` transformation of the staged source;
the ``*_job`` functions read a source folder, write the table with its declared types (failing on
over-long values) and return what was written.

Deduplication is over the whole converted row (``DISTINCT``), never over the declared key: an id
seen with two spellings keeps both versions. ``distinct`` aggregates partially inside every task
before the shuffle, so even a group of identical copies holding a large share of the source is
reduced early. Visits are never deduplicated; locations are re-attached to visits by
(consumer, device, minute) and multiply when several visits share those.

The ``*_SQL`` constants state the same results in DuckDB SQL over the source table and are used
as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import (
    code_text,
    flag_true,
    lenient_date,
    packed_date,
    parse_visit_time,
    round_decimal,
    round_half_away_int,
)
from starloom.operators.keys import ordered_dense_keys, with_unique_ids
from starloom.operators.skew import join_shared
from starloom.plans.common import finish_run, run_concurrently, table_counts, target_layer
from starloom.sources.tables import Layer, read_source


def _t(df: DataFrame, name: str):
    return df.schema[name].dataType


def load_consumers(stg: DataFrame) -> DataFrame:
    """Distinct identity versions: (agrid20, agrid15, names, e-mail and its two digests)."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"),
        F.col("AGRID15").alias("agrid15"),
        F.col("FIRST_NAME").alias("first_name"),
        F.col("LAST_NAME").alias("last_name"),
        F.col("EMAIL").alias("email"),
        F.col("MD5_EMAIL").alias("md5_email"),
        F.col("SHA256_EMAIL").alias("sha256_email"),
    ).distinct()


def load_devices(stg: DataFrame) -> DataFrame:
    """Distinct (device id, reported type) for rows with a device; a device may have several types."""
    return stg.where(F.col("DEVICEID").isNotNull()).select(
        F.col("DEVICEID").alias("device_id"), F.col("DEVICETYPE").alias("device_type")
    ).distinct()


def address_rows(stg: DataFrame) -> DataFrame:
    """Distinct converted home-address versions, before ids are given."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"),
        F.col("ADDRESS").alias("street_address"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("ZIP").alias("zip"),
        code_text(F.col("ZIP4"), _t(stg, "ZIP4")).alias("zip4"),
        code_text(F.col("BARCODE"), _t(stg, "BARCODE")).alias("barcode"),
        code_text(F.col("DPV"), _t(stg, "DPV")).alias("dpv"),
        lenient_date(F.col("LOAD_DATE")).alias("load_date"),
        lenient_date(F.col("UPDATE_DATE")).alias("update_date"),
        lenient_date(F.col("NCOA_DATE")).alias("ncoa_date"),
    ).distinct()


def load_addresses(stg: DataFrame) -> DataFrame:
    """Address versions with codes as text, lenient dates and ``address_id`` 1..N.

    Ids follow the ascending order of all columns (NULLs last), so a reload of the same source
    gives every address the same id.
    """
    rows = address_rows(stg)
    return ordered_dense_keys(rows, "address_id", rows.columns)


def load_demographics(stg: DataFrame) -> DataFrame:
    """Distinct demographic versions; length of residence rounded to whole years."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"),
        F.col("DEMO_ESTIMATEDINCOMECODE").alias("estimated_income_code"),
        F.col("DEMO_HOMEOWNERPROBABILITYMODEL").alias("homeowner_probability"),
        round_half_away_int(F.col("DEMO_LENGTHOFRESIDENCE")).alias("length_of_residence"),
        F.col("DEMO_PRESENCEOFCHILDREN").alias("presence_of_children"),
        F.col("DEMO_PERSONMARITALSTATUS").alias("marital_status"),
    ).distinct()


def load_properties(stg: DataFrame) -> DataFrame:
    """Distinct property versions: packed start date parsed, price to two decimals, counts as ints."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"),
        packed_date(F.col("PROP_OWNERSHIP_START_DATE")).alias("ownership_start_date"),
        round_decimal(F.col("PROP_PURCHASE_PRICE"), 15, 2).alias("purchase_price"),
        F.col("PROP_RESIDENTIAL_PROPS_OWNED").cast("int").alias("residential_props_owned"),
        F.col("PROP_COMMERCIAL_PROPS_OWNED").cast("int").alias("commercial_props_owned"),
    ).distinct()


INTEREST_FLAGS = [
    ("IL_VIN", "il_vin"),
    ("IL_VETERANS", "il_veterans"),
    ("IL_VOTERS", "il_voters"),
    ("IL_LANDLINE", "il_landline"),
    ("IL_CELL_PHONE", "il_cell_phone"),
]


def load_interests(stg: DataFrame) -> DataFrame:
    """Distinct list-membership flag sets; a flag is true only for the value 1."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"), *[flag_true(F.col(s)).alias(t) for s, t in INTEREST_FLAGS]
    ).distinct()


def visit_rows(stg: DataFrame) -> DataFrame:
    """One visit per staged row (no filter, no dedup) with its parsed time, before ids are given."""
    return stg.select(
        F.col("AGRID20").alias("agrid20"),
        F.col("DEVICEID").alias("device_id"),
        parse_visit_time(F.col("DATETIME")).alias("activity_timestamp"),
        F.col("DOMAIN").alias("domain"),
        F.col("PAGE").alias("page"),
        F.col("QUERY").alias("query_string"),
        F.col("IPADDRESS").alias("ip_address"),
        F.col("PAGELEVELCATEGORY1").alias("page_level_cat1"),
        F.col("PAGELEVELCATEGORY2").alias("page_level_cat2"),
    )


def load_web_activity(stg: DataFrame) -> DataFrame:
    """Visits with a distinct ``activity_id`` each, assigned in the same pass."""
    return with_unique_ids(visit_rows(stg), "activity_id")


def load_geo_location(stg: DataFrame, web_activity: DataFrame) -> DataFrame:
    """Attach each visit's place to the activity ids of the visits it re-matches.

    Staged rows and visits are matched on (consumer, device, parsed minute), all non-NULL; k staged
    rows sharing those give k*k locations, as the matching is by value and not by row.
    """
    t = _t(stg, "GEOPOSTALCODE")
    s = stg.select(
        F.col("AGRID20").alias("agrid20"),
        F.col("DEVICEID").alias("device_id"),
        parse_visit_time(F.col("DATETIME")).alias("activity_timestamp"),
        F.col("GEOCITY").alias("geo_city"),
        code_text(F.col("GEOPOSTALCODE"), t).alias("geo_postal_code"),
        round_decimal(F.col("GEOLAT"), 10, 8).alias("geo_lat"),
        round_decimal(F.col("GEOLONG"), 11, 8).alias("geo_long"),
    )
    keys = ["agrid20", "device_id", "activity_timestamp"]
    w = web_activity.select("activity_id", *keys)
    not_null = F.col("agrid20").isNotNull() & F.col("device_id").isNotNull() & F.col("activity_timestamp").isNotNull()
    matched = join_shared(w.where(not_null), s.where(not_null), keys)
    located = matched.select("activity_id", "geo_city", "geo_postal_code", "geo_lat", "geo_long")
    return with_unique_ids(located, "geo_id")


# --- jobs over a source folder ------------------------------------------------------------------

LOADERS = {
    "consumers": (load_consumers, schemas.CONSUMERS),
    "devices": (load_devices, schemas.DEVICES),
    "addresses": (load_addresses, schemas.ADDRESSES),
    "demographics": (load_demographics, schemas.DEMOGRAPHICS),
    "properties": (load_properties, schemas.PROPERTIES),
    "interests": (load_interests, schemas.INTERESTS),
}


def write_normalised_layer(stg: DataFrame, layer: Layer) -> list[str]:
    """Write all eight normalised tables from staged rows, parents first; returns the table names.

    Visits are written and read back before locations are attached, so the activity ids that
    locations point at are the stored ones.
    """
    spark = stg.sparkSession
    tasks = {name: (lambda fn=fn, table=table: layer.write(fn(stg), table)) for name, (fn, table) in LOADERS.items()}
    tasks["web_activity"] = lambda: layer.write(load_web_activity(stg), schemas.WEB_ACTIVITY)
    run_concurrently(tasks)
    layer.write(load_geo_location(stg, layer.read(spark, "web_activity")), schemas.GEO_LOCATION)
    return [t.name for t in schemas.NORMALISED_TABLES]


def _single_load_job(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    fn, table = LOADERS[name]
    layer = target_layer(spark, sf_dir, f"load-{name}")
    out = layer.write(fn(read_source(spark, sf_dir)), table)
    finish_run(spark, layer)
    return out


def load_consumers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the consumers table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "consumers")


def load_devices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the devices table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "devices")


def load_addresses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the addresses table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "addresses")


def load_demographics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the demographics table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "demographics")


def load_properties_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the properties table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "properties")


def load_interests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the interests table from the source in ``sf_dir`` and return it."""
    return _single_load_job(spark, sf_dir, "interests")


def load_web_activity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the web_activity table from the source in ``sf_dir`` and return it."""
    layer = target_layer(spark, sf_dir, "load-web_activity")
    out = layer.write(load_web_activity(read_source(spark, sf_dir)), schemas.WEB_ACTIVITY)
    finish_run(spark, layer)
    return out


def load_geo_location_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write web_activity and then geo_location from the source in ``sf_dir``; return geo_location."""
    layer = target_layer(spark, sf_dir, "load-geo_location")
    src = read_source(spark, sf_dir)
    layer.write(load_web_activity(src), schemas.WEB_ACTIVITY)
    out = layer.write(load_geo_location(src, layer.read(spark, "web_activity")), schemas.GEO_LOCATION)
    finish_run(spark, layer)
    return out


def normalised_layer_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all eight normalised tables from the source in ``sf_dir``; return their row counts."""
    layer = target_layer(spark, sf_dir, "normalised")
    names = write_normalised_layer(read_source(spark, sf_dir), layer)
    finish_run(spark, layer)
    return table_counts(spark, layer, names)


# --- DuckDB statements of the same results ------------------------------------------------------

# Visit time text to a timestamp: trimmed, month/day/year hour:minute, nothing else.
VISIT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), "
    r"'\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}') "
    r"THEN try_strptime(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), '%m/%d/%Y %H:%M') END"
)

# Free-text date: ISO, US slashes or day-month abbreviation-year; anything else NULL.
LENIENT_DATE_SQL = (
    "CAST(coalesce("
    "try_strptime(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%d'), "
    "try_strptime(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), '%m/%d/%Y'), "
    "try_strptime(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), '%d-%b-%Y')) AS DATE)"
)

# Packed yyyymmdd number to a date.
PACKED_DATE_SQL = "CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE)"

LOAD_CONSUMERS_SQL = """
SELECT DISTINCT AGRID20 AS agrid20, AGRID15 AS agrid15, FIRST_NAME AS first_name,
       LAST_NAME AS last_name, EMAIL AS email, MD5_EMAIL AS md5_email, SHA256_EMAIL AS sha256_email
FROM auto_marketing
"""

LOAD_DEVICES_SQL = """
SELECT DISTINCT DEVICEID AS device_id, DEVICETYPE AS device_type
FROM auto_marketing WHERE DEVICEID IS NOT NULL
"""

LOAD_DEMOGRAPHICS_SQL = """
SELECT DISTINCT AGRID20 AS agrid20, DEMO_ESTIMATEDINCOMECODE AS estimated_income_code,
       DEMO_HOMEOWNERPROBABILITYMODEL AS homeowner_probability,
       CAST(round(DEMO_LENGTHOFRESIDENCE) AS INTEGER) AS length_of_residence,
       DEMO_PRESENCEOFCHILDREN AS presence_of_children, DEMO_PERSONMARITALSTATUS AS marital_status
FROM auto_marketing
"""

LOAD_PROPERTIES_SQL = f"""
SELECT DISTINCT AGRID20 AS agrid20,
       {PACKED_DATE_SQL.format(c="PROP_OWNERSHIP_START_DATE")} AS ownership_start_date,
       CAST(PROP_PURCHASE_PRICE AS DECIMAL(15,2)) AS purchase_price,
       CAST(PROP_RESIDENTIAL_PROPS_OWNED AS INTEGER) AS residential_props_owned,
       CAST(PROP_COMMERCIAL_PROPS_OWNED AS INTEGER) AS commercial_props_owned
FROM auto_marketing
"""

LOAD_INTERESTS_SQL = """
SELECT DISTINCT AGRID20 AS agrid20,
       coalesce(IL_VIN = 1, false) AS il_vin, coalesce(IL_VETERANS = 1, false) AS il_veterans,
       coalesce(IL_VOTERS = 1, false) AS il_voters, coalesce(IL_LANDLINE = 1, false) AS il_landline,
       coalesce(IL_CELL_PHONE = 1, false) AS il_cell_phone
FROM auto_marketing
"""

# Address versions without their ids (the ids are open).
ADDRESS_ROWS_SQL = f"""
SELECT DISTINCT AGRID20 AS agrid20, ADDRESS AS street_address, CITY AS city, STATE AS state,
       ZIP AS zip, CAST(ZIP4 AS VARCHAR) AS zip4, CAST(BARCODE AS VARCHAR) AS barcode,
       CAST(DPV AS VARCHAR) AS dpv,
       {LENIENT_DATE_SQL.format(c="LOAD_DATE")} AS load_date,
       {LENIENT_DATE_SQL.format(c="UPDATE_DATE")} AS update_date,
       {LENIENT_DATE_SQL.format(c="NCOA_DATE")} AS ncoa_date
FROM auto_marketing
"""

# Address versions with the ids this module gives them: ascending order of all columns.
LOAD_ADDRESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY agrid20 NULLS LAST, street_address NULLS LAST, city NULLS LAST,
         state NULLS LAST, zip NULLS LAST, zip4 NULLS LAST, barcode NULLS LAST, dpv NULLS LAST,
         load_date NULLS LAST, update_date NULLS LAST, ncoa_date NULLS LAST) AS BIGINT) AS address_id, *
FROM ({ADDRESS_ROWS_SQL})
"""

# Visits without their ids.
VISIT_ROWS_SQL = f"""
SELECT AGRID20 AS agrid20, DEVICEID AS device_id,
       {VISIT_TIME_SQL.format(c="DATETIME")} AS activity_timestamp,
       DOMAIN AS domain, PAGE AS page, QUERY AS query_string, IPADDRESS AS ip_address,
       PAGELEVELCATEGORY1 AS page_level_cat1, PAGELEVELCATEGORY2 AS page_level_cat2
FROM auto_marketing
"""

# Row counts of the eight tables a normalised load writes from the source.
NORMALISED_LAYER_COUNTS_SQL = f"""
WITH s AS (SELECT *, {VISIT_TIME_SQL.format(c="DATETIME")} AS ts FROM auto_marketing),
geo AS (
  SELECT count(*) AS n FROM s a JOIN s b
    ON a.AGRID20 = b.AGRID20 AND a.DEVICEID = b.DEVICEID AND a.ts = b.ts
)
SELECT 'consumers' AS table_name, (SELECT count(*) FROM ({LOAD_CONSUMERS_SQL})) AS row_count
UNION ALL SELECT 'devices', (SELECT count(*) FROM ({LOAD_DEVICES_SQL}))
UNION ALL SELECT 'addresses', (SELECT count(*) FROM ({ADDRESS_ROWS_SQL}))
UNION ALL SELECT 'demographics', (SELECT count(*) FROM ({LOAD_DEMOGRAPHICS_SQL}))
UNION ALL SELECT 'properties', (SELECT count(*) FROM ({LOAD_PROPERTIES_SQL}))
UNION ALL SELECT 'interests', (SELECT count(*) FROM ({LOAD_INTERESTS_SQL}))
UNION ALL SELECT 'web_activity', (SELECT count(*) FROM auto_marketing)
UNION ALL SELECT 'geo_location', (SELECT n FROM geo)
"""
