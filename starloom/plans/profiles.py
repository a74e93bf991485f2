"""Data-quality profiles and key audits of the source and the normalised layer.

The layer's declared keys are not enforced, and the source is dirty by nature (repeat deliveries,
unparseable times, several versions of one consumer). These queries make that visible before it
inflates the star schema. All are grouped aggregations; joins happen only after both sides are
reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import code_text, lenient_date, packed_date, parse_visit_time, round_decimal
from starloom.functions import flag_true, round_half_away_int, row_digest, trim_space
from starloom.operators.audits import duplicate_keys, orphan_keys
from starloom.plans.common import finish_run, target_layer
from starloom.plans.normalise import LENIENT_DATE_SQL, PACKED_DATE_SQL, VISIT_TIME_SQL
from starloom.sources import staging
from starloom.sources.tables import read_source, read_table, select_source_columns

LAYER_PRIMARY_KEYS = [(t.name, t.primary_key) for t in schemas.NORMALISED_TABLES]
LAYER_FOREIGN_KEYS = [
    (t.name, col, parent, pcol) for t in schemas.NORMALISED_TABLES for col, parent, pcol in t.foreign_keys
]


def _layer(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, folder, t.name) for t in schemas.NORMALISED_TABLES}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, row_count, is_null) for repeated or NULL primary keys."""
    out = None
    for name, key in LAYER_PRIMARY_KEYS:
        part = duplicate_keys(tables[name], key).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, key_value, child_rows) for keys pointing at no parent row."""
    out = None
    for child, col, parent, pcol in LAYER_FOREIGN_KEYS:
        part = orphan_keys(tables[child], col, tables[parent], pcol).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "key_value", "child_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return primary_key_violations(tables).select("table_name", "key_value", "row_count")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return foreign_key_violations(tables)


def key_audit_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key violation as (table_name, violation, key_value, row_count)."""
    pk = primary_key_violations(tables).select(
        "table_name", F.when(F.col("is_null"), "null").otherwise("duplicate").alias("violation"),
        "key_value", "row_count",
    )
    fk = foreign_key_violations(tables).select(
        F.col("child_table").alias("table_name"), F.lit("orphan").alias("violation"), "key_value",
        F.col("child_rows").alias("row_count"),
    )
    return pk.unionByName(fk)


def consumer_version_conflicts(consumers: DataFrame) -> DataFrame:
    """Ids with several identity versions: row count and distinct non-NULL e-mails."""
    return (
        consumers.where(F.col("agrid20").isNotNull())
        .groupBy("agrid20")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("email").alias("emails"))
        .where(F.col("versions") > 1)
    )


def device_type_conflicts(devices: DataFrame) -> DataFrame:
    """Devices on several rows, and whether one of those rows has no type."""
    return (
        devices.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("type_rows"), F.bool_or(F.col("device_type").isNull()).alias("has_null_type"))
        .where(F.col("type_rows") > 1)
    )


def shared_email_groups(consumers: DataFrame) -> DataFrame:
    """E-mails held by at least two distinct consumer ids (exact text)."""
    return (
        consumers.where(F.col("email").isNotNull() & F.col("agrid20").isNotNull())
        .groupBy("email")
        .agg(F.countDistinct("agrid20").alias("consumer_ids"))
        .where(F.col("consumer_ids") >= 2)
    )


def address_moves(addresses: DataFrame) -> DataFrame:
    """Consumers with several address versions and the number of distinct states among them."""
    return (
        addresses.where(F.col("agrid20").isNotNull())
        .groupBy("agrid20")
        .agg(F.count(F.lit(1)).alias("address_versions"), F.countDistinct("state").alias("states"))
        .where(F.col("address_versions") > 1)
    )


def inactive_consumers(consumers: DataFrame, web_activity: DataFrame) -> DataFrame:
    """Consumer ids with no visit, with their version count.

    Visits are reduced to their distinct ids before the anti-join, so a busy consumer is one row.
    """
    seen = web_activity.where(F.col("agrid20").isNotNull()).select("agrid20").distinct()
    versions = consumers.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(F.count(F.lit(1)).alias("versions"))
    return versions.join(seen, "agrid20", "left_anti")


def shared_devices(web_activity: DataFrame) -> DataFrame:
    """Devices whose visits came from several consumer ids, with the number of ids and visits.

    Such devices link ids in identity resolution and credit one device's visits to several people.
    Visits are first reduced to distinct (device, id) pairs with their visit counts.
    """
    pairs = web_activity.where(F.col("device_id").isNotNull() & F.col("agrid20").isNotNull()).groupBy(
        "device_id", "agrid20"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("consumer_ids"), F.sum("_n").cast("long").alias("visits")
    ).where(F.col("consumer_ids") >= 2)


def geo_fanout_profile(geo_location: DataFrame) -> DataFrame:
    """Activities that got several locations when locations were re-attached."""
    return (
        geo_location.groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("geo_rows"))
        .where(F.col("geo_rows") > 1)
    )


def first_visit_per_consumer(web_activity: DataFrame) -> DataFrame:
    """First and last visit time and visit count per consumer id."""
    ts = F.col("activity_timestamp")
    return (
        web_activity.where(F.col("agrid20").isNotNull())
        .groupBy("agrid20")
        .agg(F.min(ts).alias("first_visit"), F.max(ts).alias("last_visit"), F.count(F.lit(1)).alias("visits"))
    )


# --- source profiles ----------------------------------------------------------------------------

SNAPSHOT_KEY_COLUMNS = ["AGRID20", "DEVICEID", "DATETIME", "DOMAIN", "PAGE"]


def source_duplicate_rows(source: DataFrame) -> DataFrame:
    """Full source rows delivered more than once, with their copy count.

    Rows are grouped by a 32-byte digest of all 44 columns, carrying only the five reported
    columns, so the shuffle moves digests instead of whole rows; partial aggregation collapses a
    group of copies inside each task however large it is.
    """
    src = select_source_columns(source)
    keyed = src.select(row_digest(src).alias("_row"), *SNAPSHOT_KEY_COLUMNS)
    counted = keyed.groupBy("_row").agg(
        *[F.any_value(c).alias(c) for c in SNAPSHOT_KEY_COLUMNS], F.count(F.lit(1)).alias("copies")
    )
    return counted.where(F.col("copies") > 1).select(*SNAPSHOT_KEY_COLUMNS, "copies")


DATE_CHECKS = [
    ("DATETIME", parse_visit_time),
    ("LOAD_DATE", lenient_date),
    ("UPDATE_DATE", lenient_date),
    ("NCOA_DATE", lenient_date),
    ("PROP_OWNERSHIP_START_DATE", packed_date),
]


def source_date_parse_quality(source: DataFrame) -> DataFrame:
    """Per date or time column: how many values are missing, parse, or fail to parse.

    One scan computes all fifteen counts; the result is unpivoted with ``stack``.
    """
    src = select_source_columns(source)
    aggs = []
    for name, parse in DATE_CHECKS:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c.isNotNull() & parse(c).isNotNull()).alias(f"{name}__parsed"),
            F.count_if(c.isNotNull() & parse(c).isNull()).alias(f"{name}__failed"),
        ]
    wide = src.agg(*aggs)
    items = [(n, o) for n, _ in DATE_CHECKS for o in ("null", "parsed", "failed")]
    stack = ", ".join(f"'{n}', '{o}', `{n}__{o}`" for n, o in items)
    long = wide.selectExpr(f"stack({len(items)}, {stack}) as (column_name, outcome, values_count)")
    return long.where(F.col("values_count") > 0).select("column_name", "outcome", F.col("values_count").cast("long"))


def typed_source_cleaning(source: DataFrame) -> DataFrame:
    """A typed view of every source row: parsed time and date, numeric conversions, veteran flag."""
    src = select_source_columns(source)
    return src.select(
        F.col("AGRID20").alias("agrid20"),
        parse_visit_time(F.col("DATETIME")).alias("visit_time"),
        lenient_date(F.col("LOAD_DATE")).alias("load_date"),
        code_text(F.col("ZIP4"), src.schema["ZIP4"].dataType).alias("zip4"),
        round_half_away_int(F.col("DEMO_LENGTHOFRESIDENCE")).alias("length_of_residence"),
        packed_date(F.col("PROP_OWNERSHIP_START_DATE")).alias("ownership_start_date"),
        round_decimal(F.col("PROP_PURCHASE_PRICE"), 15, 2).alias("purchase_price"),
        flag_true(F.col("IL_VETERANS")).alias("is_veteran"),
    )


def split_visit_times(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with a parsed time, quarantined rows with a reason) from one source scan each."""
    src = select_source_columns(source).withColumn("_visit_time", parse_visit_time(F.col("DATETIME")))
    clean = src.where(F.col("_visit_time").isNotNull()).drop("_visit_time")
    missing = F.col("DATETIME").isNull() | (trim_space(F.col("DATETIME")) == F.lit(""))
    bad = src.where(F.col("_visit_time").isNull()).select(
        "AGRID20", "DEVICEID", "DATETIME",
        F.when(missing, F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )
    return clean, bad


# --- jobs ---------------------------------------------------------------------------------------

def audit_primary_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit_primary_keys(_layer(spark, sf_dir))


def audit_foreign_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit_foreign_keys(_layer(spark, sf_dir))


def key_audit_suite_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return key_audit_suite(_layer(spark, sf_dir))


def consumer_version_conflicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_version_conflicts(read_table(spark, sf_dir, "consumers"))


def device_type_conflicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return device_type_conflicts(read_table(spark, sf_dir, "devices"))


def shared_email_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shared_email_groups(read_table(spark, sf_dir, "consumers"))


def address_moves_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return address_moves(read_table(spark, sf_dir, "addresses"))


def inactive_consumers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inactive_consumers(read_table(spark, sf_dir, "consumers"), read_table(spark, sf_dir, "web_activity"))


def shared_devices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shared_devices(read_table(spark, sf_dir, "web_activity"))


def geo_fanout_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geo_fanout_profile(read_table(spark, sf_dir, "geo_location"))


def first_visit_per_consumer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_visit_per_consumer(read_table(spark, sf_dir, "web_activity"))


def source_duplicate_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return source_duplicate_rows(read_source(spark, sf_dir))


def source_date_parse_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return source_date_parse_quality(read_source(spark, sf_dir))


def typed_source_cleaning_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return typed_source_cleaning(read_source(spark, sf_dir))


def visit_time_quarantine_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write clean and quarantined source rows apart; return the quarantined ones."""
    clean, bad = split_visit_times(read_source(spark, sf_dir))
    layer = target_layer(spark, sf_dir, "quarantine")
    layer.write(clean, name="clean_rows")
    out = layer.write(bad, name="quarantined_rows")
    finish_run(spark, layer)
    return out


def source_preview_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging.preview(read_table(spark, sf_dir, "auto_marketing"))


def source_schema_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging.schema_check(spark, read_table(spark, sf_dir, "auto_marketing"))


def declared_length_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging.length_violations(read_table(spark, sf_dir, "auto_marketing"))


# --- DuckDB statements of the same results ------------------------------------------------------

AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in LAYER_PRIMARY_KEYS
)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST(x.{col} AS VARCHAR) AS key_value, "
    f"count(*) AS child_rows FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}) GROUP BY x.{col}"
    for c, col, p, pc in LAYER_FOREIGN_KEYS
)

KEY_AUDIT_SUITE_SQL = f"""
SELECT table_name, CASE WHEN key_value IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
       key_value, row_count FROM ({AUDIT_PRIMARY_KEYS_SQL})
UNION ALL
SELECT child_table, 'orphan', key_value, child_rows FROM ({AUDIT_FOREIGN_KEYS_SQL})
"""

CONSUMER_VERSION_CONFLICTS_SQL = """
SELECT agrid20, count(*) AS versions, count(DISTINCT email) AS emails FROM consumers
WHERE agrid20 IS NOT NULL GROUP BY agrid20 HAVING count(*) > 1
"""

DEVICE_TYPE_CONFLICTS_SQL = """
SELECT device_id, count(*) AS type_rows, bool_or(device_type IS NULL) AS has_null_type FROM devices
WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1
"""

SHARED_EMAIL_GROUPS_SQL = """
SELECT email, count(DISTINCT agrid20) AS consumer_ids FROM consumers
WHERE email IS NOT NULL AND agrid20 IS NOT NULL GROUP BY email HAVING count(DISTINCT agrid20) >= 2
"""

ADDRESS_MOVES_SQL = """
SELECT agrid20, count(*) AS address_versions, count(DISTINCT state) AS states FROM addresses
WHERE agrid20 IS NOT NULL GROUP BY agrid20 HAVING count(*) > 1
"""

INACTIVE_CONSUMERS_SQL = """
SELECT agrid20, count(*) AS versions FROM consumers c
WHERE agrid20 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_activity w WHERE w.agrid20 = c.agrid20)
GROUP BY agrid20
"""

GEO_FANOUT_PROFILE_SQL = """
SELECT activity_id, count(*) AS geo_rows FROM geo_location GROUP BY activity_id HAVING count(*) > 1
"""

FIRST_VISIT_PER_CONSUMER_SQL = """
SELECT agrid20, min(activity_timestamp) AS first_visit, max(activity_timestamp) AS last_visit,
       count(*) AS visits
FROM web_activity WHERE agrid20 IS NOT NULL GROUP BY agrid20
"""

SOURCE_DUPLICATE_ROWS_SQL = """
SELECT AGRID20, DEVICEID, DATETIME, DOMAIN, PAGE, copies
FROM (SELECT *, count(*) AS copies FROM auto_marketing GROUP BY ALL) WHERE copies > 1
"""

TYPED_SOURCE_CLEANING_SQL = f"""
SELECT AGRID20 AS agrid20, {VISIT_TIME_SQL.format(c="DATETIME")} AS visit_time,
       {LENIENT_DATE_SQL.format(c="LOAD_DATE")} AS load_date, CAST(ZIP4 AS VARCHAR) AS zip4,
       CAST(round(DEMO_LENGTHOFRESIDENCE) AS INTEGER) AS length_of_residence,
       {PACKED_DATE_SQL.format(c="PROP_OWNERSHIP_START_DATE")} AS ownership_start_date,
       CAST(PROP_PURCHASE_PRICE AS DECIMAL(15,2)) AS purchase_price,
       coalesce(IL_VETERANS = 1, false) AS is_veteran
FROM auto_marketing
"""

VISIT_TIME_QUARANTINE_SQL = f"""
SELECT AGRID20, DEVICEID, DATETIME,
       CASE WHEN DATETIME IS NULL OR trim(DATETIME, ' ' || chr(9) || chr(13) || chr(10)) = ''
            THEN 'missing' ELSE 'unparseable' END AS reason
FROM auto_marketing WHERE ({VISIT_TIME_SQL.format(c="DATETIME")}) IS NULL
"""

SOURCE_DATE_PARSE_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, outcome, count(*) AS values_count FROM ("
    f"SELECT CASE WHEN {name} IS NULL THEN 'null' WHEN ({rule.format(c=name)}) IS NOT NULL THEN 'parsed' "
    f"ELSE 'failed' END AS outcome FROM auto_marketing) GROUP BY outcome"
    for name, rule in [
        ("DATETIME", VISIT_TIME_SQL),
        ("LOAD_DATE", LENIENT_DATE_SQL),
        ("UPDATE_DATE", LENIENT_DATE_SQL),
        ("NCOA_DATE", LENIENT_DATE_SQL),
        ("PROP_OWNERSHIP_START_DATE", PACKED_DATE_SQL),
    ]
)

DECLARED_LENGTH_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS too_long_rows, CAST(max(length(CAST({name} AS VARCHAR))) AS INTEGER) "
    f"AS longest FROM auto_marketing WHERE length(CAST({name} AS VARCHAR)) > {limit} HAVING count(*) > 0"
    for name, limit in schemas.SOURCE_LENGTH_LIMITS.items()
)

SOURCE_PREVIEW_COUNT_SQL = "SELECT least(100, count(*)) FROM auto_marketing"

SHARED_DEVICES_SQL = """
SELECT device_id, count(DISTINCT agrid20) AS consumer_ids, count(*) AS visits FROM web_activity
WHERE device_id IS NOT NULL AND agrid20 IS NOT NULL GROUP BY device_id HAVING count(DISTINCT agrid20) >= 2
"""
