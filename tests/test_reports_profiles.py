"""Reports, audits and profiles against their DuckDB statements, plus ordering and plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import profiles as P
from starloom.plans import reports as R
from starloom.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (R.income_distribution_job, R.INCOME_DISTRIBUTION_SQL),
    (R.monthly_visits_job, R.MONTHLY_VISITS_SQL),
    (R.device_brand_visits_job, R.DEVICE_BRAND_VISITS_SQL),
    (R.monthly_visits_by_device_brand_job, R.MONTHLY_VISITS_BY_DEVICE_BRAND_SQL),
    (R.top_states_job, R.TOP_STATES_SQL),
    (R.top_cities_job, R.TOP_CITIES_SQL),
    (R.top_domains_job, R.TOP_DOMAINS_SQL),
    (R.top_consumers_by_visits_job, R.TOP_CONSUMERS_BY_VISITS_SQL),
    (R.visits_by_weekday_job, R.VISITS_BY_WEEKDAY_SQL),
    (R.visits_by_quarter_job, R.VISITS_BY_QUARTER_SQL),
    (R.daily_visits_by_date_key_job, R.DAILY_VISITS_BY_DATE_KEY_SQL),
    (R.income_by_state_job, R.INCOME_BY_STATE_SQL),
    (R.veteran_visits_by_month_job, R.VETERAN_VISITS_BY_MONTH_SQL),
    (R.report_refresh_job, R.REPORT_REFRESH_SQL),
    (R.monthly_visits_by_category_job, R.MONTHLY_VISITS_BY_CATEGORY_SQL),
    (R.visits_by_category_and_state_job, R.VISITS_BY_CATEGORY_AND_STATE_SQL),
    (R.consumer_value_bands_job, R.CONSUMER_VALUE_BANDS_SQL),
    (P.shared_devices_job, P.SHARED_DEVICES_SQL),
    (P.audit_primary_keys_job, P.AUDIT_PRIMARY_KEYS_SQL),
    (P.audit_foreign_keys_job, P.AUDIT_FOREIGN_KEYS_SQL),
    (P.key_audit_suite_job, P.KEY_AUDIT_SUITE_SQL),
    (P.consumer_version_conflicts_job, P.CONSUMER_VERSION_CONFLICTS_SQL),
    (P.device_type_conflicts_job, P.DEVICE_TYPE_CONFLICTS_SQL),
    (P.shared_email_groups_job, P.SHARED_EMAIL_GROUPS_SQL),
    (P.address_moves_job, P.ADDRESS_MOVES_SQL),
    (P.inactive_consumers_job, P.INACTIVE_CONSUMERS_SQL),
    (P.geo_fanout_profile_job, P.GEO_FANOUT_PROFILE_SQL),
    (P.first_visit_per_consumer_job, P.FIRST_VISIT_PER_CONSUMER_SQL),
    (P.source_duplicate_rows_job, P.SOURCE_DUPLICATE_ROWS_SQL),
    (P.source_date_parse_quality_job, P.SOURCE_DATE_PARSE_QUALITY_SQL),
    (P.typed_source_cleaning_job, P.TYPED_SOURCE_CLEANING_SQL),
    (P.visit_time_quarantine_job, P.VISIT_TIME_QUARANTINE_SQL),
    (P.declared_length_check_job, P.DECLARED_LENGTH_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


def test_ordered_reports_keep_their_order(spark, sf, duck):
    for job, sql in [(R.monthly_visits_job, R.MONTHLY_VISITS_SQL), (R.income_distribution_job, R.INCOME_DISTRIBUTION_SQL),
                     (R.visits_by_quarter_job, R.VISITS_BY_QUARTER_SQL)]:
        got = [tuple(r) for r in job(spark, sf).collect()]
        want = [tuple(r) for r in duck.sql(sql).fetchall()]
        assert [g[:1] for g in got] == [w[:1] for w in want]
    counts = [r["resident_count"] for r in R.top_states_job(spark, sf).collect()]
    assert counts == sorted(counts, reverse=True) and len(counts) == 10


def test_top_k_uses_take_ordered_and_no_python(spark, sf):
    plan = R.top_cities_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_monthly_counts_sum_to_rows(spark, sf):
    wa = read_table(spark, sf, "web_activity")
    total = R.monthly_visits(wa).agg(F.sum("total_visits")).first()[0]
    assert total == wa.count()


def test_preview_and_schema_check(spark, sf, duck):
    prev = P.source_preview_job(spark, sf)
    assert prev.count() == duck_rows(duck, P.SOURCE_PREVIEW_COUNT_SQL)[0][0]
    assert len(prev.columns) == 44
    src = read_table(spark, sf, "auto_marketing")
    # every previewed row occurs in the source at least as often (multiset difference is empty)
    assert prev.exceptAll(src).count() == 0
    check = {r["column_name"]: (r["present"], r["found_type"]) for r in P.source_schema_check_job(spark, sf).collect()}
    assert len(check) == 44 and all(v[0] for v in check.values())
    assert check["ZIP4"][1] == "bigint" and check["GEOLAT"][1] == "double"
    missing = P.staging.schema_check(spark, src.drop("GEOLAT"))
    assert missing.where(~F.col("present")).select("column_name").first()[0] == "GEOLAT"
