"""The same DuckDB comparisons over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from starloom.plans import journeys as J
from starloom.plans import normalise as N
from starloom.plans import profiles as P
from starloom.plans import reports as R
from starloom.plans import star as S
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (N.load_consumers_job, N.LOAD_CONSUMERS_SQL),
    (N.load_addresses_job, N.LOAD_ADDRESSES_SQL),
    (N.load_properties_job, N.LOAD_PROPERTIES_SQL),
    (N.normalised_layer_load_job, N.NORMALISED_LAYER_COUNTS_SQL),
    (P.source_duplicate_rows_job, P.SOURCE_DUPLICATE_ROWS_SQL),
    (P.source_date_parse_quality_job, P.SOURCE_DATE_PARSE_QUALITY_SQL),
    (P.key_audit_suite_job, P.KEY_AUDIT_SUITE_SQL),
    (R.report_refresh_job, R.REPORT_REFRESH_SQL),
    (R.income_by_state_job, R.INCOME_BY_STATE_SQL),
    (J.consumer_visit_sessions_job, J.CONSUMER_VISIT_SESSIONS_SQL),
    (J.late_visit_detection_job, J.LATE_VISIT_DETECTION_SQL),
    (S.star_schema_load_job, S.STAR_SCHEMA_COUNTS_SQL),
    (S.star_visits_by_state_job, S.STAR_VISITS_BY_STATE_SQL),
    (S.visits_lost_before_fact_job, S.VISITS_LOST_BEFORE_FACT_SQL),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duck_for(odd)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, odd_duck, job, sql):
    assert_same_rows(job(spark, odd), odd_duck, sql)
