"""Journey queries against DuckDB window statements, with hot consumers split over many buckets."""

from __future__ import annotations

import pytest

from starloom.operators import skew
from starloom.plans import journeys as J
from tests.conftest import assert_same_rows

CASES = [
    (J.consumer_visit_rank_job, J.CONSUMER_VISIT_RANK_SQL),
    (J.consumer_visit_sessions_job, J.CONSUMER_VISIT_SESSIONS_SQL),
    (J.late_visit_detection_job, J.LATE_VISIT_DETECTION_SQL),
    (J.consumer_session_summary_job, J.CONSUMER_SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("buckets", [None, 13])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, job, sql, buckets, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", buckets)
    assert_same_rows(job(spark, sf), duck, sql)
