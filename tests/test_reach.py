"""Exact reach from the stored summary."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import reach as R
from starloom.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_counts_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_same_rows(R.audience_reach_by_range_job(spark, path), duck_for(path), R.AUDIENCE_REACH_BY_RANGE_SQL)


def test_any_range_and_domains(spark, small):
    visits = read_table(spark, small, "web_activity")
    summary = R.reach_summary(visits).checkpoint()
    rows = [(r.agrid20, r.domain, r.activity_timestamp.date()) for r in visits.dropna(subset=["agrid20", "domain", "activity_timestamp"]).collect()]
    names = sorted({d for _, d, _ in rows})
    for first, last in [(dt.date(2024, 9, 1), dt.date(2024, 10, 15)), (dt.date(2025, 1, 1), dt.date(2025, 1, 2)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1))]:
        for domains in (None, names[:5], ["none"]):
            want = {a for a, d, t in rows if first <= t <= last and (domains is None or d in domains)}
            assert R.reach(summary, first, last, domains) == len(want)
