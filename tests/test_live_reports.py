"""Reports kept current from stored counts equal reports over the updated tables."""

from __future__ import annotations

import pytest

from starloom.plans import live_reports as V
from starloom.plans import reports as R
from starloom.plans.delta import GrowingLayer
from starloom.plans.normalise import visit_rows
from starloom.sources.tables import Layer, read_source
from tests.conftest import rows_of

REPORTS = [R.income_distribution, R.monthly_visits, R.device_brand_visits, R.top_states, R.top_cities]


def full(spark, layer: GrowingLayer, source, times: int):
    """All five reports over whole tables, with the visits of ``source`` added ``times`` times."""
    tables = {name: layer.before(name) for name in V.TABLES}
    visits = tables["web_activity"].drop("activity_id")
    for _ in range(times):
        visits = visits.unionByName(visit_rows(source))
    visits = visits.selectExpr("1L AS activity_id", "*")
    inputs = [(tables["demographics"],), (visits,), (visits, tables["devices"]), (tables["addresses"],), (tables["addresses"],)]
    return rows_of(R.report_union({f.__name__: f(*args) for f, args in zip(REPORTS, inputs, strict=True)}))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_full_count_after_each_snapshot(spark, data_dir, tmp_path, monkeypatch, folder):
    path = f"{data_dir}/{folder}"
    source = read_source(spark, path)

    def update(batch: str):
        return rows_of(V.reports_from_counts(V.update_counts(source, GrowingLayer(spark, Layer(path), f"{tmp_path}/added", batch), f"{tmp_path}/counts")))

    with monkeypatch.context() as stopped:  # a stop after two of three tables
        stopped.setitem(V.add_versions.__globals__["PROFILE_LOADS"], "addresses", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update("first")
    all_rows = GrowingLayer(spark, Layer(path), f"{tmp_path}/added", "none")
    for _ in range(2):  # applying it again counts nothing twice
        assert update("first") == full(spark, all_rows, source, 1)
    assert update("second") == full(spark, all_rows, source, 2)


def test_the_job_writes_its_reports(spark, small):
    first = rows_of(V.report_delta_refresh_job(spark, small))
    assert first == rows_of(V.report_delta_refresh_job(spark, small))
    assert {r[0] for r in first} == {f.__name__ for f in REPORTS}
