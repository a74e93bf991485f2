"""Adding a source snapshot to an existing layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.plans import delta as D
from starloom.sources.tables import Layer, read_source
from tests.conftest import assert_same_rows, duck_for, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_match_sql_and_a_rerun_adds_nothing(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    for _ in range(2):
        assert_same_rows(D.layer_delta_load_job(spark, path), duck_for(path), D.LAYER_DELTA_LOAD_SQL)


def test_a_stopped_load_is_finished_and_a_second_snapshot_goes_on(spark, small, tmp_path, monkeypatch):
    source = read_source(spark, small)

    def load(batch: str) -> dict[str, tuple[int, int]]:
        layer = D.GrowingLayer(spark, Layer(small), str(tmp_path), batch)
        return {r.table_name: (r.rows_before, r.rows_added) for r in D.add_snapshot(source, layer).collect()}

    with monkeypatch.context() as stopped:
        stopped.setattr(D.normalise, "load_geo_location", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load("first")
    first, second = load("first"), load("second")
    for name, (before, added) in first.items():
        again = added if name in ("web_activity", "geo_location") else 0
        assert second[name] == (before + added, again)
        key = schemas.ALL_TABLES[name].surrogate_key
        if key:
            ids = D.GrowingLayer(spark, Layer(small), str(tmp_path), "third").before(name).agg(F.count(key), F.count_distinct(key))
            assert rows_of(ids) == [(before + added + again,) * 2]
