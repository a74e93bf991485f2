"""Category steps, implausible moves and profile history, with busy consumers split over many buckets."""

from __future__ import annotations

import pytest

from starloom.operators import skew
from starloom.plans import changes as C
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder, buckets", [("sf0.01", None), ("sf0.01", 13), ("odd", 13)])
@pytest.mark.parametrize("job, sql", [
    (C.journey_category_steps_job, C.JOURNEY_CATEGORY_STEPS_SQL),
    (C.implausible_travel_job, C.IMPLAUSIBLE_TRAVEL_SQL),
    (C.consumer_dimension_history_job, C.CONSUMER_DIMENSION_HISTORY_SQL),
])
def test_matches_sql(spark, data_dir, job, sql, folder, buckets, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", buckets)
    path = f"{data_dir}/{folder}"
    out = job(spark, path)
    assert_same_rows(out, duck_for(path), sql)
    assert out.count() > 0


@pytest.mark.parametrize("folder, buckets", [("sf0.01", None), ("sf0.01", 13), ("odd", 13)])
def test_historical_fact(spark, data_dir, folder, buckets, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", buckets)
    path = f"{data_dir}/{folder}"
    fact, con = C.build_historical_fact_job(spark, path), duck_for(path)
    con.execute(f"CREATE TABLE fact AS {C.HISTORICAL_FACT_SQL}")
    # Which visit of one minute comes first is open.
    assert_same_rows(fact.drop("User_Visit_Rank"), con, "SELECT * EXCLUDE (User_Visit_Rank) FROM fact")
    ranks = ["agrid20", "Visit_Timestamp", "User_Visit_Rank"]
    assert_same_rows(fact.select(*ranks), con, f"SELECT {', '.join(ranks)} FROM fact")
