"""Scores of likely buyers: ranking quality on weeks that the model never saw, and odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans.propensity import CATEGORY, CUTOFF, DAYS, score_likely_buyers
from starloom.sources.tables import read_table

SCHEMA = "agrid20 string, activity_timestamp timestamp_ntz, page_level_cat1 string"


def scores(df):
    rows = score_likely_buyers(df).collect()
    assert len({r.agrid20 for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    return {r.agrid20: r.score for r in rows}


def test_buyers_rank_higher_and_later_visits_have_no_influence(spark, sf):
    visits = read_table(spark, sf, "web_activity")
    cutoff, end = (F.lit(CUTOFF + dt.timedelta(days=d)).cast("timestamp_ntz") for d in (0, DAYS))
    when = F.col("activity_timestamp")
    found = scores(visits)
    assert found == scores(visits.where(when < cutoff))
    assert set(found) == {r.agrid20 for r in visits.where(when < cutoff).dropna(subset="agrid20").select("agrid20").distinct().collect()}
    buyers = {r.agrid20 for r in visits.where((when >= cutoff) & (when < end) & (F.col("page_level_cat1") == CATEGORY)).collect()}
    a, b = ([s for c, s in found.items() if (c in buyers) == wanted] for wanted in (True, False))
    assert sum((x > y) + (x == y) / 2 for x in a for y in b) >= 0.7 * len(a) * len(b) > 0


def test_periods_with_one_outcome_only(spark):
    day = CUTOFF - dt.timedelta(days=40)
    rows = [("a", day, "News"), ("b", day, None), (None, day, CATEGORY), ("c", None, CATEGORY), ("d", CUTOFF, CATEGORY)]  # made up
    assert scores(spark.createDataFrame(rows, SCHEMA)) == {"a": 0.0, "b": 0.0}
    assert scores(spark.createDataFrame([], SCHEMA)) == {}
