"""Invariants: results do not depend on the number of partitions, a repeated full refresh writes
identical dimensions, and no plan evaluates Python row by row."""

from __future__ import annotations

import pytest

from starloom.plans import journeys, pipeline, profiles, reports, star
from starloom.plans.common import latest_layer
from starloom.sources.tables import read_table
from tests.conftest import rows_of

JOBS = [star.dense_surrogate_keys_job, star.build_dim_geography_job, journeys.consumer_visit_rank_job,
        journeys.consumer_visit_sessions_job, reports.income_by_state_job, profiles.key_audit_suite_job]


@pytest.fixture
def partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partition_count_does_not_change_results(spark, sf, job, partitions):
    partitions(3)
    few = rows_of(job(spark, sf))
    partitions(17)
    many = rows_of(job(spark, sf))
    assert few == many


def test_repeated_refresh_gives_identical_dimensions(spark, small):
    pipeline.marketing_elt_full_refresh_job(spark, small)
    first_run = latest_layer(spark, small, "elt")
    first = {n: rows_of(first_run.read(spark, n)) for n in ("dim_consumer", "dim_geography", "dim_source", "addresses")}
    pipeline.marketing_elt_full_refresh_job(spark, small)
    second_run = latest_layer(spark, small, "elt")
    assert second_run.folder != first_run.folder  # the rerun became the current output
    second = {n: rows_of(second_run.read(spark, n)) for n in first}
    assert first == second


def test_no_python_evaluation_in_plans(spark, sf):
    wa = read_table(spark, sf, "web_activity")
    frames = [
        reports.monthly_visits(wa), reports.device_brand_visits(wa, read_table(spark, sf, "devices")),
        journeys.consumer_visit_rank(wa), journeys.late_visit_detection(wa),
        profiles.typed_source_cleaning(read_table(spark, sf, "auto_marketing")),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_library_never_overwrites_or_deletes_outputs():
    """Outputs are replaced by new run folders, never by overwriting or deleting files."""
    import pathlib

    import starloom

    root = pathlib.Path(starloom.__file__).parent
    for path in root.rglob("*.py"):
        text = path.read_text()
        assert 'mode("overwrite")' not in text and "partitionOverwriteMode" not in text, path
        assert "localCheckpoint" not in text, path
