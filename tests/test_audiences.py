"""Retention, shared audiences, late visits, the star's keys and reports on a named refresh."""

from __future__ import annotations

import pytest

from starloom.plans import audiences as A
from starloom.plans import pipeline, star
from starloom.sources import runs
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (A.visitor_retention_cohorts_job, A.VISITOR_RETENTION_COHORTS_SQL),
    (A.domain_audience_overlap_job, A.DOMAIN_AUDIENCE_OVERLAP_SQL),
    (A.late_rows_dropped_by_watermark_job, A.LATE_ROWS_DROPPED_BY_WATERMARK_SQL),
    (A.marketing_cube_job, A.MARKETING_CUBE_SQL),
])
def test_matches_sql(spark, sf, duck, job, sql):
    out = job(spark, sf)
    assert_same_rows(out, duck, sql)
    assert out.count() > 0


def test_star_keys(spark, small):
    rows = {(r.table_name, r.column_name): r for r in star.star_key_audit_job(spark, small).collect()}
    assert len(rows) == 6
    date = rows["dim_date", "Date_ID"]
    assert (date.null_rows, date.repeated_values, date.holds) == (1, 0, False) and rows["dim_date", "Full_Date"].holds
    assert all(r.holds and r.row_count > 0 for k, r in rows.items() if k[0] != "dim_date")


def test_reports_read_the_newest_finished_refresh(spark, small):
    rows = pipeline.named_run_reports_job(spark, small)
    source = spark.read.parquet(f"{small}/auto_marketing.parquet").count()
    assert rows.where("report = 'monthly_visits'").agg({"value": "sum"}).first()[0] == source
    assert len({r.report for r in rows.collect()}) == 5
    with pytest.raises(LookupError):
        pipeline.newest_refresh(spark, "never-run")
    unfinished = runs.new_run_folder(f"{pipeline.output_dir(spark)}/named/unfinished")
    spark.range(1).write.parquet(f"{unfinished}/staging.parquet")
    with pytest.raises(LookupError):
        pipeline.newest_refresh(spark, "unfinished")
