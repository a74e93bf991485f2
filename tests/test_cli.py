"""The command-line entry lists every job and runs one."""

from __future__ import annotations

import os

from starloom.__main__ import available_jobs, main, run_job


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs()) and "marketing_elt_full_refresh" in listed and len(listed) > 70


def test_runs_a_report_into_a_new_folder(spark, small, tmp_path):
    out = os.path.join(tmp_path, "top_states")
    run_job(spark, "top_states", small, output=out)
    assert spark.read.parquet(out).count() > 0
