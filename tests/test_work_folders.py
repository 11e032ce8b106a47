"""Jobs that keep tables in a work folder: a second run adds nothing."""

from __future__ import annotations

import os

import pytest

from rollcall.__main__ import main
from rollcall.plans import capture_jobs, legacy_jobs, store_jobs
from rollcall.plans import store_updates as su

JOBS = {
    capture_jobs.skip_log_sink: ["skips"],
    capture_jobs.capture_merge_run: ["store", "skips"],
    legacy_jobs.import_legacy_sheet: ["store"],
    store_jobs.gpa_validation: ["quarantined_scores"],
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_second_run_adds_nothing(spark, tables_root, scratch, job):
    def held():
        return [spark.read.format("text" if name == "skips" else "parquet").load(f"{scratch}/{name}").count() for name in JOBS[job]]

    folder = f"{tables_root}/sf0.001"
    plain = job(spark, folder)
    kept = job(spark, folder, work=scratch)
    assert kept.count() == plain.count() and kept.columns == plain.columns
    before = held()
    job(spark, folder, work=scratch)
    assert held() == before and sum(before)


def test_report_has_wide_results(spark, tables_root, scratch):
    assert main(["build_report", f"{tables_root}/sf0.001", "--work", scratch, "--show", "1"]) == 0
    cohort = next(os.scandir(f"{scratch}/report/results_wide")).path
    wide = spark.read.parquet(next(os.scandir(cohort)).path)
    assert wide.count() and "sgpa" in wide.columns


def test_skip_log_keeps_rolls_as_they_are(spark, scratch):
    rolls = [" R1 ", "\tR2", "", None, 'R"3', "R4"]
    lines = spark.createDataFrame([(1, "B.Tech", "7", roll, "No result found on portal") for roll in rolls], "run_id long, course_type string, semester string, roll_no string, reason string")
    assert su.log_skips(lines, f"{scratch}/skips") == len(rolls)
    assert {r["roll_no"] for r in su.read_skip_log(spark, f"{scratch}/skips").collect()} == set(rolls)
    assert su.log_skips(lines, f"{scratch}/skips") == 0
