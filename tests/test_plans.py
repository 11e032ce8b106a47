"""Physical-plan guards for the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from rollcall.operators import store as st
from rollcall.plans import capture_jobs as cj
from rollcall.plans import legacy_jobs as lj
from rollcall.plans import run_jobs as rj
from rollcall.plans import store_jobs as sj
from rollcall.sources.schemas import CAPTURES

BATCH_JOBS = [
    sj.rank_by_sgpa, sj.sort_by_sgpa, sj.top_ranked, sj.college_toppers, sj.batch_summary, sj.subject_pass_fail,
    sj.backlog_list, sj.cohort_dashboard, sj.student_semester_history, sj.store_conflicts, sj.build_report,
    cj.page_outcome, cj.attempt_resolution, cj.capture_merge_run, cj.parse_results, cj.most_retried_keys,
    rj.build_worklist, rj.run_progress, rj.skip_reasons, rj.pending_keys, lj.import_legacy_sheet,
]


def plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture()
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_cartesian_or_nested_loop_join(spark, folder, job):
    p = plan(spark, job(spark, folder))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


@pytest.mark.parametrize("job", [cj.page_outcome, cj.attempt_resolution, cj.capture_merge_run, cj.parse_results,
                                 rj.run_progress, rj.skip_reasons], ids=lambda f: f.__name__)
def test_pages_are_tokenised_once(spark, folder, job):
    assert plan(spark, job(spark, folder)).count("ArrowEvalPython (") == 1


@pytest.mark.parametrize("job", [cj.grade_map, cj.grade_pick, cj.html_field_by_id], ids=lambda f: f.__name__)
def test_pages_of_one_row_group_reach_all_cores(spark, scratch, job):
    """The file has more splits than there are cores, but one row group: a single task reads all of it."""
    pages = [(n, 1, None, "B", "1", f"R{n}", None, f"<p>made up {n}</p>") for n in range(1000)]
    spark.createDataFrame(pages, CAPTURES).coalesce(1).write.parquet(f"{scratch}/captures.parquet")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        p = plan(spark, job(spark, scratch))
    finally:
        spark.conf.set(name, before)
    steps = re.findall(r"^\(\d+\) (ArrowEvalPython|Exchange|Scan)", p, re.M)
    assert steps[:3] == ["Scan", "Exchange", "ArrowEvalPython"]


def test_resolution_limits_hot_run_keys_before_the_shuffle(spark, folder):
    p = plan(spark, cj.attempt_resolution(spark, folder))
    assert re.search(r"WindowGroupLimit.*dense_rank\(ingest_seq#\d+L\), 5, Partial", p.replace("\n", " "))


def rows_to_rank(spark, folder):
    """What the ranks are made from; they are materialised, so their own plan shows no table."""
    store = sj._store(spark, folder, sj.SCORES).withColumn("subjects", F.lit(None).cast("map<string,string>"))
    return st.report_rows(store)


@pytest.mark.parametrize("job", [sj.batch_summary, rows_to_rank, sj.top_ranked, sj.college_toppers],
                         ids=lambda f: f.__name__)
def test_score_jobs_do_not_read_subjects(spark, folder, job):
    reads = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan(spark, job(spark, folder)))
    assert reads and all("subjects" not in r and "father_name" not in r for r in reads)


def test_resolution_check_reads_no_pages(spark, folder):
    reads = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan(spark, cj.attempt_resolution(spark, folder)))
    assert any("html" not in r for r in reads)


def test_stream_store_check_prunes_by_cohort(spark, folder):
    from rollcall import KEY
    from rollcall.operators.store import current_store
    from rollcall.sources import tables as tb
    from rollcall.streaming.ingest import cohort_filter

    store = current_store(tb.stored_records(spark, folder)).select(*KEY)
    p = plan(spark, store.where(cohort_filter([{"course_type": "B.Tech", "semester": "7"}])))
    assert re.search(r"PushedFilters: \[.*EqualTo\(course_type,B\.Tech\).*EqualTo\(semester,7\)", p)
