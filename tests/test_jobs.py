"""Jobs that write: store merges, imports, reports, skip logs and readers."""

from __future__ import annotations

import glob
import os
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from rollcall import COHORT, KEY
from rollcall.operators import outcomes as oc
from rollcall.operators import reshape as rs
from rollcall.plans import capture_jobs as cj
from rollcall.plans import legacy_jobs as lj
from rollcall.plans import store_jobs as sj
from rollcall.plans import store_updates as su
from rollcall.sources import tables as tb
from rollcall.sources.pages import read_html_folder
from rollcall.sources.sinks import append_skip_lines, read_skip_lines, write_partitioned


@pytest.fixture()
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_capture_merge_twice_adds_nothing(spark, folder, scratch):
    store_path, skip_path = os.path.join(scratch, "store"), os.path.join(scratch, "skips")
    su.seed_store(spark, store_path, tb.stored_records(spark, folder))
    first_files = sorted(glob.glob(f"{store_path}/**/*.parquet", recursive=True))
    first = su.merge_captures_into_store(spark, tb.captures(spark, folder), store_path, skip_path)
    assert first["added"] > 0 and first["skip_lines"] > 0
    assert all(os.path.exists(f) for f in first_files)
    again = su.merge_captures_into_store(spark, tb.captures(spark, folder), store_path, skip_path)
    assert again == {"added": 0, "skip_lines": 0}
    from rollcall.operators.store import current_store

    got = current_store(tb.read_store(spark, store_path))
    want = cj.capture_merge_run(spark, folder)
    assert spark_rows(got, want.columns) == spark_rows(want)
    lines = open(glob.glob(f"{skip_path}/**/part-*.csv", recursive=True)[0], encoding="utf-8").readline()
    roll, reason, run_id = lines.rstrip("\n").split("\t")
    assert roll and reason in (oc.REASON_FAILED, oc.REASON_NOT_FOUND) and run_id.isdigit()


def test_store_keeps_cohort_text(spark, scratch):
    path = os.path.join(scratch, "store")
    df = spark.createDataFrame([(1, "B.Tech", "07", "R1", "n", "", "PASS", "7", "7", {})],
                               "ingest_seq long, course_type string, semester string, roll_no string, name string, "
                               "father_name string, result_status string, sgpa string, cgpa string, "
                               "subjects map<string,string>")
    su.sinks.append_records(df, path)
    back = tb.read_store(spark, path).collect()[0]
    assert back["semester"] == "07"


def test_missing_store_is_empty_and_corrupt_store_fails(spark, scratch):
    assert tb.read_store(spark, os.path.join(scratch, "nothing-here")).count() == 0
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("this is not parquet")
    with pytest.raises(Exception):
        tb.read_store(spark, bad).count()


def test_report_overwrites_only_its_cohorts(spark, folder, scratch):
    out = os.path.join(scratch, "report")
    store = sj._store(spark, folder)
    scale = tb.grade_scale(spark, folder)
    tables = sj.report_tables(store, scale)
    paths = su.sinks.write_report(tables, out)
    for name in ("results", "summary", "subject_analysis", "backlog"):
        back = spark.read.schema(tables[name].schema).parquet(paths[name])
        assert spark_rows(back, tables[name].columns) == spark_rows(tables[name]), name
    one = store.select(*COHORT).distinct().orderBy(*COHORT).first()
    sub = store.where((F.col("course_type") == one[0]) & (F.col("semester") == one[1]))
    changed = sub.withColumn("name", F.lit("renamed"))
    write_partitioned(sj.report_tables(changed, scale)["results"], paths["results"])
    back = spark.read.schema(tables["results"].schema).parquet(paths["results"])
    mine = back.where((F.col("course_type") == one[0]) & (F.col("semester") == one[1]))
    assert {r["name"] for r in mine.collect()} == {"renamed"}
    assert back.count() == tables["results"].count()
    wide = spark.read.parquet(su.sinks.cohort_folder(paths["results_wide"], one))
    assert wide.count() == sub.count()


def test_rewritten_cohort_leaves_nothing_behind(spark, scratch):
    """A cohort's new report replaces the old one, also where it has no rows, and other cohorts keep theirs."""
    scale = spark.createDataFrame([("A", 9), ("F", 0)], "grade string, points bigint")
    schema = "ingest_seq bigint, course_type string, semester string, roll_no string, name string, father_name string, result_status string, sgpa string, cgpa string, subjects map<string,string>"

    def write(*students):
        rows = [(i, "B.Tech", sem, f"1001CS21{i:04d}", "N", "F", status, "7.5", "7.5", grades) for i, (sem, status, grades) in enumerate(students)]
        return su.sinks.write_report(sj.report_tables(spark.createDataFrame(rows, schema), scale), scratch)

    write(("7", "FAIL", {"CS701": "F", "cs701": "A"}), ("8", "FAIL", {"CS801": "F"}))
    paths = write(("7", "PASS", {}))
    backlog = spark.read.parquet(paths["backlog"])
    assert [str(r["semester"]) for r in backlog.collect()] == ["8"]
    assert {str(r["semester"]) for r in spark.read.parquet(paths["subject_analysis"]).collect()} == {"8"}
    other = spark.read.parquet(su.sinks.cohort_folder(paths["results_wide"], {"course_type": "B.Tech", "semester": "8"}))
    assert [r["CS801"] for r in other.collect()] == ["F"]


def test_codes_that_differ_by_case_keep_their_columns(spark):
    rows = spark.createDataFrame([("R1", {"CS601": "A", "cs601": "F"})], "roll_no string, subjects map<string,string>")
    got = rs.grade_pivot(rows)
    assert got.columns == ["roll_no", "CS601", "cs601 (2)"]
    assert got.select("CS601", "`cs601 (2)`").first() == ("A", "F")


def test_empty_input_writes_nothing(spark, folder, scratch):
    store = sj._store(spark, folder).limit(0)
    assert su.sinks.write_report(sj.report_tables(store, tb.grade_scale(spark, folder)), scratch) == {}


def test_skip_lines_append_without_dedup(spark, scratch):
    path = os.path.join(scratch, "skips")
    lines = spark.createDataFrame([("B.Tech", "7", "R1", "Failed after retries")], "course_type string, semester string, roll_no string, reason string")
    append_skip_lines(lines, path)
    append_skip_lines(lines, path)
    assert read_skip_lines(spark, path).count() == 2


def test_legacy_import_quarantines_and_appends(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "odd")
    store_path, q = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    su.seed_store(spark, store_path, tb.stored_records(spark, folder))
    res = su.import_sheets_into_store(spark, tb.legacy_sheet(spark, folder), store_path, q)
    assert res["quarantined"] > 0
    from rollcall.operators.store import current_store

    got = current_store(tb.read_store(spark, store_path))
    want = lj.import_legacy_sheet(spark, folder)
    assert spark_rows(got, want.columns) == spark_rows(want)
    assert su.import_sheets_into_store(spark, tb.legacy_sheet(spark, folder), store_path, q)["imported"] == 0


def test_html_folder_source(spark, folder, scratch):
    caps = cj.page_scan(spark, folder).orderBy("ingest_seq").limit(40).collect()
    for r in caps:
        parts = [f"{k}={quote(str(r[k]), safe='')}" for k in ("course_type", "semester", "run_id", "roll_no")]
        d = os.path.join(scratch, "pages", *parts)
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"{r['ingest_seq']}.html"), "w", encoding="utf-8") as fh:
            fh.write(r["html"])
    back = read_html_folder(spark, os.path.join(scratch, "pages"))
    cols = ["ingest_seq", "run_id", *KEY, "html"]
    assert spark_rows(back, cols) == spark_rows(spark.createDataFrame(caps).select(*cols))


def test_report_as_csv(spark, folder, scratch):
    store = sj._store(spark, folder)
    tables = sj.report_tables(store, tb.grade_scale(spark, folder))
    paths = su.sinks.write_report(tables, os.path.join(scratch, "csv"), wide=False, fmt="csv")
    back = spark.read.option("header", True).csv(paths["summary"])
    assert back.count() == tables["summary"].count()


def test_command_line_runs_a_job(spark, folder, scratch):
    from rollcall.__main__ import main

    out = os.path.join(scratch, "summary")
    assert main(["batch_summary", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == sj.batch_summary(spark, folder).count()


def test_build_report_tables_from_a_store(spark, folder, scratch):
    store_path = os.path.join(scratch, "store")
    su.seed_store(spark, store_path, tb.stored_records(spark, folder))
    paths = su.build_report_tables(spark, store_path, tb.grade_scale(spark, folder), os.path.join(scratch, "report"))
    assert set(paths) == {"results", "summary", "subject_analysis", "backlog", "results_wide"}
    want = sj.build_report(spark, folder)
    got = spark.read.schema(want.schema).parquet(paths["results"])
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_quarantine_appends_with_time(spark, folder, scratch):
    path = os.path.join(scratch, "quarantine")
    bad = sj.gpa_validation(spark, folder)
    su.write_quarantine(bad, path)
    su.write_quarantine(bad, path)
    back = spark.read.parquet(path)
    assert back.count() == 2 * bad.count() and "quarantined_at" in back.columns


def test_snapshot_store_is_one_row_per_key(spark, folder, scratch):
    store_path, snap = os.path.join(scratch, "store"), os.path.join(scratch, "snap")
    su.seed_store(spark, store_path, tb.stored_records(spark, folder))
    n = su.snapshot_store(spark, store_path, snap)
    back = tb.read_store(spark, snap)
    assert back.count() == n == back.select(*KEY).distinct().count()
    with pytest.raises(ValueError):
        su.snapshot_store(spark, store_path, snap)
