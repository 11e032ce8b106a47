"""Hand-worked rows for the reviews of results.  All records are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from rollcall import KEY
from rollcall.operators import reviews as rv
from rollcall.plans import capture_jobs as cj
from rollcall.plans import run_jobs as rj
from rollcall.plans import store_updates as su
from rollcall.sources.schemas import ARCHIVED_GRADES, GRADE_SCALE, RECORDS
from test_golden_cohort import SCALE

A, B = "0101CS21", "0101CS22"


@pytest.fixture()
def scale(spark):
    return spark.createDataFrame(SCALE, GRADE_SCALE)


def records(spark, rows):
    """Rows of semester, roll, status, SGPA, CGPA and subjects."""
    data = [(i, "B.Tech", sem, roll, "n", "", status, s, c, m) for i, (sem, roll, status, s, c, m) in enumerate(rows)]
    return spark.createDataFrame(data, RECORDS)


def test_grade_inflation(spark, scale):
    store = records(spark, [
        ("7", A + "1", "PASS", "8", "8", {"X": " a ", "Y": "P"}),
        ("7", A + "2", "PASS", "8", "8", {"X": "F"}),
        ("7", "short", "PASS", "8", "8", {"X": "O"}),
        ("8", A + "1", "PASS", "8", "8", None),
    ])
    archived = spark.createDataFrame([
        (5, "B.Tech", "7", f" {B}1 ", "X", "O"), (4, "B.Tech", "7", B + "1", "X", "b"), (3, "B.Tech", "7", B + "1", "X", "--"),
        (1, "B.Tech", "7", A + "1", "X", "O"), (2, "B.Tech", "7", B + "2", "X", None), (6, "B.Tech", "7", B + "3", "X", "A+"),
    ], ARCHIVED_GRADES)
    got = {tuple(r) for r in rv.grade_inflation(store, archived, scale).collect()}
    assert got == {("B.Tech", "7", "21", "X", 2, 4.0, 7.5, -3.5), ("B.Tech", "7", "22", "X", 2, 7.5, 4.0, 3.5)}


def test_result_contradictions(spark, scale):
    store = records(spark, [
        ("7", "1", "Pass", "8", "", {"X": "f", "Y": "O"}),
        ("7", "2", "FAIL", "nan", "", {"X": "A", "Y": ""}),
        ("7", "3", "FAIL", "9.5", "", {"X": "A", "Y": "P"}),
        ("7", "4", "FAIL", "3", "", {"X": "F (ABS)", "Y": None}),
        ("7", "5", "PASS", "3", "", {}),
    ])
    got = {(r["roll_no"], r["issue"], r["sgpa"]) for r in rv.result_contradictions(store, scale).collect()}
    assert got == {
        ("1", "passed_with_f", 8.0), ("2", "failed_without_f", None),
        ("3", "failed_without_f", 9.5), ("3", "sgpa_outside_grades", 9.5),
    }


def test_revised_results(spark):
    held = records(spark, [
        ("7", "1", " pass", "8.0", None, {"X": "a", "Y": "B"}),
        ("7", "2", "NOT REGISTERED", "", "", {}),
        ("7", "3", "PASS", "8", "8", {"X": "A", "Z": None}),
        ("7", "4", "PASS", "8", "8", {"X": "A"}),
        ("7", "5", "PASS", "8", "7", None),
    ])
    day = [dt.datetime(2026, 1, n) for n in range(1, 5)]
    seen = [
        ("1", 11, day[0], "OK", "PASS", "8", "N/A", {"X": "A", "Y": "B "}), ("2", 12, day[1], "OK", "PASS", "7", "7", {"X": "A"}),
        ("3", 14, day[1], "OK", "PASS", "8", "8", {"x": "A", "X": "O"}), ("3", 15, day[0], "OK", "PASS", "1", "8", {}),
        ("4", 16, day[3], "RETRY", None, None, None, None), ("5", 17, day[0], "OK", "PASS", "8", "7.5", {}),
    ]
    attempts = spark.createDataFrame(
        [("B.Tech", "7", *row) for row in seen],
        "course_type string, semester string, roll_no string, ingest_seq long, captured_at timestamp, outcome string, "
        "result_status string, sgpa string, cgpa string, subjects map<string,string>",
    )
    got = {r["roll_no"]: tuple(r)[3:] for r in rv.revised_results(held, attempts).collect()}
    assert got == {
        "2": ("published", 12, "NOT REGISTERED", "PASS", None, 7.0, ["X"]),
        "3": ("revised", 14, "PASS", "PASS", 8.0, 8.0, ["X", "Z", "x"]),
        "5": ("revised", 17, "PASS", "PASS", 8.0, 8.0, []),
    }


def test_student_transcripts(spark, scale):
    store = records(spark, [
        ("10", "1", "PASS", "8", "", {"B": " f", "A": "O"}), ("9", "1", "PASS", "8", "7.5", {"C": "P", "D": "", "E": None}),
        ("x", "1", "PASS", "8", "nan", {}), ("8", "1", "not registered ", "8", "9", {"Q": "A"}), ("7", "2", "PASS", "", "", None),
    ])
    got = {r["roll_no"]: r for r in rv.student_transcripts(store, scale).collect()}
    one = got["1"]
    assert one["semesters"] == ["9", "10", "x"]
    assert [tuple(g) for g in one["grades"]] == [("9", "C", "P"), ("10", "A", "O"), ("10", "B", "F")]
    assert (one["n_failed"], one["avg_points"], one["cgpa"]) == (1, 5.0, 7.5)
    assert tuple(got["2"])[2:] == (["7"], [], 0, None, None)


def test_roll_stretches_equal_a_plain_scan(spark):
    rnd = random.Random(3)
    numbers = sorted(rnd.sample(range(95, 400), 250))
    rolls = [f"AB{n:03d}" for n in numbers] + [str(n) for n in numbers]
    keys = spark.createDataFrame([("B.Tech", "7", roll) for roll in rolls], "course_type string, semester string, roll_no string")
    want = set()
    for form, split in (("AB{:03d}", None), ("{}", 100)):
        first = before = None
        for n in [*numbers, None]:
            if before is None or n != before + 1 or n == split:
                if before is not None:
                    want.add((form.format(first), form.format(before), before - first + 1))
                first = n
            before = n
    for block in (4, 4096):
        assert {tuple(r)[2:] for r in rv.roll_stretches(keys, block).collect()} == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_planned_runs_ask_for_the_missing_keys(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    held = {tuple(r[k] for k in KEY) for r in cj.capture_merge_run(spark, folder).select(*KEY).collect()}
    wanted = {tuple(r[k] for k in KEY) for r in rj.key_range(spark, folder).select(*KEY).collect()}
    assert sum(r["n_keys"] for r in rj.plan_next_runs(spark, folder).collect()) == len(wanted - held)


def test_session_counts_and_second_run(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "odd")
    first = {tuple(r) for r in su.update_and_report(spark, folder, scratch).collect()}
    store, skips = (spark.read.parquet(f"{scratch}/store").count(), su.read_skip_log(spark, f"{scratch}/skips").count())
    assert {tuple(r) for r in su.update_and_report(spark, folder, scratch).collect()} == first
    assert spark.read.parquet(f"{scratch}/store").count() == store
    assert su.read_skip_log(spark, f"{scratch}/skips").count() == skips
    assert all(sum(r[2:6]) == r[6] for r in first)
    captured = set(pq.read_table(f"{folder}/captures.parquet", columns=["course_type"])["course_type"].to_pylist())
    assert captured <= {r[0] for r in first}
    assert sum(r[7] for r in first) == cj.skip_log_sink(spark, folder).count()
