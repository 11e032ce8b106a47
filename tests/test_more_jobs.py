"""Direct checks of jobs without SQL statements: retries, imports, report counts, estimates."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helpers import norm, spark_rows
from rollcall import KEY
from rollcall.operators import models as md
from rollcall.plans import capture_jobs as cj
from rollcall.plans import legacy_jobs as lj
from rollcall.plans import run_jobs as rj
from rollcall.plans import store_jobs as sj
from rollcall.sources.schemas import GRADE_SCALE, RECORDS
from test_golden_cohort import SCALE


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def strip(s):
    return None if s is None else s.strip()


def test_retry_worklist(spark, folder):
    merged = {tuple(r[k] for k in KEY) for r in cj.capture_merge_run(spark, folder).collect()}
    lines = pq.read_table(os.path.join(folder, "skip_log.parquet")).to_pylist()
    final = {(r["course_type"], r["semester"], strip(r["roll_no"])) for r in lines if r["reason"] == "No result found on portal"}
    groups = {}
    for r in lines:
        if r["reason"] != "Failed after retries":
            continue
        key = (r["course_type"], r["semester"], strip(r["roll_no"]))
        groups.setdefault(key, []).append(r)
    want = Counter()
    for key, rs in groups.items():
        if key in merged or key in final:
            continue
        last = max(rs, key=lambda r: (r["logged_at"], r["entry_id"]))
        want[(*key, len({r["entry_id"] for r in rs}), last["run_id"])] += 1
    df = rj.retry_worklist(spark, folder)
    assert spark_rows(df) == Counter({tuple(norm(v) for v in k): n for k, n in want.items()})


BASE = ("sheet_id", "course_type", "semester", "sheet_rank", "roll_no", "name", "result", "sgpa", "cgpa")


def clean(v):
    if v is None:
        return None
    s = v.strip()
    return None if s == "" or s.lower() == "nan" else s


def test_import_legacy_sheet(spark, folder):
    store = {tuple(r[k] for k in KEY): r for r in sj._store(spark, folder).collect()}
    best = {}
    for r in pq.read_table(os.path.join(folder, "legacy_sheet.parquet")).to_pylist():
        roll = clean(r["roll_no"])
        if roll is None:
            continue
        key = (r["course_type"], r["semester"], roll)
        try:
            rank = int(r["sheet_rank"].strip())
        except (ValueError, AttributeError):
            rank = math.inf
        order = (r["sheet_id"], rank, r["sheet_rank"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    want = Counter()
    for key, row in store.items():
        want[tuple(norm(row[c]) for c in ("ingest_seq", "name", "father_name", "result_status", "sgpa", "cgpa"))
             + key + (norm(row["subjects"]),)] += 1
    for key, (_, r) in best.items():
        if key in store:
            continue
        subjects = {c: clean(r[c]) for c in r if c not in BASE and clean(r[c]) is not None}
        want[(None, clean(r["name"]) or "", "", clean(r["result"]) or "", clean(r["sgpa"]) or "", clean(r["cgpa"]) or "")
             + key + (norm(subjects),)] += 1
    df = lj.import_legacy_sheet(spark, folder)
    cols = ["ingest_seq", "name", "father_name", "result_status", "sgpa", "cgpa", *KEY, "subjects"]
    assert spark_rows(df, cols) == want


def test_report_sink_counts(spark, folder, scratch):
    out = sj.report_sink(spark, folder, out_dir=os.path.join(scratch, "r"))
    got = {(r["report"], r["course_type"], r["semester"]): r["rows_written"] for r in out.collect()}
    store = sj._store(spark, folder)
    keys = Counter((r["course_type"], r["semester"]) for r in store.collect())
    codes = Counter((r["course_type"], r["semester"]) for r in sj.subject_catalog(spark, folder).collect())
    backlog = Counter((r["course_type"], r["semester"]) for r in sj.backlog_list(spark, folder).collect())
    for cohort, n in keys.items():
        assert got[("results", *cohort)] == n
        assert got[("summary", *cohort)] == 1
        assert got.get(("subject_analysis", *cohort), 0) == codes.get(cohort, 0)
        assert got.get(("backlog", *cohort), 0) == backlog.get(cohort, 0)


def test_approx_quantiles_within_five_percent(spark, folder):
    vals = {}
    for r in sj.result_projection(spark, folder).join(sj._store(spark, folder).select("ingest_seq"), "ingest_seq").collect():
        if r["sgpa"] is not None:
            vals.setdefault((r["course_type"], r["semester"]), []).append(r["sgpa"])
    for r in sj.approx_sgpa_quantiles(spark, folder).collect():
        xs = sorted(vals[(r["course_type"], r["semester"])])
        assert r["n"] == len(xs)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            exact = next(v for i, v in enumerate(xs) if i + 1 >= q * len(xs))
            assert abs(r[col] - exact) <= 0.05 * abs(exact) + 1e-12


def test_approx_distinct_rolls(spark, folder):
    caps = pq.read_table(os.path.join(folder, "captures.parquet")).to_pylist()
    rolls, seqs = {}, {}
    for r in caps:
        rolls.setdefault((r["course_type"], r["semester"]), set()).add(r["roll_no"])
        seqs.setdefault((r["course_type"], r["semester"]), set()).add(r["ingest_seq"])
    for r in cj.approx_distinct_rolls(spark, folder).collect():
        c = (r["course_type"], r["semester"])
        assert abs(r["approx_rolls"] - len(rolls[c])) <= 0.05 * len(rolls[c])
        assert r["attempts"] == len(seqs[c])


def test_credit_estimate_recovers_known_weights(spark):
    # Made-up cohort: every student's SGPA is exactly the credit-weighted mean of its grade points.
    import random

    rnd = random.Random(7)
    credits = {"CS701": 4, "CS702": 3, "CS703": 2, "CS704": 1}
    points = {"O": 10, "A+": 9, "A": 8, "B+": 7, "B": 6, "C+": 5, "C": 4}
    rows = []
    for i in range(300):
        grades = {s: rnd.choice(list(points)) for s in credits}
        sgpa = sum(credits[s] * points[g] for s, g in grades.items()) / sum(credits.values())
        rows.append((i, "B.Tech", "7", f"R{i:04d}", "n", "", "PASS", f"{sgpa:.6f}", "7", grades))
    store = spark.createDataFrame(rows, RECORDS)
    scale = spark.createDataFrame(SCALE, GRADE_SCALE)
    got = {r["subject"]: r for r in md.subject_credit_estimate(store, scale).collect()}
    total = sum(credits.values())
    for s, c in credits.items():
        assert abs(got[s]["weight"] - c / total) < 1e-4
        assert abs(got[s]["credit_share_pct"] - 100 * c / total) < 0.02
    assert all(r["cohort_rmse"] < 1e-3 for r in got.values())


def test_status_model_scores_everyone_with_held_out_accuracy(spark, folder):
    df = md.result_status_model(sj._store(spark, folder))
    acc = df.select("held_out_accuracy").first()[0]
    assert acc is not None and acc > 0.7
    assert df.where("split = 'held_out'").count() > 0
    assert set(r["predicted_class"] for r in df.collect()) <= {"pass", "fail"}


def test_subject_pass_trend(spark, folder):
    import re

    def canon(c):
        return re.sub(r"[\s.\-]", "", c.upper())

    stats = {}
    for r in sj._store(spark, folder).collect():
        for code, g in (r["subjects"] or {}).items():
            key = (r["course_type"], canon(code), r["semester"])
            a, f = stats.get(key, (0, 0))
            grade = (g or "").strip().upper()
            stats[key] = (a + (grade != ""), f + (grade == "F"))
    got = {(r["course_type"], r["subject"], r["semester"]): r for r in sj.subject_pass_trend(spark, folder).collect()}
    assert set(got) == set(stats)
    for (course, code, sem), (a, f) in stats.items():
        r = got[(course, code, sem)]
        assert (r["appeared"], r["failed"]) == (a, f)
        earlier = [k for k in stats if k[:2] == (course, code) and k[2].strip().lstrip("+-").isdigit()
                   and sem.strip().lstrip("+-").isdigit() and int(k[2]) < int(sem)]
        if not earlier:
            assert r["prev_semester"] is None
        else:
            prev = max(earlier, key=lambda k: (int(k[2]), k[2]))
            assert r["prev_semester"] == prev[2]
