"""A hand-worked cohort: ranking, summary, backlog and subject analysis.

The records are invented for the test.  Row 9 repeats roll 001 with a later
ingest_seq (the first copy wins) and row 10 has an empty roll (dropped).
"""

from __future__ import annotations

import pytest

from rollcall.operators import analytics as an
from rollcall.operators import ranking as rk
from rollcall.operators import store as st
from rollcall.sources.schemas import GRADE_SCALE, RECORDS

ROLL = "0101CS211"
ROWS = [
    (1, "001", "Student A", "PASS", "8.50", "8.10", {"CS701": "A+", "CS702": "A", "CS703": "O"}),
    (2, "002", "Student B", "Fail in CS702", "5.25", "6.00", {"CS701": "C", "CS702": "F", "CS703": "B"}),
    (3, "003", "", "NOT REGISTERED", "", "", {}),
    (4, "004", "Student D", "PASS", "8.50", "7.90", {"CS701": "A", "CS702": "EX", "CS704": "P"}),
    (5, "005", "Student E", "Pass With Grace", "6.00", "6.40", {"CS701": "F", "CS702": "AB", "CS703": "F"}),
    (6, "006", "Student F", "WITHHELD", "N/A", "7.00", {"CS701": "F(ABS)", "CS702": "B+"}),
    (7, "007", "Student G", "F", "0", "4.10", {"CS701": "FAIL"}),
    (8, "008", "Student H", "Cleared", "9.00", "9.20", {"CS701": "O", "CS704": "A"}),
    (9, "001", "Student A", "FAIL", "1.00", "1.00", {"CS701": "F"}),
    (10, "", "Student X", "PASS", "10", "10", {}),
]
SCALE = [("O", 10), ("EX", 10), ("A+", 9), ("A", 8), ("B+", 7), ("B", 6), ("C+", 5), ("C", 4), ("D+", 4), ("D", 4),
         ("F", 0), ("AB", 0), ("P", None), ("FAIL", None), ("F(ABS)", None), ("F (ABS)", None)]


def records(spark, rows=ROWS):
    data = [(seq, "B.Tech", "7", ROLL + r if r else "", n, "", s, g, c, m) for seq, r, n, s, g, c, m in rows]
    return spark.createDataFrame(data, RECORDS)


@pytest.fixture()
def store(spark):
    return st.current_store(records(spark))


@pytest.fixture()
def scale(spark):
    return spark.createDataFrame(SCALE, GRADE_SCALE)


def test_rank_order(store):
    ranked = rk.rank_by_sgpa(st.report_rows(store)).orderBy("rank").collect()
    assert [r["roll_no"][-3:] for r in ranked] == ["008", "001", "004", "005", "002", "007", "003", "006"]
    assert [r["rank"] for r in ranked] == list(range(1, 9))


def test_summary(store):
    s = an.batch_summary(store).collect()[0]
    assert (s["total"], s["passed"], s["failed"], s["pass_pct"], s["avg_sgpa"]) == (8, 4, 4, 50.0, 6.21)


def test_backlog(store):
    ranked = rk.rank_by_sgpa(st.report_rows(store))
    rows = an.backlog_list(ranked).orderBy("rank").collect()
    assert [(r["roll_no"][-3:], r["failed_subjects"]) for r in rows] == [
        ("005", "CS701, CS703"), ("002", "CS702"), ("007", "")
    ]


def test_subject_analysis(store, scale):
    got = {r["subject"]: r for r in an.subject_stats(store, scale).collect()}
    want = {
        "CS701": (7, 6, 1, 85.71, 6.2), "CS702": (5, 4, 1, 80.0, 5.0),
        "CS703": (3, 2, 1, 66.67, 5.33), "CS704": (2, 2, 0, 100.0, 8.0),
    }
    for code, (appeared, passed, failed, pct, pts) in want.items():
        r = got[code]
        assert (r["appeared"], r["passed"], r["failed"], r["pass_pct"], r["avg_points"]) == (appeared, passed, failed, pct, pts)
        assert r["has_failures"] == (failed > 0)


def test_subject_with_only_ungraded_points_has_null_average(spark, scale):
    rows = [r for r in ROWS if r[0] != 8]
    s = st.current_store(records(spark, rows))
    got = {r["subject"]: r["avg_points"] for r in an.subject_avg_points(s, scale).collect()}
    assert got["CS704"] is None


def test_top_ranked_keeps_stub_rank(spark):
    # A stub that carries an SGPA text ranks like any row and takes rank 1.
    rows = [(1, "001", "", "NOT REGISTERED", "9.5", "", {}), (2, "002", "B", "PASS", "7", "7", {}),
            (3, "003", "C", "PASS", "6", "6", {}), (4, "004", "D", "PASS", "5", "5", {})]
    s = st.current_store(records(spark, rows))
    top = rk.top_ranked(st.report_rows(s), 3).orderBy("rank").collect()
    assert [(r["roll_no"][-3:], r["rank"]) for r in top] == [("002", 2), ("003", 3)]


def test_dashboard_and_status_classes(store):
    d = an.cohort_dashboard(store).collect()[0]
    assert (d["total"], d["passed"], d["backlog"], d["not_registered"], d["top_sgpa"]) == (8, 4, 3, 1, 9.0)
    assert d["hardest_subject"] == "CS703"
    classes = {r["roll_no"][-3:]: r["status_class"] for r in an.status_classes(store).collect()}
    assert classes == {"001": "pass", "002": "fail", "003": "not_registered", "004": "pass",
                       "005": "pass", "006": "other", "007": "fail", "008": "pass"}


def test_topper_stability(spark):
    # Made-up students over semesters 6 and 7 of one course.
    rows = [(1, "A", "n", "PASS", "9", "9", {}), (2, "B", "n", "PASS", "8", "8", {}), (3, "C", "n", "PASS", "7", "7", {}),
            (4, "D", "n", "PASS", "6", "6", {})]
    sem6 = [(seq, "B.Tech", "6", ROLL + r, n, "", s, g, c, m) for seq, r, n, s, g, c, m in rows]
    sem7 = [(10 + seq, "B.Tech", "7", ROLL + r, n, "", s, str(10 - float(g)), c, m) for seq, r, n, s, g, c, m in rows]
    df = spark.createDataFrame(sem6 + sem7, RECORDS)
    got = rk.topper_stability(st.report_rows(st.current_store(df)), 3).collect()
    assert [(r["semester"], r["next_semester"], r["toppers"], r["stayed"], r["stayed_pct"]) for r in got] == [
        ("6", "7", 3, 2, 66.67)]
