"""Attempt outcomes and run-key resolution on hand-made captures.

Alerts and pages are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hst

from rollcall.operators import outcomes as oc
from rollcall.sources.schemas import CAPTURES
from test_pages import WORKED_PAGE

CASES = [
    (None, WORKED_PAGE, "OK"),
    (None, WORKED_PAGE + "<p>photo not found</p>", "OK"),
    ("Enrollment No. is invalid", "anything", "NOT_FOUND"),
    ("Wrong text entered", WORKED_PAGE, "RETRY"),
    (None, "<p>No Result</p>", "NOT_FOUND"),
    (None, "<p>no result</p>", "RETRY"),
    (None, "<h1>404 Not Found</h1>", "NOT_FOUND"),
    (None, '<div id="pnlGrading"></div>', "RETRY"),
    (None, "<h1>503 Service Unavailable</h1>", "BLOCKED"),
    (None, "<h1>503</h1>", "RETRY"),
    (None, "<h1>429 Too Many Requests</h1>", "BLOCKED"),
    ("Record not found", WORKED_PAGE, "NOT_FOUND"),
]

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def captures(spark, rows):
    """rows: (ingest_seq, run_id, roll, alert, html)."""
    data = [(seq, run, T0 + dt.timedelta(minutes=seq), "B.Tech", "7", roll, alert, html)
            for seq, run, roll, alert, html in rows]
    return spark.createDataFrame(data, CAPTURES)


@pytest.mark.parametrize("alert,html,want", CASES)
def test_outcome_rules(spark, alert, html, want):
    c = captures(spark, [(1, 1, "R1", alert, html)])
    assert oc.page_outcome(c).collect()[0]["outcome"] == want


def resolution(spark, outcomes, limit=5):
    pages = {"OK": (None, WORKED_PAGE), "RETRY": ("Wrong text entered", ""), "NOT_FOUND": ("Invalid Enrollment", ""),
             "BLOCKED": (None, "<h1>Access Denied</h1>")}
    rows = [(i + 1, 7, "R1", *pages[o]) for i, o in enumerate(outcomes)]
    c = captures(spark, rows)
    return oc.resolve(oc.attempts(c), seqs=c, limit=limit).collect()[0]


def test_retry_then_ok(spark):
    r = resolution(spark, ["RETRY", "OK"])
    assert (r["resolution"], r["resolved_seq"], r["attempts"]) == ("OK", 2, 2)


def test_five_retries_then_ok_fails(spark):
    r = resolution(spark, ["RETRY"] * 5 + ["OK"])
    assert (r["resolution"], r["resolved_seq"], r["attempts"]) == ("FAILED", None, 6)


def test_fifth_attempt_still_counts(spark):
    r = resolution(spark, ["BLOCKED", "RETRY", "RETRY", "BLOCKED", "NOT_FOUND", "OK"])
    assert (r["resolution"], r["resolved_seq"]) == ("NOT_FOUND", 5)


def test_copies_count_once(spark):
    rows = [(1, 7, "R1", "Wrong text entered", "")] * 3 + [(2, 7, "R1", "Wrong text entered", "")] * 2
    rows += [(s, 7, "R1", "Wrong text entered", "") for s in (3, 4)] + [(5, 7, "R1", None, WORKED_PAGE)] * 2
    c = captures(spark, rows)
    r = oc.resolve(oc.attempts(c), seqs=c).collect()[0]
    assert (r["resolution"], r["resolved_seq"], r["attempts"]) == ("OK", 5, 5)


def test_hot_run_key_many_attempts(spark):
    rows = [(i, 9, "HOT", "Wrong text entered", "") for i in range(1, 3001)] + [(5000, 9, "HOT", None, WORKED_PAGE)]
    rows += [(6000 + i, 9, f"K{i}", None, WORKED_PAGE) for i in range(20)]
    c = captures(spark, rows).repartition(7)
    got = {r["roll_no"]: (r["resolution"], r["attempts"]) for r in oc.resolve(oc.attempts(c), seqs=c).collect()}
    assert got["HOT"] == ("FAILED", 3001)
    assert all(got[f"K{i}"] == ("OK", 1) for i in range(20))


def test_skip_reasons_include_never_attempted(spark):
    c = captures(spark, [(1, 1, "A1", "Invalid Enrollment", ""), (2, 1, "A2", None, WORKED_PAGE)])
    res = oc.resolve(oc.attempts(c), seqs=c)
    keys = spark.createDataFrame([(1, "B.Tech", "7", r) for r in ("A1", "A2", "A3")],
                                 "run_id long, course_type string, semester string, roll_no string")
    got = {r["roll_no"]: r["reason"] for r in oc.skip_reasons(keys, res).collect()}
    assert got == {"A1": oc.REASON_NOT_FOUND, "A3": oc.REASON_NOT_ATTEMPTED}
    stubs = oc.not_registered_stub(res).collect()
    assert [(s["roll_no"], s["result_status"], s["subjects"]) for s in stubs] == [("A1", "NOT REGISTERED", {})]


attempt_lists = hst.lists(
    hst.tuples(hst.integers(0, 300), hst.sampled_from(["R1", "R1", "R1", "R2", "R3"]),
               hst.sampled_from(["RETRY", "RETRY", "BLOCKED", "OK", "NOT_FOUND"]), hst.integers(1, 3)),
    min_size=0, max_size=60, unique_by=lambda r: r[0])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(attempt_lists, hst.integers(1, 6))
def test_resolution_equals_first_terminal_within_limit(spark, data, limit):
    rows = [(seq, 1, "B.Tech", "7", roll, out) for seq, roll, out, copies in data for _ in range(copies)]
    raw = spark.createDataFrame(rows, "ingest_seq long, run_id long, course_type string, semester string, "
                                      "roll_no string, outcome string").repartition(4)
    got = {r["roll_no"]: (r["resolution"], r["resolved_seq"], r["attempts"])
           for r in oc.resolve(raw.dropDuplicates(["ingest_seq"]), seqs=raw, limit=limit).collect()}
    want = {}
    for roll in {r[1] for r in data}:
        atts = sorted((seq, out) for seq, rl, out, _ in data if rl == roll)
        term = next(((seq, out) for seq, out in atts[:limit] if out in ("OK", "NOT_FOUND")), None)
        want[roll] = (term[1], term[0], len(atts)) if term else ("FAILED", None, len(atts))
    assert got == want
