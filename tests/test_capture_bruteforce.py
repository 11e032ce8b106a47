"""Capture jobs against brute-force Python over the same rows.

The Python side reads the Parquet tables row by row, tokenises pages with the
same tokenizer (whose own behaviour is pinned by test_pages), and then states
every rule directly: field lookups, grade picking, outcomes, the five-attempt
resolution, the merge, and the order-dependent scans (block episodes, late
captures, run replay) as plain loops.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import norm, spark_rows
from rollcall.functions.html import parse_page
from rollcall.plans import capture_jobs as cj
from rollcall.plans import run_jobs as rj

GRADES = {"O", "A+", "A", "B+", "B", "C+", "C", "D+", "D", "P", "F", "EX", "AB", "F(ABS)", "F (ABS)", "FAIL"}
CODE = re.compile(r"^[A-Za-z]{2,5}\s?-?\s*\d{3,5}")
BLOCK = ("service unavailable", "access denied", "403 forbidden", "too many requests")


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def by_id(ids, pat):
    for i, t in ids:
        if pat.lower() in i.lower():
            return t
    return ""


def record(page_roll, html):
    text, ids, rows = parse_page(html)
    rec = {
        "roll_no": page_roll or by_id(ids, "lblRollNo"),
        "name": by_id(ids, "lblNameGrading") or by_id(ids, "lblName"),
        "father_name": by_id(ids, "lblFnameGrading") or by_id(ids, "lblFname"),
        "result_status": by_id(ids, "lblResultNew") or by_id(ids, "lblResult"),
        "sgpa": by_id(ids, "lblSGPA"), "cgpa": by_id(ids, "lblcgpa"),
    }
    subjects = {}
    for cells in rows:
        if len(cells) < 3:
            continue
        idx = next((i for i in (0, 1) if CODE.match(cells[i])), None)
        if idx is None:
            continue
        grade = next((c.upper() for c in reversed(cells[idx + 1:]) if c.upper() in GRADES), None)
        if grade:
            subjects[cells[idx].upper()] = grade
    rec["subjects"] = subjects
    return rec


def outcome(alert, html):
    if alert is not None:
        low = alert.lower()
        return "NOT_FOUND" if ("not found" in low or "enrollment" in low) else "RETRY"
    if ("pnlGrading" in html or "lblNameGrading" in html) and record("x", html)["name"]:
        return "OK"
    if "No Result" in html or "not found" in html.lower():
        return "NOT_FOUND"
    return "BLOCKED" if any(b in html.lower() for b in BLOCK) else "RETRY"


class World:
    def __init__(self, folder):
        caps = {}
        for r in rows_of(folder, "captures"):
            caps[r["ingest_seq"]] = r
        self.att = sorted(caps.values(), key=lambda r: r["ingest_seq"])
        for a in self.att:
            a["outcome"] = outcome(a["alert_text"], a["html"])
        self.runs = defaultdict(list)
        for a in self.att:
            self.runs[(a["run_id"], a["course_type"], a["semester"], a["roll_no"])].append(a)
        self.res = {}
        for rk, atts in self.runs.items():
            term = next((a for a in atts[:5] if a["outcome"] in ("OK", "NOT_FOUND")), None)
            self.res[rk] = (term["outcome"], term["ingest_seq"]) if term else ("FAILED", None)
        store = {}
        for r in sorted(rows_of(folder, "stored_records"), key=lambda r: r["ingest_seq"]):
            roll = (r["roll_no"] or "").strip()
            if roll and roll.lower() != "nan":
                subjects = None if r["subjects"] is None else dict(r["subjects"])
                store.setdefault((r["course_type"], r["semester"], roll), dict(r, roll_no=roll, subjects=subjects))
        self.store = store
        self.requests = rows_of(folder, "run_requests")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, tables_root):
    folder = os.path.join(tables_root, request.param)
    return folder, World(folder)


def as_counter(rows, cols):
    from collections import Counter

    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def test_parse_results(spark, world):
    folder, w = world
    want = []
    for a in w.att:
        rec = record(a["roll_no"], a["html"])
        if rec["name"] or rec["subjects"]:
            want.append(dict(rec, ingest_seq=a["ingest_seq"], course_type=a["course_type"], semester=a["semester"]))
    df = cj.parse_results(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def test_page_outcome(spark, world):
    folder, w = world
    df = cj.page_outcome(spark, folder)
    assert spark_rows(df) == as_counter(w.att, df.columns)


def test_attempt_resolution(spark, world):
    folder, w = world
    want = [dict(zip(("run_id", "course_type", "semester", "roll_no"), rk), resolution=res[0], resolved_seq=res[1],
                 attempts=len(w.runs[rk])) for rk, res in w.res.items()]
    df = cj.attempt_resolution(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def merged(w):
    out = {k: dict(v) for k, v in w.store.items()}
    best = {}
    for rk, (res, seq) in w.res.items():
        if res == "FAILED":
            continue
        key = rk[1:]
        if key in out or (key in best and best[key][1] <= seq):
            continue
        best[key] = (res, seq)
    by_seq = {a["ingest_seq"]: a for a in w.att}
    for key, (res, seq) in best.items():
        if res == "OK":
            rec = record(by_seq[seq]["roll_no"], by_seq[seq]["html"])
            rec.pop("roll_no")
        else:
            rec = dict(name="", father_name="", result_status="NOT REGISTERED", sgpa="", cgpa="", subjects={})
        out[key] = dict(rec, course_type=key[0], semester=key[1], roll_no=key[2], ingest_seq=seq)
    return out


def test_capture_merge_run(spark, world):
    folder, w = world
    df = cj.capture_merge_run(spark, folder)
    assert spark_rows(df) == as_counter(merged(w).values(), df.columns)


def test_first_wins_dedup(spark, world):
    folder, w = world
    groups = defaultdict(list)
    for a in w.att:
        if a["outcome"] == "OK":
            groups[(a["course_type"], a["semester"], a["roll_no"])].append(a)
    want = []
    for key, atts in groups.items():
        rec = record(atts[0]["roll_no"], atts[0]["html"])
        want.append(dict(rec, course_type=key[0], semester=key[1], roll_no=key[2], ingest_seq=atts[0]["ingest_seq"],
                         dropped=len(atts) - 1))
    df = cj.first_wins_dedup(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def test_block_episodes(spark, world):
    folder, w = world
    want = []
    per_run = defaultdict(list)
    for a in w.att:
        per_run[a["run_id"]].append(a)
    for run, atts in per_run.items():
        cur = []
        for a in atts + [None]:
            if a is not None and a["outcome"] == "BLOCKED":
                cur.append(a)
                continue
            if cur:
                want.append({"run_id": run, "first_seq": cur[0]["ingest_seq"], "last_seq": cur[-1]["ingest_seq"],
                             "n_blocked": len(cur), "started_at": min(x["captured_at"] for x in cur),
                             "ended_at": max(x["captured_at"] for x in cur)})
                cur = []
    df = cj.block_episodes(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def test_late_captures(spark, world):
    folder, w = world
    want, high = [], None
    for a in w.att:
        if high is not None and high > a["captured_at"]:
            want.append({"ingest_seq": a["ingest_seq"], "run_id": a["run_id"], "captured_at": a["captured_at"],
                         "lateness_seconds": int((high - a["captured_at"]).total_seconds() // 1)})
        high = a["captured_at"] if high is None else max(high, a["captured_at"])
    df = cj.late_captures(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def expand(req):
    s, e = req["start_roll"].strip(), req["end_roll"].strip()
    pm = re.compile(r"^(.*[A-Za-z])([0-9]+)$")
    ms, me = pm.match(s), pm.match(e)
    if ms and me:
        width = len(ms.group(2))
        return [ms.group(1) + str(n).zfill(width) for n in range(int(ms.group(2)), int(me.group(2)) + 1)]
    if re.fullmatch(r"[+-]?[0-9]+", s) and re.fullmatch(r"[+-]?[0-9]+", e):
        return [str(n) for n in range(int(s), int(e) + 1)]
    return []


def test_run_progress_and_replay(spark, world):
    folder, w = world
    progress, replay = [], []
    store_keys = set(w.store)
    for step, req in enumerate(sorted(w.requests, key=lambda r: (r["requested_at"], r["run_id"])), start=1):
        rolls = expand(req)
        keys = [(req["course_type"], req["semester"], r) for r in dict.fromkeys(rolls)]
        res = {k: w.res.get((req["run_id"], *k)) for k in keys}
        resolved = sum(1 for v in res.values() if v and v[0] != "FAILED")
        attempted = sum(1 for v in res.values() if v)
        pct = None if not keys else round_half_even(100 * resolved, len(keys))
        progress.append({"run_id": req["run_id"], "course_type": req["course_type"], "semester": req["semester"],
                         "requested": len(keys), "attempted": attempted, "resolved": resolved,
                         "pending": len(keys) - resolved, "pct_done": pct})
        new = {k[1:] for k, v in w.res.items() if k[0] == req["run_id"] and v[0] != "FAILED"} - store_keys
        store_keys |= new
        replay.append({"run_id": req["run_id"], "step": step, "added": len(new), "store_keys": len(store_keys),
                       "still_pending": sum(1 for k in keys if k not in store_keys)})
    df = rj.run_progress(spark, folder)
    assert spark_rows(df) == as_counter(progress, df.columns)
    df2 = rj.run_replay(spark, folder)
    assert spark_rows(df2) == as_counter(replay, df2.columns)


def round_half_even(num, den):
    q, r = divmod(num * 100, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        q += 1
    return q / 100


def test_cohort_completeness(spark, world):
    folder, w = world
    wanted = set()
    for req in w.requests:
        wanted |= {(req["course_type"], req["semester"], r) for r in expand(req)}
    held = set(w.store)
    cohorts = {k[:2] for k in wanted | held}
    want = []
    for c in cohorts:
        req = {k for k in wanted if k[:2] == c}
        h = {k for k in held if k[:2] == c}
        want.append({"course_type": c[0], "semester": c[1], "requested": len(req), "held": len(req & h),
                     "held_unrequested": len(h - req), "missing": len(req - h),
                     "pct_complete": round_half_even(100 * len(req & h), len(req)) if req else None})
    df = rj.cohort_completeness(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)


def test_resolution_latency(spark, world):
    folder, w = world
    per_run = defaultdict(list)
    for rk, (res, seq) in w.res.items():
        if res == "FAILED":
            continue
        atts = w.runs[rk]
        used = sum(1 for a in atts if a["ingest_seq"] <= seq)
        at = next(a["captured_at"] for a in atts if a["ingest_seq"] == seq)
        first = min(a["captured_at"] for a in atts)
        per_run[rk[0]].append((res, used, max(0, int((at - first).total_seconds()))))
    want = []
    for run, xs in per_run.items():
        want.append({"run_id": run, "resolved_keys": len(xs), "ok_keys": sum(1 for x in xs if x[0] == "OK"),
                     "avg_attempts": round(sum(x[1] for x in xs) / len(xs), 3), "max_attempts": max(x[1] for x in xs),
                     "avg_seconds": round(sum(x[2] for x in xs) / len(xs), 1), "max_seconds": max(x[2] for x in xs)})
    df = cj.resolution_latency(spark, folder)
    assert spark_rows(df) == as_counter(want, df.columns)
