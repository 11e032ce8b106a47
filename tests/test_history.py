"""Result histories equal a plain loop over each key's pages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import norm, spark_rows
from rollcall import KEY
from rollcall.functions.numbers import safe_float
from rollcall.operators import outcomes as oc
from rollcall.operators.history import result_history
from rollcall.operators.store import current_store
from rollcall.plans import capture_jobs as cj
from rollcall.sources import tables as tb

FIELDS = ("name", "father_name", "result_status", "sgpa", "cgpa", "subjects")


def with_numbers(rows):
    return rows.withColumns({"s": safe_float("sgpa"), "c": safe_float("cgpa")}).collect()


def content(row):
    def token(text):
        return (text or "").strip().upper()

    return token(row["result_status"]), row["s"], row["c"], {k: token(v) for k, v in (row["subjects"] or {}).items()}


def by_loop(store, attempts):
    events = defaultdict(list)
    for row in with_numbers(store):
        events[tuple(row[k] for k in KEY)].append((None, row["ingest_seq"], "held", row))
    pages = with_numbers(attempts.where(F.col("outcome").isin(*oc.TERMINAL)))
    for row in sorted(pages, key=lambda r: (r["captured_at"], r["ingest_seq"])):
        events[tuple(row[k] for k in KEY)].append((row["captured_at"], row["ingest_seq"], row["outcome"], row))
    out = Counter()
    for key, rows in events.items():
        versions = []
        for when, seq, kind, row in rows:
            if kind == oc.NOT_FOUND:
                if versions:
                    continue
                row = dict.fromkeys(FIELDS, "") | {"result_status": "NOT REGISTERED", "subjects": {}, "s": None, "c": None}
            if not versions or content(versions[-1][2]) != content(row):
                versions.append((when, seq, row))
        for n, (when, seq, row) in enumerate(versions):
            until = versions[n + 1][0] if n + 1 < len(versions) else None
            out[tuple(norm(v) for v in (*key, n + 1, when, until, seq, *[row[f] for f in FIELDS]))] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_loop(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    attempts = cj.attempt_log(tb.captures(spark, folder), materialize=True)
    want = by_loop(current_store(tb.stored_records(spark, folder)), attempts)
    assert spark_rows(cj.result_history(spark, folder)) == want


def test_a_result_that_changes_back_has_three_versions(spark):
    """Rows made up for the test: pages of one key within an hour and over hours, and a late "not found"."""
    def page(seq, minute, outcome, sgpa, grade):
        return seq, "B", "1", "R", minute * 60, outcome, "A", "F", " pass", sgpa, "8", {"X": grade}

    pages = [page(1, 0, "NOT_FOUND", None, None), page(2, 5, "OK", "8.0", "A"), page(3, 6, "OK", "8", "a "),
             page(4, 7, "OK", "9", "A"), page(5, 8, "NOT_FOUND", None, None), page(6, 70, "OK", "9.00", "A"),
             page(7, 200, "OK", "8", "A")]
    names = ["ingest_seq", *KEY, "t", "outcome", *FIELDS]
    schema = ", ".join(f"{n} {dict(ingest_seq='long', t='long', subjects='map<string,string>').get(n, 'string')}" for n in names)
    attempts = spark.createDataFrame(pages, schema).withColumn("captured_at", F.timestamp_seconds("t"))
    store = attempts.limit(0)
    got = result_history(store, attempts).orderBy("version").collect()
    assert [(r["version"], r["ingest_seq"]) for r in got] == [(1, 1), (2, 2), (3, 4), (4, 7)]
    assert [r["seen_to"] for r in got] == [r["seen_from"] for r in got[1:]] + [None]
    held = attempts.where("ingest_seq = 2")
    got = result_history(held, attempts).orderBy("version").collect()
    assert [(r["version"], r["ingest_seq"], r["seen_from"] is None) for r in got] == [(1, 2, True), (2, 4, False), (3, 7, False)]
