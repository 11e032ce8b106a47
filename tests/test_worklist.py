"""Roll ranges, resume and shards on hand-made requests."""

from __future__ import annotations

import datetime as dt

from rollcall.operators import worklist as wl
from rollcall.sources.schemas import PROGRAMS, RECORDS, RUN_REQUESTS

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def requests(spark, ranges, threads=2, course="B.Tech"):
    rows = [(i + 1, T0 + dt.timedelta(hours=i), course, "7", s, e, threads, True) for i, (s, e) in enumerate(ranges)]
    return spark.createDataFrame(rows, RUN_REQUESTS)


def expand(spark, start, end):
    r = wl.key_range(requests(spark, [(start, end)])).orderBy("position").collect()
    return [x["roll_no"] for x in r]


def test_key_ranges(spark):
    rolls = expand(spark, "0101CS211001", "0101CS211060")
    assert len(rolls) == 60 and rolls[0] == "0101CS211001" and rolls[-1] == "0101CS211060"
    assert expand(spark, "A98", "A101") == ["A98", "A99", "A100", "A101"]
    assert expand(spark, "A001", "B002") == ["A001", "A002"]
    assert expand(spark, "008", "010") == ["8", "9", "10"]
    assert expand(spark, "A5", "A3") == []
    assert expand(spark, "  A7 ", "A8\t") == ["A7", "A8"]


def test_mixed_range_is_rejected(spark):
    req = requests(spark, [("A1", "5"), ("A1", "A2")])
    assert wl.key_range(req).where("run_id = 1").count() == 0
    rejected = wl.rejected_requests(req).collect()
    assert [(r["run_id"], r["reason"]) for r in rejected] == [(1, "mixed prefixed and plain ends")]


def test_long_range_spans_blocks(spark):
    rolls = wl.key_range(requests(spark, [("X0", "X20000")])).select("roll_no", "position")
    assert rolls.count() == 20001
    assert rolls.agg({"position": "max"}).collect()[0][0] == 20000


def store(spark, rolls):
    return spark.createDataFrame([(i, "B.Tech", "7", r, "n", "", "PASS", "7", "7", {}) for i, r in enumerate(rolls)], RECORDS)


def test_shards_skip_stored_keys(spark):
    req = requests(spark, [("A1", "A7")], threads=3)
    shards = wl.shard_assignment(req, store(spark, [" A2", "A5\r"])).orderBy("position").collect()
    assert [(r["roll_no"], r["position"], r["shard"]) for r in shards] == [
        ("A1", 0, 0), ("A3", 1, 1), ("A4", 2, 2), ("A6", 3, 0), ("A7", 4, 1)]


def test_worklist_owner_and_program_default(spark):
    req = requests(spark, [("A1", "A3"), ("A2", "A4")], course="Ph.D")
    programs = spark.createDataFrame([("B.Tech", "https://example.com/btech", "B.Tech"),
                                      ("MCA", "https://example.com/mca", "MCA")], PROGRAMS)
    got = {r["roll_no"]: (r["run_id"], r["endpoint"]) for r in wl.build_worklist(req, store(spark, []), programs).collect()}
    assert got == {"A1": (1, "https://example.com/btech"), "A2": (1, "https://example.com/btech"),
                   "A3": (1, "https://example.com/btech"), "A4": (2, "https://example.com/btech")}
