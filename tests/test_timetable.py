"""Re-examination slots against a plain loop over the papers, on random stores."""

from __future__ import annotations

import random
from collections import defaultdict

from rollcall.operators.timetable import reexam_timetable


def one_by_one(rows):
    """Papers in order, each in the first slot that none of its students has taken."""
    students = defaultdict(set)
    for course, semester, roll, subjects in rows:
        for subject, grade in (subjects or {}).items():
            if grade == "F":
                students[course, semester, subject].add(roll)
    taken, slots = defaultdict(set), {}
    for paper in sorted(students, key=lambda p: (-len(students[p]), p[1], p[2])):
        slot = 1
        while any(slot in taken[paper[0], roll] for roll in students[paper]):
            slot += 1
        for roll in students[paper]:
            taken[paper[0], roll].add(slot)
        slots[paper] = (len(students[paper]), slot)
    return slots


def test_slots_equal_the_one_by_one_rule(spark):
    rng = random.Random(7)
    for size in (0, 1, 12, 60):
        rows = [
            (course, semester, f"R{i}", {f"S{rng.randrange(9)}": rng.choice("FFAB") for _ in range(rng.randrange(6))} or None)
            for course in ("B.Tech", "MCA") for semester in ("1", "2", "10") for i in range(size)
        ]
        store = spark.createDataFrame(rows, "course_type string, semester string, roll_no string, subjects map<string,string>")
        store = store.selectExpr("*", "'FAIL' as result_status")
        got = {tuple(r[:3]): tuple(r[3:]) for r in reexam_timetable(store).collect()}
        assert got == one_by_one(rows)


def test_students_of_a_table_have_one_paper_per_slot(spark, tables_root):
    from rollcall.plans import store_jobs

    papers = store_jobs.reexam_timetable(spark, f"{tables_root}/sf0.01").collect()
    roster = store_jobs.subject_backlog_roster(spark, f"{tables_root}/sf0.01").collect()
    slot = {(r["course_type"], r["semester"], r["subject"]): (r["n_students"], r["slot"]) for r in papers}
    seen = set()
    for r in roster:
        students, own = slot.pop((r["course_type"], r["semester"], r["subject"]))
        assert students == r["n_students"]
        for roll in r["rolls"]:
            assert (r["course_type"], roll, own) not in seen
            seen.add((r["course_type"], roll, own))
    assert not slot
