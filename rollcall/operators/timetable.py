"""Slots for re-examinations, so that no student has two papers at once.

Papers of a course are taken in a fixed order, the fullest first, and each gets the first slot
that none of its students has taken.  One by one that would be a single long task.  But a
paper only waits for earlier papers that share a student with it, so all papers whose
earlier neighbours have slots get theirs in the same round.  The result is that of the
one-by-one rule; there are as many rounds as papers in the longest chain of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import COHORT
from ..session import cut_lineage
from .analytics import FAIL_GRADE, grade_items

PAPER = ("course_type", "semester", "subject")


def paper_conflicts(failed: DataFrame, papers: DataFrame) -> DataFrame:
    """``course_type, earlier, later``: papers that share a student, by their place in the order.

    ``failed`` has a row per student and failed paper; ``papers`` has the sort key ``place``.
    A student's failed papers are few, so the pairs are made from one array per student.
    """
    own = failed.join(papers.select(*PAPER, "place"), list(PAPER)).groupBy("course_type", "roll_no").agg(
        F.array_sort(F.collect_set("place")).alias("places")
    )
    own = own.where(F.size("places") > 1).select("course_type", "places", F.posexplode("places").alias("i", "earlier"))
    later = F.explode(F.slice("places", F.col("i") + 2, F.size("places")))
    return own.select("course_type", "earlier", later.alias("later")).distinct()


def reexam_timetable(store: DataFrame) -> DataFrame:
    """One row per paper that students must repeat: ``course_type, semester, subject, n_students, slot``.

    ``store`` has one row per key.  A student is a roll number of a course.  Papers come by number of
    students descending, then semester and subject; slots start at 1 in every course, without gaps.
    """
    failed = grade_items(store).where(F.col("grade") == FAIL_GRADE).select(*COHORT, "roll_no", "subject")
    papers = failed.groupBy(*PAPER).agg(F.count_distinct("roll_no").alias("n_students"))
    place = F.struct((-F.col("n_students")).alias("emptier"), "semester", "subject")
    papers = cut_lineage(papers.withColumn("place", place))
    conflicts = cut_lineage(paper_conflicts(failed, papers))

    # Papers without an earlier neighbour are free to take the first slot.
    waits = conflicts.select("course_type", F.col("later").alias("place")).distinct()
    slots = cut_lineage(papers.select("course_type", "place").join(waits, ["course_type", "place"], "left_anti").withColumn("slot", F.lit(1)))
    while not conflicts.isEmpty():
        earlier = slots.withColumnRenamed("place", "earlier")
        known = conflicts.join(earlier, ["course_type", "earlier"], "left").groupBy("course_type", "later").agg(
            F.array_sort(F.collect_set("slot")).alias("taken"), F.count_if(F.col("slot").isNull()).alias("open")
        )
        free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("taken") + 1), "taken"))
        new = cut_lineage(known.where("open = 0").select("course_type", F.col("later").alias("place"), free.alias("slot")))
        slots = cut_lineage(slots.unionByName(new))
        conflicts = cut_lineage(conflicts.join(new.select("course_type", F.col("place").alias("later")), ["course_type", "later"], "left_anti"))
    return papers.join(slots, ["course_type", "place"]).select(*PAPER, "n_students", F.col("slot").cast("long").alias("slot"))
