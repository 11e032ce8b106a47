"""Cohort and subject analytics over the store.

Everything groups by cohort (and subject) with ordinary aggregations, so
partial aggregation runs map-side and only one row per group and task is
shuffled.  Means and percentages are exact and rounded half to even once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..functions.keys import college
from ..functions.numbers import exact_difference, exact_mean, mean_aggregates, percent_text, rounded_ratio, safe_float
from ..functions.text import (
    WHITESPACE_CLASS, is_not_registered, normalize_token, status_class, status_fails, status_passes, strip_ws,
)
from .lookup import lookup

FAIL_GRADE = "F"


def grade_items(store: DataFrame) -> DataFrame:
    """One row per student and subject entry: key, subject, raw grade and normalised grade."""
    items = store.select(*KEY, "result_status", F.explode("subjects").alias("subject", "raw_grade"))
    return items.withColumn("grade", normalize_token("raw_grade"))


def failed_subject_list(subjects) -> "F.Column":
    """Codes graded exactly F (after strip and upper-case), in code-point order."""
    failed = F.map_filter(subjects, lambda k, v: normalize_token(v) == FAIL_GRADE)
    return F.coalesce(F.array_sort(F.map_keys(failed)), F.array().cast("array<string>"))


def failed_subjects(store: DataFrame) -> DataFrame:
    """Per student: n_failed and the F-graded codes joined with ', ' ('' when none)."""
    fl = failed_subject_list(F.col("subjects"))
    return store.select(*KEY, F.size(fl).cast("long").alias("n_failed"), F.array_join(fl, ", ").alias("failed_subjects"))


def with_scale_points(items: DataFrame, scale: DataFrame) -> DataFrame:
    """Add ``points`` for the normalised grade by exact match on the grade scale."""
    return lookup(items, F.col("grade"), scale, "grade", ["points"])


def grade_points(store: DataFrame, scale: DataFrame) -> DataFrame:
    items = with_scale_points(grade_items(store), scale)
    return items.select(*KEY, "subject", "grade", "points")


def subject_stats(store: DataFrame, scale: DataFrame | None = None) -> DataFrame:
    """Per cohort and subject: appeared, passed, failed, pass_pct, has_failures (and points).

    Only an exact F fails a subject; AB, FAIL and F(ABS) count as passes.
    With a grade scale, ``graded`` and ``avg_points`` are added from the same
    aggregation.
    """
    items = grade_items(store)
    aggs = [
        F.count_if(F.col("grade").isNotNull() & (F.col("grade") != "")).alias("appeared"),
        F.count_if(F.col("grade") == FAIL_GRADE).alias("failed"),
    ]
    if scale is not None:
        items = with_scale_points(items, scale)
        aggs += [F.count("points").alias("graded"), F.sum("points").alias("_points")]
    g = items.groupBy(*COHORT, "subject").agg(*aggs)
    g = g.withColumn("passed", F.col("appeared") - F.col("failed"))
    g = g.withColumn("pass_pct", F.coalesce(rounded_ratio("passed", "appeared", 2, 100), F.lit(0.0)))
    g = g.withColumn("has_failures", F.col("failed") > 0)
    if scale is not None:
        g = g.withColumn("avg_points", rounded_ratio("_points", "graded", 2)).drop("_points")
    return g


def subject_pass_fail(store: DataFrame) -> DataFrame:
    return subject_stats(store).select(*COHORT, "subject", "appeared", "passed", "failed", "pass_pct", "has_failures")


def subject_avg_points(store: DataFrame, scale: DataFrame) -> DataFrame:
    items = with_scale_points(grade_items(store), scale)
    g = items.groupBy(*COHORT, "subject").agg(F.count("points").alias("graded"), F.sum("points").alias("_points"))
    return g.select(*COHORT, "subject", "graded", rounded_ratio("_points", "graded", 2).alias("avg_points"))


def cohort_aggregates(store: DataFrame, group=COHORT) -> DataFrame:
    """One pass over the store per group: totals, passes, SGPA mean parts, backlog and extremes."""
    sg = safe_float("sgpa")
    backlog = status_fails("result_status") | (F.size(failed_subject_list(F.col("subjects"))) > 0)
    return store.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status_passes("result_status")).alias("passed"),
        F.count_if(backlog).alias("backlog"),
        F.max(sg).alias("top_sgpa"),
        F.count_if(is_not_registered("result_status")).alias("not_registered"),
        *mean_aggregates("sgpa", "_sg"),
    )


def batch_summary(store: DataFrame) -> DataFrame:
    """Per cohort: total, passed, failed, pass_pct and the exact mean SGPA."""
    g = store.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status_passes("result_status")).alias("passed"),
        *mean_aggregates("sgpa", "_sg"),
    )
    return g.select(
        *COHORT, "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
        rounded_ratio("passed", "total", 2, 100).alias("pass_pct"),
        exact_mean("_sg").alias("avg_sgpa"),
    )


def avg_sgpa(store: DataFrame) -> DataFrame:
    g = store.groupBy(*COHORT).agg(*mean_aggregates("sgpa", "_sg"))
    return g.select(*COHORT, F.col("_sg_n").alias("n_sgpa"), exact_mean("_sg").alias("avg_sgpa"))


def backlog_list(ranked: DataFrame) -> DataFrame:
    """Ranked rows with a failing status or any F grade, with their failed subjects."""
    fl = failed_subject_list(F.col("subjects"))
    out = ranked.where(status_fails("result_status") | (F.size(fl) > 0))
    return out.select(*KEY, "rank", "name", "result_status", "sgpa", "cgpa", F.array_join(fl, ", ").alias("failed_subjects"))


def status_classes(store: DataFrame) -> DataFrame:
    return store.select(*KEY, status_class("result_status").alias("status_class"))


def grade_classes(store: DataFrame) -> DataFrame:
    """Per registered student and subject: fail (exact F), ok (other grade) or none (empty)."""
    items = grade_items(store.where(~is_not_registered("result_status")))
    g = F.col("grade")
    cls = F.when(g == FAIL_GRADE, "fail").when(g.isNotNull() & (g != ""), "ok").otherwise("none")
    return items.select(*KEY, "subject", cls.alias("grade_class"))


def grade_distribution(store: DataFrame) -> DataFrame:
    """Per cohort, subject and grade: students and their share of the subject's graded entries."""
    items = grade_items(store).where(F.col("grade").isNotNull() & (F.col("grade") != ""))
    g = items.groupBy(*COHORT, "subject", "grade").agg(F.count(F.lit(1)).alias("students"))
    per_subject = Window.partitionBy(*COHORT, "subject")
    g = g.withColumn("_all", F.sum("students").over(per_subject))
    return g.select(*COHORT, "subject", "grade", "students", rounded_ratio("students", "_all", 2, 100).alias("share"))


def college_pass_rates(store: DataFrame) -> DataFrame:
    """Per cohort and college: totals, passes, pass_pct, mean SGPA and the college's rank."""
    g = cohort_aggregates(store.withColumn("college", college("roll_no")), group=(*COHORT, "college"))
    g = g.select(
        *COHORT, "college", "total", "passed",
        rounded_ratio("passed", "total", 2, 100).alias("pass_pct"), exact_mean("_sg").alias("avg_sgpa"),
    )
    w = Window.partitionBy(*COHORT).orderBy(F.col("pass_pct").desc(), F.col("total").desc(), F.col("college").asc())
    return g.withColumn("cohort_rank", F.row_number().over(w).cast("long"))


def cohort_dashboard(store: DataFrame) -> DataFrame:
    """One line per cohort: pass figures, backlog size, hardest subject and best SGPA."""
    c = cohort_aggregates(store).select(
        *COHORT, "total", "passed", rounded_ratio("passed", "total", 2, 100).alias("pass_pct"),
        "backlog", "top_sgpa", "not_registered",
    )
    s = subject_stats(store).where(F.col("failed") > 0)
    hardest = s.groupBy(*COHORT).agg(
        F.min_by("subject", F.struct(-F.col("failed"), F.col("pass_pct"), F.col("subject"))).alias("hardest_subject")
    )
    out = c.join(hardest, on=list(COHORT), how="left")
    return out.select(*COHORT, "total", "passed", "pass_pct", "backlog", "hardest_subject", "top_sgpa", "not_registered")


def subject_difficulty(store: DataFrame, min_appeared: int = 10) -> DataFrame:
    """Subjects with at least ``min_appeared`` graded students, ranked by failure rate."""
    s = subject_stats(store).where(F.col("appeared") >= min_appeared)
    s = s.withColumn("fail_pct", rounded_ratio("failed", "appeared", 2, 100))
    ratio = F.col("failed").cast("double") / F.col("appeared").cast("double")
    w = Window.orderBy(ratio.desc(), F.col("appeared").desc(), *[F.col(c).asc() for c in (*COHORT, "subject")])
    s = s.withColumn("difficulty_rank", F.row_number().over(w).cast("long"))
    return s.select(*COHORT, "subject", "appeared", "failed", "fail_pct", "difficulty_rank")


INTEGER_TEXT = r"^[+-]?[0-9]+$"


def student_semester_history(store: DataFrame) -> DataFrame:
    """Each student's semesters of a course with the previous semester held and the SGPA change."""
    s = strip_ws("semester")
    rows = store.select(
        "course_type", "roll_no", "semester", F.col("sgpa").alias("_sgpa_text"),
        F.when(s.rlike(INTEGER_TEXT), s.try_cast("long")).alias("_sem_no"),
    )
    student = Window.partitionBy("course_type", "roll_no")
    earlier = student.orderBy(F.col("_sem_no").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max_by(F.struct(F.col("semester"), F.col("_sgpa_text")), F.struct(F.col("_sem_no"), F.col("semester"))).over(earlier)
    rows = rows.withColumn("_prev", F.when(F.col("_sem_no").isNotNull(), prev))
    rows = rows.withColumn("n_semesters", F.count(F.lit(1)).over(student))
    return rows.select(
        "course_type", "roll_no", "semester",
        safe_float("_sgpa_text").alias("sgpa"),
        F.col("_prev")["semester"].alias("prev_semester"),
        safe_float(F.col("_prev")["_sgpa_text"]).alias("prev_sgpa"),
        exact_difference(F.col("_sgpa_text"), F.col("_prev")["_sgpa_text"]).alias("sgpa_change"),
        "n_semesters",
    )


def subject_backlog_roster(store: DataFrame) -> DataFrame:
    """Per cohort and subject with an F: the failing students' rolls, sorted."""
    items = grade_items(store).where(F.col("grade") == FAIL_GRADE)
    g = items.groupBy(*COHORT, "subject").agg(F.array_sort(F.collect_list("roll_no")).alias("rolls"))
    return g.select(*COHORT, "subject", F.size("rolls").cast("long").alias("n_students"), "rolls")


def canonical_code(c) -> "F.Column":
    """A subject code upper-cased with white space, hyphens and dots removed."""
    return F.regexp_replace(F.upper(c), f"{WHITESPACE_CLASS}|[.\\-]", "")


def subject_code_variants(store: DataFrame) -> DataFrame:
    """Codes of a cohort that differ only by case, spaces, hyphens or dots."""
    codes = store.select(*KEY, F.explode(F.map_keys("subjects")).alias("code"))
    codes = codes.withColumn("canonical", canonical_code(F.col("code")))
    g = codes.groupBy(*COHORT, "canonical").agg(
        F.array_sort(F.collect_set("code")).alias("variants"),
        F.count_distinct("roll_no").alias("students"),
    )
    return g.where(F.size("variants") >= 2)


def subject_catalog(store: DataFrame) -> DataFrame:
    """Distinct subject codes per cohort (as stored) with their code-point position."""
    codes = store.select(*COHORT, F.explode(F.map_keys("subjects")).alias("subject")).distinct()
    w = Window.partitionBy(*COHORT).orderBy("subject")
    return codes.withColumn("position", F.row_number().over(w).cast("long"))


def approx_sgpa_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per cohort: n readable SGPA values and approximate quartiles and 90th percentile."""
    v = store.select(*COHORT, safe_float("sgpa").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = v.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*COHORT, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def report_labels(summary: DataFrame, institution: str = "") -> DataFrame:
    """Sheet title and the pass percentage as display text, per cohort."""
    title = F.concat(F.col("course_type"), F.lit(" — Semester "), F.col("semester"), F.lit(" Result Analysis"))
    if institution:
        title = F.concat(F.lit(institution + " "), title)
    return summary.select(*COHORT, title.alias("title"), percent_text(F.col("pass_pct")).alias("pass_pct_text"))


def subject_pass_trend(store: DataFrame) -> DataFrame:
    """Per course and canonical subject code: pass figures by semester and the change from the previous one.

    Spellings of one paper (CS701, CS-701, cs 701) are taken together; the
    previous semester is the largest earlier integer semester of the same
    course and code, so the window holds only that paper's few semesters.
    """
    items = grade_items(store).withColumn("code", canonical_code(F.col("subject")))
    g = items.groupBy("course_type", "code", "semester").agg(
        F.count_if(F.col("grade").isNotNull() & (F.col("grade") != "")).alias("appeared"),
        F.count_if(F.col("grade") == FAIL_GRADE).alias("failed"),
    )
    g = g.withColumn("pass_pct", rounded_ratio(F.col("appeared") - F.col("failed"), "appeared", 2, 100))
    s = strip_ws("semester")
    g = g.withColumn("_sem", F.when(s.rlike(INTEGER_TEXT), s.try_cast("long")))
    earlier = Window.partitionBy("course_type", "code").orderBy(F.col("_sem").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, -1)
    prev = F.max_by(F.struct("semester", "appeared", "failed"), F.struct("_sem", "semester")).over(earlier)
    g = g.withColumn("_prev", F.when(F.col("_sem").isNotNull(), prev))
    pa, pf = F.col("_prev")["appeared"], F.col("_prev")["failed"]
    prev_pct = rounded_ratio(pa - pf, pa, 2, 100)
    # The change is exact: (passed/appeared - prev_passed/prev_appeared) * 100 on integers.
    num = (F.col("appeared") - F.col("failed")) * pa - (pa - pf) * F.col("appeared")
    change = rounded_ratio(num, F.col("appeared") * pa, 2, 100)
    return g.select(
        "course_type", F.col("code").alias("subject"), "semester", "appeared", "failed", "pass_pct",
        F.col("_prev")["semester"].alias("prev_semester"), prev_pct.alias("prev_pass_pct"), change.alias("pass_pct_change"),
    )
