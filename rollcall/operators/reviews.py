"""Reviews of results across intakes, semesters and later captures.

All of them work on the store with one row per key.  A student's papers are
few, so arrays per student stay small; nothing gathers a cohort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..functions.keys import PREFIXED_ROLL
from ..functions.numbers import rounded_ratio, safe_float
from ..functions.text import is_not_registered, normalize_token, status_class, strip_ws
from .analytics import FAIL_GRADE, INTEGER_TEXT, grade_items, with_scale_points
from .outcomes import OK

#: Grades that say a paper was failed or missed.
FAILING_GRADES = ("F", "FAIL", "AB", "F(ABS)", "F (ABS)")
#: Numbers of one block when stretches of rolls are looked for.
BLOCK = 4096


def grade_inflation(store: DataFrame, archived: DataFrame, scale: DataFrame) -> DataFrame:
    """Per intake and subject: mean grade points against the course's other intakes in the same semester.

    A student has one grade per paper: the store's, else the earliest archived
    one that carries points.  The intake is the seventh and eighth character of
    the roll; rolls without two digits there are left out.
    """
    held = grade_items(store).select(*KEY, "subject", "grade", F.lit(None).cast("long").alias("grade_id"))
    old = archived.select(
        "course_type", "semester", strip_ws("roll_no").alias("roll_no"), "subject",
        normalize_token("grade").alias("grade"), "grade_id",
    )
    graded = with_scale_points(held.unionByName(old), scale).where("points is not null")
    # A missing archive number marks the store's grade and sorts first.
    first = F.min_by("points", F.struct(F.col("grade_id").isNotNull(), "grade_id"))
    papers = graded.groupBy(*KEY, "subject").agg(first.alias("points"))
    papers = papers.withColumn("intake", F.substring("roll_no", 7, 2)).where(F.col("intake").rlike("^[0-9]{2}$"))
    g = papers.groupBy(*COHORT, "intake", "subject").agg(F.count("points").alias("graded"), F.sum("points").alias("_sum"))
    paper = Window.partitionBy(*COHORT, "subject")
    g = g.withColumn("_n2", F.sum("graded").over(paper) - F.col("graded"))
    g = g.withColumn("_sum2", F.sum("_sum").over(paper) - F.col("_sum"))
    return g.select(
        *COHORT, "intake", "subject", "graded", rounded_ratio("_sum", "graded").alias("avg_points"),
        rounded_ratio("_sum2", "_n2").alias("other_avg_points"),
        rounded_ratio(
            F.col("_sum") * F.col("_n2") - F.col("_sum2") * F.col("graded"), F.col("graded") * F.col("_n2")
        ).alias("difference"),
    )


def result_contradictions(store: DataFrame, scale: DataFrame) -> DataFrame:
    """Results whose status, grades and SGPA cannot all be right, one row per key and issue."""
    items = store.select(*KEY, "result_status", "sgpa", F.explode("subjects").alias("subject", "grade"))
    items = with_scale_points(items.withColumn("grade", normalize_token("grade")), scale)
    g = items.groupBy(*KEY).agg(
        F.first("result_status").alias("result_status"),
        safe_float(F.first("sgpa")).alias("sgpa"),
        F.count_if(F.col("grade") == FAIL_GRADE).alias("_f"),
        F.count_if(F.col("grade").isin(*FAILING_GRADES)).alias("_failing"),
        F.count_if(F.col("grade") != "").alias("_graded"),
        F.min("points").alias("_lo"), F.max("points").alias("_hi"),
    )
    status = status_class("result_status")
    issues = F.array(
        F.when((status == "pass") & (F.col("_f") > 0), "passed_with_f"),
        F.when((status == "fail") & (F.col("_graded") > 0) & (F.col("_failing") == 0), "failed_without_f"),
        F.when((F.col("sgpa") < F.col("_lo")) | (F.col("sgpa") > F.col("_hi")), "sgpa_outside_grades"),
    )
    return g.select(*KEY, F.explode(F.array_compact(issues)).alias("issue"), "result_status", "sgpa")


def revised_results(held: DataFrame, attempts: DataFrame) -> DataFrame:
    """Held results that differ from the latest result page of their key.

    ``attempts`` has every attempt's outcome, record and ``captured_at``.  Names
    are not compared; codes are compared as spelled.
    """
    fields = ("result_status", "sgpa", "cgpa", "subjects")
    latest = attempts.where(F.col("outcome") == OK).groupBy(*KEY).agg(
        F.max_by(F.struct("ingest_seq", *fields), F.struct("captured_at", "ingest_seq")).alias("seen")
    )
    both = held.select(*KEY, F.struct(*fields).alias("held")).join(latest, list(KEY))
    none = F.create_map().cast("map<string,string>")
    ours, theirs = F.coalesce("held.subjects", none), F.coalesce("seen.subjects", none)

    def differs(code: Column) -> Column:
        one_side = F.map_contains_key(ours, code) != F.map_contains_key(theirs, code)
        return one_side | (_token(F.try_element_at(ours, code)) != _token(F.try_element_at(theirs, code)))

    codes = F.array_sort(F.array_union(F.map_keys(ours), F.map_keys(theirs)))
    out = both.select(
        *KEY, F.when(is_not_registered("held.result_status"), "published").otherwise("revised").alias("change"),
        F.col("seen.ingest_seq").alias("seen_seq"),
        F.col("held.result_status").alias("held_status"), F.col("seen.result_status").alias("seen_status"),
        safe_float("held.sgpa").alias("held_sgpa"), safe_float("seen.sgpa").alias("seen_sgpa"),
        F.filter(codes, differs).alias("changed_subjects"),
        safe_float("held.cgpa").eqNullSafe(safe_float("seen.cgpa")).alias("_same_cgpa"),
    )
    same = (
        (_token("held_status") == _token("seen_status")) & F.col("held_sgpa").eqNullSafe(F.col("seen_sgpa"))
        & F.col("_same_cgpa") & (F.size("changed_subjects") == 0)
    )
    return out.where(~same).drop("_same_cgpa")


def _token(c) -> Column:
    return F.coalesce(normalize_token(c), F.lit(""))


def student_transcripts(store: DataFrame, scale: DataFrame) -> DataFrame:
    """Each student's grades from all semesters of a course, failed papers and the last known CGPA.

    Semesters are in the order of their numbers; those that are no number come last.
    """
    number = F.when(strip_ws("semester").rlike(INTEGER_TEXT), strip_ws("semester").try_cast("long"))
    rows = store.where(~is_not_registered("result_status")).select(
        "course_type", "roll_no", F.struct(number.isNull().alias("last"), number.alias("number"), "semester").alias("at"),
        safe_float("cgpa").alias("_cgpa"), F.explode_outer("subjects").alias("subject", "grade"),
    )
    rows = with_scale_points(rows.withColumn("grade", normalize_token("grade")), scale)
    entry = F.when(F.col("grade") != "", F.struct("at", "subject", "grade"))
    g = rows.groupBy("course_type", "roll_no").agg(
        F.array_sort(F.collect_set("at")).alias("_at"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
        F.count_if(F.col("grade") == FAIL_GRADE).alias("n_failed"),
        F.sum("points").alias("_sum"), F.count("points").alias("_n"),
        F.max_by("_cgpa", F.when(F.col("_cgpa").isNotNull(), F.col("at"))).alias("cgpa"),
    )
    line = F.transform("_entries", lambda e: F.struct(e["at"]["semester"].alias("semester"), e["subject"], e["grade"]))
    return g.select(
        "course_type", "roll_no", F.col("_at.semester").alias("semesters"),
        line.cast("array<struct<semester:string,subject:string,grade:string>>").alias("grades"),
        "n_failed", rounded_ratio("_sum", "_n").alias("avg_points"), "cgpa",
    )


def roll_stretches(keys: DataFrame, block: int = BLOCK) -> DataFrame:
    """Distinct keys as the longest inclusive roll ranges that hold no other key.

    Stretches are found inside blocks of ``block`` numbers first; only those
    that touch the edge of a block, at most two a block, are then joined up.
    """
    prefixed = F.col("roll_no").rlike(PREFIXED_ROLL)
    digits = F.when(prefixed, F.regexp_extract("roll_no", PREFIXED_ROLL, 2)).otherwise(F.col("roll_no"))
    series = [*COHORT, "_prefix", "_width"]
    numbered = keys.select(
        *KEY, F.when(prefixed, F.regexp_extract("roll_no", PREFIXED_ROLL, 1)).otherwise("").alias("_prefix"),
        F.length(digits).alias("_width"), digits.cast("long").alias("_n"),
    ).withColumn("_block", F.floor(F.col("_n") / block))
    place = F.row_number().over(Window.partitionBy(*series, "_block").orderBy("_n"))
    parts = numbered.withColumn("_run", F.col("_n") - place).groupBy(*series, "_block", "_run").agg(
        F.min("_n").alias("_lo"), F.max("_n").alias("_hi"),
        F.min_by("roll_no", "_n").alias("start_roll"), F.max_by("roll_no", "_n").alias("end_roll"),
    )
    edge = (F.pmod("_lo", F.lit(block)) == 0) | (F.pmod("_hi", F.lit(block)) == block - 1)
    order = Window.partitionBy(*series).orderBy("_lo")
    apart = F.coalesce(F.col("_lo") != F.lag("_hi").over(order) + 1, F.lit(True)).cast("int")
    joined = parts.where(edge).withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(order))
    joined = joined.groupBy(*series, "_run").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.min_by("start_roll", "_lo").alias("start_roll"), F.max_by("end_roll", "_hi").alias("end_roll"),
    )
    columns = [*COHORT, "start_roll", "end_roll", (F.col("_hi") - F.col("_lo") + 1).alias("n_keys")]
    return parts.where(~edge).select(*columns).unionByName(joined.select(*columns))
