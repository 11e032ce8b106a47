"""Jobs over the records store: reports, analytics and store checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..operators import analytics as an
from ..operators import ranking as rk
from ..operators import reshape as rs
from ..operators import reviews as rv
from ..operators import store as st
from ..operators import timetable as tt
from ..sources import tables as tb
from ..sources.sinks import REPORTS, write_report


# Columns each family of jobs reads from the store; the rest are pruned before
# the one-row-per-key step, which otherwise carries every column.
SCORES = ("ingest_seq", *KEY, "name", "result_status", "sgpa", "cgpa")
ALL = (*SCORES, "father_name", "subjects")


def _store(spark: SparkSession, d: str, columns=ALL) -> DataFrame:
    records = tb.stored_records(spark, d)
    return st.current_store(records.select(*[c for c in records.columns if c in columns]))


def _ranked(spark: SparkSession, d: str, max_rank: int | None = None, columns=ALL) -> DataFrame:
    store = _store(spark, d, columns)
    if "subjects" not in store.columns:
        store = store.withColumn("subjects", F.lit(None).cast("map<string,string>"))
    return rk.rank_by_sgpa(st.report_rows(store), max_rank=max_rank)


def results_scan(spark, d):
    """The stored results table, read with its declared schema (missing reads as empty)."""
    return tb.read_store(spark, tb.table_path(d, "stored_records"))


def valid_records(spark, d):
    """Stored rows with a usable roll number, roll stripped; repeated keys kept."""
    return st.valid_records(tb.stored_records(spark, d)).select(
        "ingest_seq", *KEY, "name", "father_name", "result_status", "sgpa", "cgpa", "subjects"
    )


def safe_float(spark, d):
    """SGPA and CGPA of every stored row read as finite numbers (NULL otherwise)."""
    return st.parsed_scores(tb.stored_records(spark, d))


def result_projection(spark, d):
    """Report columns of every valid stored row, with numeric SGPA and CGPA."""
    return st.result_projection(tb.stored_records(spark, d))


def done_keys(spark, d):
    """Distinct keys the store holds (stubs included), used to skip work on resume."""
    return st.done_keys(tb.stored_records(spark, d))


def rank_by_sgpa(spark, d):
    """Each cohort's students ranked 1..n by SGPA, missing last, ties by roll number."""
    return _ranked(spark, d, columns=SCORES).select(*KEY, "rank", "name", "result_status", "sgpa", "cgpa")


def sort_by_sgpa(spark, d):
    """All stored results in report order with a global position."""
    return rk.sort_by_sgpa(_ranked(spark, d, columns=SCORES))


def top_ranked(spark, d, k: int = 3):
    """Ranks 1..k of each cohort without not-registered stubs (which keep their rank)."""
    store = _store(spark, d, SCORES).withColumn("subjects", F.lit(None).cast("map<string,string>"))
    r = rk.top_ranked(st.report_rows(store), k)
    return r.select(*KEY, "rank", "name", "sgpa")


def college_toppers(spark, d, k: int = 3):
    """Top k students by SGPA per college within each cohort."""
    store = _store(spark, d, SCORES).withColumn("subjects", F.lit(None).cast("map<string,string>"))
    return rk.college_toppers(st.report_rows(store), k)


def topper_stability(spark, d, k: int = 3):
    """Per cohort: how many of its top-k students are top-k again in the next semester."""
    store = _store(spark, d, SCORES).withColumn("subjects", F.lit(None).cast("map<string,string>"))
    return rk.topper_stability(st.report_rows(store), k)


def batch_summary(spark, d):
    """Per cohort: students, passed, failed, pass percentage and mean SGPA."""
    return an.batch_summary(_store(spark, d, SCORES))


def avg_sgpa(spark, d):
    """Exact mean SGPA per cohort over readable values, half-even to 2 places."""
    return an.avg_sgpa(_store(spark, d, SCORES))


def subject_pass_fail(spark, d):
    """Per cohort and subject: appeared, passed, failed and pass percentage."""
    return an.subject_pass_fail(_store(spark, d))


def subject_avg_points(spark, d):
    """Per cohort and subject: mean grade points over grades that carry points."""
    return an.subject_avg_points(_store(spark, d), tb.grade_scale(spark, d))


def grade_points(spark, d):
    """Grade points of every stored subject grade by the grade scale."""
    return an.grade_points(_store(spark, d), tb.grade_scale(spark, d))


def failed_subjects(spark, d):
    """Per student: subjects graded F, sorted and joined, and how many."""
    return an.failed_subjects(_store(spark, d))


def backlog_list(spark, d):
    """Students with a failing status or any F grade, in rank order."""
    return an.backlog_list(_ranked(spark, d))


def status_class(spark, d):
    """Report class of each student's status: not registered, fail, pass or other."""
    return an.status_classes(_store(spark, d, SCORES))


def grade_class(spark, d):
    """Class of each registered student's subject grade: fail, ok or none."""
    return an.grade_classes(_store(spark, d))


def grade_distribution(spark, d):
    """Per cohort, subject and grade: students and their share."""
    return an.grade_distribution(_store(spark, d))


def college_pass_rates(spark, d):
    """Per cohort and college: totals, passes, pass percentage, mean SGPA and rank."""
    return an.college_pass_rates(_store(spark, d))


def cohort_dashboard(spark, d):
    """One line per cohort: pass figures, backlog size, hardest subject, best SGPA."""
    return an.cohort_dashboard(_store(spark, d))


def subject_difficulty(spark, d, min_appeared: int = 10):
    """Subjects with enough students ranked by failure rate across all cohorts."""
    return an.subject_difficulty(_store(spark, d), min_appeared)


def student_semester_history(spark, d):
    """Each student's semesters of a course with the SGPA change from the previous one."""
    return an.student_semester_history(_store(spark, d, SCORES))


def subject_backlog_roster(spark, d):
    """Per cohort and subject: the students who must repeat it."""
    return an.subject_backlog_roster(_store(spark, d))


def status_vocabulary(spark, d):
    """Normalised statuses per cohort with their students and raw spellings."""
    return st.status_vocabulary(_store(spark, d, SCORES))


def gpa_validation(spark, d, work: str | None = None):
    """Quarantine list of SGPA/CGPA texts that are missing, unreadable or out of range.

    With ``work``, values not yet in the table ``quarantined_scores`` there are appended to it.
    """
    found = st.gpa_validation(tb.stored_records(spark, d))
    if work:
        from .store_updates import quarantine_new

        quarantine_new(found, f"{work.rstrip('/')}/quarantined_scores")
    return found


def subject_code_variants(spark, d):
    """Subject codes of a cohort that differ only by case, spaces, hyphens or dots."""
    return an.subject_code_variants(_store(spark, d))


def store_conflicts(spark, d):
    """Keys stored more than once, with the fields on which the copies disagree."""
    return st.store_conflicts(tb.stored_records(spark, d))


def subject_catalog(spark, d):
    """Distinct subject codes per cohort in code-point order (the wide report's columns)."""
    return an.subject_catalog(_store(spark, d))


def approx_sgpa_quantiles(spark, d):
    """Approximate SGPA quartiles and 90th percentile per cohort."""
    return an.approx_sgpa_quantiles(_store(spark, d, SCORES))


def report_labels(spark, d, institution: str = ""):
    """Per cohort: the report title and the pass percentage as display text."""
    return an.report_labels(an.batch_summary(_store(spark, d, SCORES)), institution)


def subject_pass_trend(spark, d):
    """Per course and subject: pass figures by semester and the change from the previous one."""
    return an.subject_pass_trend(_store(spark, d))


def grade_inflation(spark, d):
    """Per intake and subject: mean grade points against the course's other intakes in the same semester."""
    return rv.grade_inflation(_store(spark, d), tb.archived_grades(spark, d), tb.grade_scale(spark, d))


def result_contradictions(spark, d):
    """Stored results whose status, grades and SGPA contradict each other."""
    return rv.result_contradictions(_store(spark, d), tb.grade_scale(spark, d))


def grade_pivot(spark, d):
    """Wide results: report columns, then one column per subject code of the store."""
    # The code list comes from the store itself, without the ranking work.
    return rs.grade_pivot(_ranked(spark, d), catalog=rs.subject_codes(_store(spark, d, ("ingest_seq", *KEY, "subjects"))))


def build_report(spark, d, work: str | None = None):
    """Ranked results with the subject map: the rows of the results table.

    With ``work``, all report tables are written to ``report`` there, the wide results too.
    """
    if work:
        from ..session import cut_lineage

        tables = report_tables(cut_lineage(_store(spark, d)), tb.grade_scale(spark, d))
        write_report(tables, f"{work.rstrip('/')}/report")
        return tables["results"]
    return _ranked(spark, d).select(*KEY, "rank", "name", "result_status", "sgpa", "cgpa", "subjects")


def reexam_timetable(spark, d):
    """A re-examination slot for every paper with failed students, so that no student has two at once."""
    return tt.reexam_timetable(_store(spark, d))


def report_tables(store: DataFrame, scale: DataFrame) -> dict[str, DataFrame]:
    """The four report tables of a store (one row per key): results, summary, subjects, backlog."""
    ranked = rk.rank_by_sgpa(st.report_rows(store))
    results = ranked.select(*KEY, "rank", "name", "result_status", "sgpa", "cgpa", "subjects")
    subjects = an.subject_stats(store, scale).select(
        *COHORT, "subject", "appeared", "passed", "failed", "pass_pct", "has_failures", "graded", "avg_points"
    )
    return {
        "results": results,
        "summary": an.batch_summary(store),
        "subject_analysis": subjects,
        "backlog": an.backlog_list(ranked),
    }


def report_sink(spark, d, out_dir: str | None = None):
    """Write the report tables per cohort and return rows written per table and cohort."""
    from ..session import cut_lineage, work_dir

    out_dir = out_dir or work_dir(spark, "report")
    # The four tables all read the one-row-per-key store: build it once.
    store = cut_lineage(_store(spark, d))
    tables = report_tables(store, tb.grade_scale(spark, d))
    written = write_report(tables, out_dir, wide=False)
    cohorts = tables["summary"].select(*COHORT)
    parts = []
    for name in REPORTS:
        if name not in written:
            continue
        back = spark.read.schema(tables[name].schema).parquet(written[name])
        back = back.join(cohorts, on=list(COHORT), how="left_semi")
        parts.append(back.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(name).alias("report"), *COHORT, "rows_written"))
    if not parts:
        return spark.createDataFrame([], "report string, course_type string, semester string, rows_written bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
