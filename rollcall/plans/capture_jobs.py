"""Jobs over the capture log: parsing, outcomes, resolution, merging and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators import extract as ex
from ..operators import history as hi
from ..operators import merge as mg
from ..operators import monitoring as mo
from ..operators import outcomes as oc
from ..operators import reviews as rv
from ..operators import store as st
from ..session import cut_lineage
from ..sources import tables as tb
from ..sources.sinks import write_partitioned


def _captures(spark: SparkSession, d: str) -> DataFrame:
    return tb.captures(spark, d)


def attempt_log(captures: DataFrame, materialize: bool = False) -> DataFrame:
    """Distinct attempts with outcome and, for result pages, the parsed record.

    This is the one place pages are tokenised for the resolution jobs.  With
    ``materialize`` it is written to the checkpoint folder, for callers that
    read it more than once.
    """
    att = oc.attempts(captures, with_records=True, keep=("captured_at",))
    return cut_lineage(att) if materialize else att


def resolutions(captures: DataFrame, att: DataFrame | None = None) -> DataFrame:
    """attempt_resolution with the record of each resolving attempt carried along."""
    att = attempt_log(captures) if att is None else att
    return oc.resolve(att, seqs=captures, carry=oc.RECORD_FIELDS)


def page_scan(spark, d):
    """One row per attempt, every column as stored; copies of an ingest_seq count once."""
    c = _captures(spark, d)
    return c.dropDuplicates(["ingest_seq"]).select(
        "ingest_seq", "run_id", "captured_at", *KEY, "alert_text", "html"
    )


def html_strip(spark, d):
    """Visible text of every captured page, scripts and styles removed."""
    return ex.html_strip(_captures(spark, d)).dropDuplicates(["ingest_seq"])


def html_field_by_id(spark, d, pattern: str = "lblSGPA"):
    """Per page: text of the first element whose id contains the pattern."""
    return ex.html_field_by_id(_captures(spark, d), pattern).dropDuplicates(["ingest_seq"])


def header_fields(spark, d):
    """Per page: name, father's name, status, SGPA and CGPA by element id."""
    return ex.header_fields(_captures(spark, d)).dropDuplicates(["ingest_seq"])


def _table_rows(spark, d):
    # Tokenise first and drop copies afterwards: the cell arrays are far smaller than the pages.
    rows = ex.html_table_rows(_captures(spark, d))
    return rows.dropDuplicates(["ingest_seq", "row_pos"])


def html_table_rows(spark, d):
    """Every table row with at least three cells, as its list of cell texts."""
    return _table_rows(spark, d)


def subject_code(spark, d):
    """Subject code cell of each table row, upper-cased as printed."""
    return ex.subject_code(_table_rows(spark, d)).select("ingest_seq", "row_pos", "code_idx", "code")


def subject_title(spark, d):
    """Title of each subject row, title-cased, or a placeholder."""
    return ex.subject_title(ex.subject_code(_table_rows(spark, d)))


def grade_pick(spark, d):
    """Grade of each subject row: the rightmost recognised grade token after the code."""
    return ex.grade_pick(ex.subject_code(_table_rows(spark, d)))


def grade_map(spark, d):
    """(ingest_seq, subject, grade): each page's map folded from its own rows, then exploded."""
    pages = _captures(spark, d).select("ingest_seq", "html")
    t = ex.tokenize(pages)
    m = t.select("ingest_seq", ex.grade_map(F.col("page")).alias("m")).dropDuplicates(["ingest_seq"])
    return m.select("ingest_seq", F.explode("m").alias("subject", "grade"))


def parse_results(spark, d):
    """Per page: the student record (header fields and subject grade map)."""
    recs = ex.parse_records(_captures(spark, d))
    return recs.dropDuplicates(["ingest_seq"]).select(
        "ingest_seq", "course_type", "semester", "roll_no", "name", "father_name", "result_status", "sgpa", "cgpa", "subjects"
    )


def blocked_pages(spark, d):
    """Per attempt: whether the page is an error or block response."""
    return oc.blocked_pages(_captures(spark, d))


def page_outcome(spark, d):
    """Per attempt: OK, NOT_FOUND, RETRY or BLOCKED by the portal's alert and page."""
    return oc.page_outcome(_captures(spark, d))


def attempt_resolution(spark, d):
    """Per run key: the first result or not-found within five attempts, else FAILED."""
    c = _captures(spark, d)
    att = oc.attempts(c)
    return oc.resolve(att, seqs=c).select(*oc.RUN_KEY, "resolution", "resolved_seq", "attempts")


def not_registered_stub(spark, d):
    """Placeholder records for run keys the portal reports as not found."""
    c = _captures(spark, d)
    return oc.not_registered_stub(oc.resolve(oc.attempts(c), seqs=c))


def skip_log_sink(spark, d, work: str | None = None):
    """Skip lines (run key and reason) for run keys not found or failed after retries.

    With ``work``, lines that the log ``skips`` there lacks are appended to it.
    """
    c = _captures(spark, d)
    lines = oc.skip_lines(oc.resolve(oc.attempts(c), seqs=c))
    if work:
        from .store_updates import log_skips

        lines = cut_lineage(lines)
        log_skips(lines, f"{work.rstrip('/')}/skips")
    return lines


def first_wins_dedup(spark, d):
    """Per key: the first OK record that arrived, and how many later ones were dropped."""
    c = _captures(spark, d)
    att = oc.attempts(c, with_records=True).where(F.col("outcome") == oc.OK)
    rec = att.select(*KEY, "ingest_seq", "name", "result_status", "sgpa", "cgpa", "subjects")
    return mg.first_wins_dedup(rec).select(
        *KEY, "ingest_seq", "name", "result_status", "sgpa", "cgpa", "subjects", "dropped"
    )


def _merged(spark: SparkSession, d: str, origin: bool) -> DataFrame:
    c = _captures(spark, d)
    store = st.current_store(tb.stored_records(spark, d))
    new = mg.resolved_records(resolutions(c))
    return mg.cumulative_merge(store, new, origin=origin)


def cumulative_merge(spark, d):
    """Stored records plus newly resolved keys the store lacks, with each row's origin."""
    m = _merged(spark, d, origin=True)
    return m.select(*KEY, "ingest_seq", "origin", "name", "result_status", "sgpa", "cgpa", "subjects")


def capture_merge_run(spark, d, work: str | None = None):
    """The store after merging every resolved capture: stored rows win, then first arrival.

    With ``work``, the store and skip log kept there are brought up to date, and that store is returned.
    """
    if work:
        from . import store_updates as su

        work = work.rstrip("/")
        su.seed_store(spark, f"{work}/store", tb.stored_records(spark, d))
        su.merge_captures_into_store(spark, tb.captures(spark, d), f"{work}/store", f"{work}/skips")
        m = st.current_store(tb.read_store(spark, f"{work}/store"))
    else:
        m = _merged(spark, d, origin=False)
    return m.select(*KEY, "ingest_seq", "name", "father_name", "result_status", "sgpa", "cgpa", "subjects")


def held_keys(spark: SparkSession, d: str) -> DataFrame:
    """Keys of :func:`capture_merge_run`, without reading more of a page than its outcome needs."""
    c = _captures(spark, d)
    resolved = oc.resolve(oc.attempts(c), seqs=c).where(F.col("resolution").isin(*oc.TERMINAL))
    return st.done_keys(tb.stored_records(spark, d)).unionByName(resolved.select(*KEY))


def revised_results(spark, d):
    """Held results that the portal has since changed or published, for review; the store stays as it is."""
    c = _captures(spark, d)
    att = attempt_log(c, materialize=True)
    new = mg.resolved_records(resolutions(c, att))
    return rv.revised_results(mg.cumulative_merge(st.current_store(tb.stored_records(spark, d)), new), att)


def result_history(spark, d, work: str | None = None):
    """Every version of each result that the store held or the portal showed, with its dates.

    With ``work``, the history is written to ``history`` there; the store stays as it is.
    """
    att = attempt_log(_captures(spark, d), materialize=True)
    history = hi.result_history(st.current_store(tb.stored_records(spark, d)), att)
    if work:
        write_partitioned(history, f"{work.rstrip('/')}/history")
    return history


def student_transcripts(spark, d):
    """Each student's grades from all semesters of a course, with failed papers still to clear."""
    return rv.student_transcripts(_merged(spark, d, origin=False), tb.grade_scale(spark, d))


def most_retried_keys(spark, d, k: int = 20):
    """The k keys that cost the most fetch attempts."""
    return mo.most_retried_keys(oc.attempts(_captures(spark, d)), k)


def late_captures(spark, d):
    """Attempts captured before pages that arrived earlier, with how late they were."""
    att = _captures(spark, d).select("ingest_seq", "run_id", "captured_at").dropDuplicates(["ingest_seq"])
    return mo.late_captures(att)


def block_episodes(spark, d):
    """Per run: each unbroken stretch of block pages."""
    att = oc.attempts(_captures(spark, d), keep=("captured_at",))
    return mo.block_episodes(att)


def resolution_latency(spark, d):
    """Per run: resolved keys, attempts they took and time to resolution."""
    c = _captures(spark, d)
    att = cut_lineage(oc.attempts(c, keep=("captured_at",)))
    return mo.resolution_latency(att, oc.resolve(att, seqs=c))


def duplicate_capture_audit(spark, d):
    """Per run: capture rows delivered more than once."""
    return mo.duplicate_capture_audit(_captures(spark, d))


def capture_outcome_profile(spark, d):
    """Per run: attempts by outcome, keys touched and capture time span."""
    return mo.capture_outcome_profile(oc.attempts(_captures(spark, d), keep=("captured_at",)))


def approx_distinct_rolls(spark, d):
    """Per cohort: approximate distinct roll numbers and exact attempts."""
    return mo.approx_distinct_rolls(_captures(spark, d))


def key_parts(spark, d):
    """Per captured roll: prefix, serial, width, round trip and college."""
    return mo.key_parts(_captures(spark, d))


def page_layout_clusters(spark, d):
    """Captured pages grouped by their element-id skeleton, to spot layout changes."""
    return mo.page_layout_clusters(_captures(spark, d))
