"""Fetch outcomes: classifying attempts and resolving each run key.

An attempt is one captured page (one ``ingest_seq``; re-delivered copies are
identical).  Its outcome follows the portal's rules in order: a not-found
alert, any other alert (retry), a result page with a parsed name (OK), a
"No Result"/not-found page, and otherwise a block page or a retry.

Only pages that can be OK are tokenised; everything else is decided by JVM
string tests.  The pages are shuffled once, to spread them over all cores;
copies are removed after the pages are reduced to a few small columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.html import page_name as name_only
from ..functions.html import parse_html
from .extract import grade_map, header_columns, page_name, spread_pages

OK, NOT_FOUND, RETRY, BLOCKED, FAILED = "OK", "NOT_FOUND", "RETRY", "BLOCKED", "FAILED"
TERMINAL = (OK, NOT_FOUND)
MAX_ATTEMPTS = 5

# Lower-case phrases that mark an error or block page.
BLOCK_PHRASES = ("service unavailable", "access denied", "403 forbidden", "too many requests")
# Lower-case alert fragments that mean the roll does not exist.
NOT_FOUND_ALERTS = ("not found", "enrollment")
# Exact-case markers of a result page.
RESULT_MARKERS = ("pnlGrading", "lblNameGrading")
NO_RESULT_MARKER = "No Result"
NOT_FOUND_PAGE = "not found"

REASON_NOT_FOUND = "No result found on portal"
REASON_FAILED = "Failed after retries"
REASON_NOT_ATTEMPTED = "Not attempted"
STUB_STATUS = "NOT REGISTERED"
RUN_KEY = ("run_id", *KEY)
RECORD_FIELDS = ("name", "father_name", "result_status", "sgpa", "cgpa", "subjects")


def blocked(html: Column) -> Column:
    low = F.lower(html)
    out = F.lit(False)
    for phrase in BLOCK_PHRASES:
        out = out | low.contains(phrase)
    return out


def has_result_marker(html: Column) -> Column:
    out = F.lit(False)
    for m in RESULT_MARKERS:
        out = out | html.contains(m)
    return out


def outcome_rule(alert: Column, html: Column, name: Column) -> Column:
    """The outcome of one attempt; ``name`` is the parsed name (only read for marker pages)."""
    low_alert = F.lower(alert)
    nf_alert = F.lit(False)
    for frag in NOT_FOUND_ALERTS:
        nf_alert = nf_alert | low_alert.contains(frag)
    return (
        F.when(alert.isNotNull() & nf_alert, F.lit(NOT_FOUND))
        .when(alert.isNotNull(), F.lit(RETRY))
        .when(has_result_marker(html) & (F.coalesce(name, F.lit("")) != ""), F.lit(OK))
        .when(html.contains(NO_RESULT_MARKER) | F.lower(html).contains(NOT_FOUND_PAGE), F.lit(NOT_FOUND))
        .when(blocked(html), F.lit(BLOCKED))
        .otherwise(F.lit(RETRY))
    )


def classify(captures: DataFrame, with_records: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per capture row (copies not yet removed) with ``outcome``.

    Pages without an alert and with a result marker are tokenised: only as
    far as their name is decided when the outcome is all that is needed, in
    full with ``with_records``, whose rows then carry the parsed record fields.
    Output: ingest_seq, run_id, key, ``keep`` columns, outcome
    [, name, father_name, result_status, sgpa, cgpa, subjects].
    """
    base = captures.select("ingest_seq", "run_id", *KEY, *keep, "alert_text", "html")
    needs_parse = F.col("alert_text").isNull() & has_result_marker(F.col("html"))
    # Only candidate result pages reach the Python tokenizer; the others get NULL.
    t = spread_pages(base).withColumn("_html", F.when(needs_parse, F.col("html")))
    if not with_records:
        # The outcome needs only the page's name: tokenise each page just far enough.
        t = t.withColumn("_name", name_only(F.col("_html"))).drop("_html")
        rule = outcome_rule(F.col("alert_text"), F.col("html"), F.col("_name"))
        return t.select("ingest_seq", "run_id", *KEY, *keep, rule.alias("outcome"))
    t = t.withColumn("page", parse_html(F.col("_html"))).drop("_html")
    page = F.col("page")
    cols = ["ingest_seq", "run_id", *KEY, *keep,
            outcome_rule(F.col("alert_text"), F.col("html"), page_name(page)).alias("outcome")]
    hdr = header_columns(page, F.col("roll_no"))
    cols += [c for c in hdr[1:]]
    cols += [grade_map(page).alias("subjects")]
    return t.select(*cols)


def attempts(captures: DataFrame, with_records: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct attempts (one row per ingest_seq) with their outcome (see :func:`classify`)."""
    return classify(captures, with_records, keep).dropDuplicates(["ingest_seq"])


def page_outcome(captures: DataFrame) -> DataFrame:
    return attempts(captures).select("ingest_seq", "run_id", *KEY, "outcome")


def blocked_pages(captures: DataFrame) -> DataFrame:
    return captures.select("ingest_seq", blocked(F.col("html")).alias("blocked")).dropDuplicates(["ingest_seq"])


def resolve(att: DataFrame, seqs: DataFrame | None = None, limit: int = MAX_ATTEMPTS,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Per run key: the first OK/NOT_FOUND within its first ``limit`` attempts, else FAILED.

    ``att`` holds distinct attempts (ingest_seq, run_id, key, outcome and any
    ``carry`` columns, e.g. the parsed record).  One aggregation finds each
    run key's attempt count and first terminal attempt, carrying that
    attempt's columns along.  Separately, the ``limit``-th smallest
    ingest_seq of each run key comes from ``seqs`` (run key and ingest_seq;
    copies allowed, so the raw captures will do and no page is classified
    twice): ``dense_rank() <= limit`` is planned as a group limit that keeps
    at most ``limit`` rows per run key and task before the shuffle, so a run
    key retried very many times costs no more than any other.  The run key is
    resolved when its first terminal attempt is not later than that seq.
    Output: run_id, key, resolution, resolved_seq, attempts, ``carry``.
    """
    seqs = att if seqs is None else seqs
    terminal = F.col("outcome").isin(*TERMINAL)
    first = F.min_by(F.struct("ingest_seq", "outcome", *carry), F.when(terminal, F.col("ingest_seq")))
    g = att.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("attempts"), first.alias("_first"))
    order = Window.partitionBy(*RUN_KEY).orderBy("ingest_seq")
    window_end = (
        seqs.select(*RUN_KEY, "ingest_seq")
        .withColumn("_r", F.dense_rank().over(order))
        .where(F.col("_r") <= limit)
        .groupBy(*RUN_KEY)
        .agg(F.max("ingest_seq").alias("_last_allowed"))
    )
    out = g.join(window_end, on=list(RUN_KEY), how="left")
    t = F.col("_first")["ingest_seq"]
    ok = t.isNotNull() & (t <= F.col("_last_allowed"))
    return out.select(
        *RUN_KEY,
        F.when(ok, F.col("_first")["outcome"]).otherwise(F.lit(FAILED)).alias("resolution"),
        F.when(ok, t).alias("resolved_seq"),
        F.col("attempts").cast("long"),
        *[F.when(ok, F.col("_first")[c]).alias(c) for c in carry],
    )


def not_registered_stub(resolutions: DataFrame) -> DataFrame:
    """NOT_FOUND run keys as placeholder records that mark the key done."""
    nf = resolutions.where(F.col("resolution") == NOT_FOUND)
    return nf.select(
        *RUN_KEY, F.col("resolved_seq").alias("ingest_seq"),
        F.lit("").alias("name"), F.lit("").alias("father_name"), F.lit(STUB_STATUS).alias("result_status"),
        F.lit("").alias("sgpa"), F.lit("").alias("cgpa"), F.create_map().cast("map<string,string>").alias("subjects"),
    )


def skip_lines(resolutions: DataFrame) -> DataFrame:
    """A reason for every run key that ended without a record."""
    reason = F.when(F.col("resolution") == NOT_FOUND, REASON_NOT_FOUND).when(F.col("resolution") == FAILED, REASON_FAILED)
    out = resolutions.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(*RUN_KEY, "reason")


def skip_reasons(range_keys: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Every requested run key without a record: not found, failed, or never attempted."""
    r = range_keys.select(*RUN_KEY).join(resolutions.select(*RUN_KEY, "resolution"), on=list(RUN_KEY), how="left")
    reason = (
        F.when(F.col("resolution").isNull(), REASON_NOT_ATTEMPTED)
        .when(F.col("resolution") == NOT_FOUND, REASON_NOT_FOUND)
        .when(F.col("resolution") == FAILED, REASON_FAILED)
    )
    out = r.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(*RUN_KEY, "reason")
