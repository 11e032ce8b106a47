"""The records store: validation, the one-row-per-key view, and checks on it.

The store may hold a key more than once; the copy with the smallest
``ingest_seq`` wins.  Picking it is one aggregation with ``min_by`` so that a
key held many times is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.numbers import safe_float
from ..functions.text import is_not_registered, normalize_token, strip_ws


def first_per_key(df: DataFrame, key=KEY, order: str = "ingest_seq") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (column order kept).

    A NULL ``order`` (records imported without an arrival number) sorts last
    but still counts, so a key held only by such rows keeps one of them.
    """
    rest = [c for c in df.columns if c not in key]
    rank = F.struct(F.col(order).isNull(), F.col(order))
    agg = df.groupBy(*key).agg(F.min_by(F.struct(*rest), rank).alias("_row"))
    return agg.select(*[F.col(c) for c in key], *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def valid_records(records: DataFrame) -> DataFrame:
    """Rows whose roll, stripped of Unicode white space, is neither empty nor 'nan'; roll stripped."""
    roll = strip_ws(F.col("roll_no"))
    out = records.withColumn("roll_no", roll)
    return out.where(F.col("roll_no").isNotNull() & (F.col("roll_no") != "") & (F.lower("roll_no") != "nan"))


def current_store(records: DataFrame) -> DataFrame:
    """The store as reports see it: valid rows, smallest ingest_seq per key."""
    return first_per_key(valid_records(records))


def done_keys(records: DataFrame) -> DataFrame:
    """Distinct keys the store already holds (stubs included)."""
    return valid_records(records).select(*KEY).distinct()


def parsed_scores(records: DataFrame) -> DataFrame:
    """safe_float of sgpa and cgpa per row: (ingest_seq, sgpa, cgpa)."""
    return records.select("ingest_seq", safe_float("sgpa").alias("sgpa"), safe_float("cgpa").alias("cgpa"))


def result_projection(records: DataFrame) -> DataFrame:
    """Report columns of every valid row: numeric SGPA and CGPA, no father's name or subjects."""
    return valid_records(records).select(
        "ingest_seq", *KEY, "name", "result_status",
        safe_float("sgpa").alias("sgpa"), safe_float("cgpa").alias("cgpa"),
    )


def report_rows(store: DataFrame) -> DataFrame:
    """Store rows in report form: key, name, status, numeric scores and the subject map."""
    return store.select(
        *KEY, "ingest_seq", "name", "result_status",
        safe_float("sgpa").alias("sgpa"), safe_float("cgpa").alias("cgpa"),
        F.coalesce(F.col("subjects"), F.create_map().cast("map<string,string>")).alias("subjects"),
    )


def gpa_validation(records: DataFrame) -> DataFrame:
    """Quarantine list of SGPA/CGPA texts that are missing, unreadable or out of range.

    Every valid row is checked (repeated keys included).  A value is missing
    when its stripped text is empty for a registered student, unreadable when
    text is present but not a finite decimal, and out of range when it parses
    outside 0-10.
    """
    v = valid_records(records)
    fields = F.array(
        F.struct(F.lit("sgpa").alias("field"), F.col("sgpa").alias("raw")),
        F.struct(F.lit("cgpa").alias("field"), F.col("cgpa").alias("raw")),
    )
    long = v.select("ingest_seq", *KEY, "result_status", F.inline(fields))
    stripped = F.coalesce(strip_ws("raw"), F.lit(""))
    value = safe_float("raw")
    issue = (
        F.when((stripped == "") & ~is_not_registered("result_status"), "missing")
        .when((stripped != "") & value.isNull(), "unreadable")
        .when((value < 0) | (value > 10), "out_of_range")
    )
    out = long.withColumn("issue", issue).where(F.col("issue").isNotNull())
    return out.select("ingest_seq", *KEY, "field", "raw", "issue")


# Fields compared between copies of a key, in report order.
CONFLICT_FIELDS = ("name", "father_name", "result_status", "sgpa", "cgpa", "subjects")


def store_conflicts(records: DataFrame) -> DataFrame:
    """Keys held more than once, with the fields on which the copies disagree.

    All copies are compared in one aggregation: a field disagrees when its
    least and greatest values differ, or when some copies are NULL and others
    are not.  Maps are compared as their sorted entries.
    """
    v = valid_records(records).withColumn("subjects", F.array_sort(F.map_entries("subjects")))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min("ingest_seq").alias("kept_seq")]
    for f in CONFLICT_FIELDS:
        aggs += [
            F.min(f).alias(f"{f}_lo"), F.max(f).alias(f"{f}_hi"),
            F.count_if(F.col(f).isNull()).alias(f"{f}_nulls"),
        ]
    g = v.groupBy(*KEY).agg(*aggs).where(F.col("n_rows") >= 2)
    flags = []
    for f in CONFLICT_FIELDS:
        nulls = F.col(f"{f}_nulls")
        differs = (F.col(f"{f}_lo") != F.col(f"{f}_hi")) | ((nulls > 0) & (nulls < F.col("n_rows")))
        flags.append(F.when(differs, F.lit(f)))
    return g.select(*KEY, "n_rows", "kept_seq", F.array_compact(F.array(*flags)).alias("differing"))


def status_vocabulary(store: DataFrame) -> DataFrame:
    """Normalised statuses per cohort: students carrying each and raw spellings mapping to it."""
    s = store.withColumn("status", normalize_token("result_status"))
    return s.groupBy("course_type", "semester", "status").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_distinct("result_status").alias("spellings"),
    )
