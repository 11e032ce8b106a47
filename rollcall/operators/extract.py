"""Page extraction: header fields, subject rows, grades and records.

One tokenising pass (:func:`rollcall.functions.html.parse_html`) turns a page
into ``struct<text, ids, rows>``; every operator here is a native Column
expression over that struct, so extraction is one narrow stage with no
shuffle.  Per-page folding (the grade map) uses array functions on the page's
own rows instead of exploding and regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.html import parse_html, text_by_id_column
from ..functions.text import title_case

# The recognised grade tokens, in the order the portal lists them.
GRADE_TOKENS = ("O", "A+", "A", "B+", "B", "C+", "C", "D+", "D", "P", "F", "EX", "AB", "F(ABS)", "F (ABS)", "FAIL")

# A subject code at the start of a cell: 2-5 ASCII letters, an optional white
# space, an optional hyphen, any white space, then 3-5 digits.  (?U) makes \s
# and \d Unicode-aware, as the portal text needs.
SUBJECT_CODE = r"(?U)^[A-Za-z]{2,5}\s?-?\s*\d{3,5}"

# Element-id patterns of the header fields: (field, first choice, fallback).
HEADER_IDS = (
    ("name", "lblNameGrading", "lblName"),
    ("father_name", "lblFnameGrading", "lblFname"),
    ("result_status", "lblResultNew", "lblResult"),
    ("sgpa", "lblSGPA", None),
    ("cgpa", "lblcgpa", None),
)
ROLL_ID = "lblRollNo"
UNKNOWN_TITLE = "Unknown Subject"
MIN_CELLS = 3


def spread_pages(df: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """Spread pages evenly over all cores before the Python tokenizer.

    The tasks of a scan say little about where its pages are: a Parquet row
    group is read by one task, even when it holds a million pages and the file
    has many splits.
    """
    if key not in df.columns:
        return df
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming:
        tasks = max(tasks, df.rdd.getNumPartitions())
    return df.repartition(tasks, key)


def tokenize(df: DataFrame, html_col: str = "html", out: str = "page") -> DataFrame:
    """Add the tokenised page struct; select only the columns you need first."""
    return spread_pages(df).withColumn(out, parse_html(F.col(html_col)))


# -- header fields ----------------------------------------------------------

def field_by_id(page: Column, pattern: str) -> Column:
    """Text of the first element whose id contains ``pattern`` (any case); '' if none."""
    pat = pattern.lower()
    hits = F.filter(page["ids"], lambda e: F.lower(e["id"]).contains(pat))
    return F.coalesce(F.get(hits, 0)["text"], F.lit(""))


def _first_nonempty(page: Column, first: str, fallback: str | None) -> Column:
    a = field_by_id(page, first)
    if fallback is None:
        return a
    return F.when(a != "", a).otherwise(field_by_id(page, fallback))


def header_columns(page: Column, roll_no: Column) -> list[Column]:
    """roll_no, name, father_name, result_status, sgpa, cgpa of a page ('' when absent)."""
    roll = F.when(F.coalesce(roll_no, F.lit("")) == "", field_by_id(page, ROLL_ID)).otherwise(roll_no)
    cols = [roll.alias("roll_no")]
    for field, first, fallback in HEADER_IDS:
        cols.append(_first_nonempty(page, first, fallback).alias(field))
    return cols


def page_name(page: Column) -> Column:
    field, first, fallback = HEADER_IDS[0]
    return _first_nonempty(page, first, fallback)


# -- subject rows -----------------------------------------------------------

def code_index(cells: Column) -> Column:
    """0 or 1: the first of cells 0 and 1 that starts with a subject code; NULL if neither."""
    return (
        F.when(F.size(cells) < MIN_CELLS, F.lit(None).cast("int"))
        .when(F.get(cells, 0).rlike(SUBJECT_CODE), F.lit(0))
        .when(F.get(cells, 1).rlike(SUBJECT_CODE), F.lit(1))
    )


def code_of(cells: Column, idx: Column) -> Column:
    """The whole code cell upper-cased, suffix included."""
    return F.upper(F.get(cells, idx))


def grade_of(cells: Column, idx: Column) -> Column:
    """Rightmost cell after the code whose upper-case form is a grade token, upper-cased."""
    after = F.slice(cells, idx + 2, F.greatest(F.size(cells) - idx - 1, F.lit(0)))
    tokens = F.filter(F.transform(after, lambda c: F.upper(c)), lambda c: c.isin(*GRADE_TOKENS))
    return F.try_element_at(tokens, F.lit(-1))


def title_of(cells: Column, idx: Column) -> Column:
    nxt = F.get(cells, idx + 1)
    return F.when(F.length(nxt) > 5, title_case(nxt)).otherwise(F.lit(UNKNOWN_TITLE))


def graded_pairs(page: Column) -> Column:
    """The page's subject rows as (code, grade) pairs in row order, ungraded rows left out."""
    pairs = F.transform(
        page["rows"],
        lambda r: F.struct(code_of(r, code_index(r)).alias("code"), grade_of(r, code_index(r)).alias("grade")),
    )
    return F.filter(pairs, lambda p: p["code"].isNotNull() & p["grade"].isNotNull())


def grade_map(page: Column) -> Column:
    """Fold a page's graded subject rows into a map; the last row for a code wins.

    A left fold over the page's own pairs: each pair replaces any earlier
    entry for its code, so no shuffle or regrouping is needed.
    """
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        graded_pairs(page),
        empty,
        lambda acc, p: F.map_concat(
            F.map_filter(acc, lambda k, v: k != p["code"]), F.create_map(p["code"], p["grade"])
        ),
    )


# -- DataFrame operators ----------------------------------------------------

def html_strip(pages: DataFrame) -> DataFrame:
    """(ingest_seq, text): visible text of each page, script and style removed."""
    t = tokenize(pages.select("ingest_seq", "html"))
    return t.select("ingest_seq", F.col("page")["text"].alias("text"))


def html_field_by_id(pages: DataFrame, pattern: str = "lblSGPA") -> DataFrame:
    """(ingest_seq, value): text of the first element whose id contains ``pattern``."""
    t = spread_pages(pages.select("ingest_seq", "html"))
    return t.select("ingest_seq", text_by_id_column(F.col("html"), pattern).alias("value"))


def header_fields(pages: DataFrame) -> DataFrame:
    t = tokenize(pages.select("ingest_seq", "roll_no", "html"))
    return t.select("ingest_seq", *header_columns(F.col("page"), F.col("roll_no")))


def html_table_rows(pages: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """(ingest_seq, row_pos, cells) for every tr with at least ``min_cells`` cells."""
    t = tokenize(pages.select("ingest_seq", "html"))
    rows = t.select("ingest_seq", F.posexplode(F.col("page")["rows"]).alias("row_pos", "cells"))
    return rows.where(F.size("cells") >= min_cells).withColumn("row_pos", F.col("row_pos").cast("long"))


def subject_code(table_rows: DataFrame) -> DataFrame:
    idx = code_index(F.col("cells"))
    out = table_rows.withColumn("code_idx", idx).where(F.col("code_idx").isNotNull())
    return out.withColumn("code", code_of(F.col("cells"), F.col("code_idx")))


def subject_title(code_rows: DataFrame) -> DataFrame:
    return code_rows.select("ingest_seq", "row_pos", "code", title_of(F.col("cells"), F.col("code_idx")).alias("title"))


def grade_pick(code_rows: DataFrame) -> DataFrame:
    out = code_rows.select("ingest_seq", "row_pos", "code", grade_of(F.col("cells"), F.col("code_idx")).alias("grade"))
    return out.where(F.col("grade").isNotNull())


def parse_records(pages: DataFrame, keep: tuple[str, ...] = ("course_type", "semester")) -> DataFrame:
    """Page -> record: header fields plus the subject grade map.

    Pages with an empty name and no graded subjects give no record.  Output:
    ingest_seq, the ``keep`` columns, roll_no, name, father_name,
    result_status, sgpa, cgpa, subjects.
    """
    t = tokenize(pages.select("ingest_seq", *keep, "roll_no", "html"))
    t = t.select("ingest_seq", *keep, *header_columns(F.col("page"), F.col("roll_no")),
                 grade_map(F.col("page")).alias("subjects"))
    return t.where((F.col("name") != "") | (F.size("subjects") > 0))
