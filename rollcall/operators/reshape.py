"""Wide and long result tables.

The store keeps grades as a map (one canonical long form).  The wide report
(one column per subject code) is produced last, from the codes that actually
occur, and wide exports from older tools are turned back into maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..sources.schemas import LEGACY_BASE
from ..functions.text import blank_to_empty, blank_to_null, strip_ws


def subject_columns(sheet: DataFrame, base=LEGACY_BASE) -> list[str]:
    """Every column of a wide sheet that is not a base column is a subject."""
    return [c for c in sheet.columns if c not in base]


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def sheet_subjects_map(sheet: DataFrame, base=LEGACY_BASE):
    """A map of subject column -> stripped cell, leaving out NULL, '' and 'nan' cells."""
    subjects = subject_columns(sheet, base)
    if not subjects:
        return F.create_map().cast("map<string,string>")
    m = F.map_from_arrays(F.array(*[F.lit(s) for s in subjects]), F.array(*[blank_to_null(_quoted(s)) for s in subjects]))
    return F.map_filter(m, lambda k, v: v.isNotNull())


def valid_sheet_lines(sheet: DataFrame) -> DataFrame:
    roll = blank_to_null("roll_no")
    return sheet.withColumn("roll_no", roll).where(F.col("roll_no").isNotNull())


def rejected_sheet_lines(sheet: DataFrame) -> DataFrame:
    """Quarantine: sheet lines whose roll is NULL, blank or 'nan'."""
    return sheet.where(blank_to_null("roll_no").isNull()).select(
        "sheet_id", *COHORT, "sheet_rank", "roll_no", F.lit("missing roll number").alias("reason")
    )


def grade_unpivot(sheet: DataFrame) -> DataFrame:
    """One row per sheet line and subject cell that holds a grade (case kept)."""
    lines = valid_sheet_lines(sheet)
    long = lines.select("sheet_id", "sheet_rank", *COHORT, "roll_no", F.explode(sheet_subjects_map(sheet)).alias("subject", "grade"))
    return long


def legacy_records(sheet: DataFrame) -> DataFrame:
    """Sheet lines as store records, one per key: smallest sheet_id, then smallest numeric rank."""
    lines = valid_sheet_lines(sheet)
    rec = lines.select(
        *KEY,
        F.lit(None).cast("long").alias("ingest_seq"),
        blank_to_empty("name").alias("name"),
        F.lit("").alias("father_name"),
        blank_to_empty("result").alias("result_status"),
        blank_to_empty("sgpa").alias("sgpa"),
        blank_to_empty("cgpa").alias("cgpa"),
        sheet_subjects_map(sheet).alias("subjects"),
        F.col("sheet_id").alias("_sheet"),
        strip_ws("sheet_rank").try_cast("long").alias("_rank"),
        F.col("sheet_rank").alias("_rank_text"),
    )
    order = F.struct(F.col("_sheet"), F.coalesce(F.col("_rank"), F.lit(2**63 - 1)), F.col("_rank_text"))
    rest = ["ingest_seq", "name", "father_name", "result_status", "sgpa", "cgpa", "subjects"]
    g = rec.groupBy(*KEY).agg(F.min_by(F.struct(*rest), order).alias("_r"))
    return g.select(*KEY, *[F.col("_r")[c].alias(c) for c in rest])


def import_legacy(store: DataFrame, sheet: DataFrame) -> DataFrame:
    """The store plus imported keys it lacks; imported rows have NULL ingest_seq."""
    old = store.select(*KEY, "ingest_seq", "name", "father_name", "result_status", "sgpa", "cgpa", "subjects")
    new = legacy_records(sheet).join(old.select(*KEY), on=list(KEY), how="left_anti")
    return old.unionByName(new)


def column_widths(sheet: DataFrame, lo: int = 8, hi: int = 40, pad: int = 3) -> DataFrame:
    """Display width per sheet and column: longest text (header included) + pad, clamped."""
    cols = [c for c in sheet.columns if c not in ("sheet_id", "course_type", "semester")]
    aggs = [F.max(F.length(_quoted(c))).alias(c) for c in cols]
    g = sheet.groupBy("sheet_id").agg(*aggs)
    long = g.select("sheet_id", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]), F.array(*[_quoted(c).cast("long") for c in cols])
    )).alias("column_name", "_len"))
    longest = F.greatest(F.length("column_name").cast("long"), F.coalesce(F.col("_len"), F.lit(0).cast("long")))
    width = F.least(F.lit(hi), F.greatest(F.lit(lo), longest + pad)).cast("long")
    return long.select("sheet_id", "column_name", width.alias("width"))


REPORT_COLUMNS = ("course_type", "semester", "rank", "roll_no", "name", "result_status", "sgpa", "cgpa")


def grade_pivot(ranked: DataFrame, catalog: list[str] | None = None, layout: str = "names") -> DataFrame:
    """Wide results: report columns, then the grades laid out one column per subject.

    ``layout="names"``: one column per distinct code of the input (code-point
    order), '' where a student has none; ``catalog`` fixes the codes.  Only
    that list of codes reaches the driver.
    ``layout="positions"``: a cohort only has its own few dozen codes, so
    each row carries its cohort's codes in ``subject_codes`` and the grades in
    ``grade_1 .. grade_K`` (K = the largest cohort catalog), column i holding
    the grade of the cohort's i-th code.  Its width does not grow with the
    number of cohorts.
    Codes that differ only by case get columns of their own: Spark resolves names
    without regard to case, so the second one is called ``code (2)``.
    """
    if layout == "positions":
        return _pivot_by_position(ranked)
    catalog = subject_codes(ranked) if catalog is None else catalog
    base = [c for c in REPORT_COLUMNS if c in ranked.columns]
    # One SQL expression per code, handed to the JVM in a single call.
    names = column_names(catalog, base)
    wide = [f"coalesce(try_element_at(subjects, {_sql_string(s)}), '') AS {_sql_name(n)}" for s, n in zip(catalog, names)]
    return ranked.selectExpr(*[_sql_name(c) for c in base], *wide)


def column_names(codes: list[str], taken: list[str] | tuple[str, ...] = ()) -> list[str]:
    """A column name per code, unique without regard to case."""
    used, names = {c.lower() for c in taken}, []
    for code in codes:
        name, n = code, 2
        while name.lower() in used:
            name, n = f"{code} ({n})", n + 1
        used.add(name.lower())
        names.append(name)
    return names


def subject_codes(rows: DataFrame) -> list[str]:
    """Distinct subject codes of ``rows`` in code-point order."""
    return [r["s"] for r in rows.select(F.explode(F.map_keys("subjects")).alias("s")).distinct().orderBy("s").collect()]


def _pivot_by_position(ranked: DataFrame) -> DataFrame:
    codes = ranked.select(*COHORT, F.explode(F.map_keys("subjects")).alias("s")).distinct()
    catalogs = codes.groupBy(*COHORT).agg(F.array_sort(F.collect_list("s")).alias("subject_codes"))
    width = catalogs.agg(F.max(F.size("subject_codes"))).first()[0] or 0
    base = [c for c in REPORT_COLUMNS if c in ranked.columns]
    rows = ranked.join(catalogs, on=list(COHORT), how="left").withColumn(
        "subject_codes", F.coalesce("subject_codes", F.array().cast("array<string>")))
    grades = F.transform("subject_codes", lambda c: F.coalesce(F.try_element_at(F.col("subjects"), c), F.lit("")))
    rows = rows.withColumn("_g", grades)
    cols = [F.coalesce(F.get(F.col("_g"), i), F.lit("")).alias(f"grade_{i + 1}") for i in range(width)]
    return rows.select(*base, "subject_codes", *cols)


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(s: str) -> str:
    return "`" + s.replace("`", "``") + "`"


def wide_to_subjects(wide: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """A wide results table (or its CSV export, all text) back to one subject map per row.

    Every column outside ``base`` is a subject; cells that are NULL, blank or
    'nan' are left out, the others are kept stripped.
    """
    return wide.select(*[_quoted(c) for c in base if c in wide.columns],
                       sheet_subjects_map(wide, base).alias("subjects"))
