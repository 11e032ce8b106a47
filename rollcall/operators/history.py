"""Every version of each result, with the time from which it was shown.

A version is a stretch of equal results: statuses and grades compare stripped
and upper-cased, SGPA and CGPA as numbers, subject codes as spelled; names do
not matter.  That comparison is an equivalence, so a page starts a version
exactly if it differs from the page before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.numbers import safe_float
from ..functions.text import normalize_token
from .outcomes import NOT_FOUND, OK, RECORD_FIELDS, STUB_STATUS

ROW = (*KEY, "seen_from", "ingest_seq", *RECORD_FIELDS)


def result_history(store: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per key and version, numbered from 1: the held record first, then result pages by capture time.

    ``attempts`` has every attempt's outcome, record and ``captured_at``.  A
    "not found" page gives a placeholder if the key has nothing before it.
    ``seen_to`` is the next version's ``seen_from``.

    Pages are compared within each hour first.  So a key that was captured
    very often is split over many tasks, and only its changes and one page an
    hour meet in one.
    """
    pages = attempts.where(F.col("outcome") == OK).withColumnRenamed("captured_at", "seen_from").select(*ROW)
    hour = F.floor(F.unix_seconds("seen_from") / 3600)
    pages = _changes(pages.withColumns({"hour": hour, "source": F.lit(1)}), (*KEY, "hour")).drop("hour")

    missing = attempts.where(F.col("outcome") == NOT_FOUND).groupBy(*KEY).agg(
        F.min(F.struct("captured_at", "ingest_seq")).alias("first"))
    stub = {name: F.lit("") for name in RECORD_FIELDS} | {
        "result_status": F.lit(STUB_STATUS), "subjects": F.create_map().cast("map<string,string>"),
        "seen_from": F.col("first.captured_at"), "ingest_seq": F.col("first.ingest_seq"), "source": F.lit(2)}
    held = store.withColumns({"seen_from": F.lit(None).cast("timestamp"), "source": F.lit(0)})
    rows = pages.unionByName(missing.withColumns(stub).drop("first")).unionByName(held.select(*ROW, "source"))

    order = _in_order(KEY)
    rows = rows.withColumn("place", F.row_number().over(order)).where("source < 2 or place = 1").drop("place")
    return _changes(rows, KEY).select(
        *KEY, F.row_number().over(order).cast("long").alias("version"), "seen_from",
        F.lead("seen_from").over(order).alias("seen_to"), "ingest_seq", *RECORD_FIELDS)


def _in_order(key: tuple[str, ...]):
    # Held records come before all pages.
    return Window.partitionBy(*key).orderBy(F.col("source") > 0, "seen_from", "ingest_seq")


def _changes(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows that differ from the one before them, and each key's first."""
    rows = rows.withColumn("content", _content())
    before = F.lag("content").over(_in_order(key))
    return rows.withColumn("before", before).where(~F.col("content").eqNullSafe(F.col("before"))).drop("content", "before")


def _content() -> Column:
    """What makes two results the same, in a form that can be compared."""
    subjects = F.coalesce("subjects", F.create_map().cast("map<string,string>"))
    grades = F.transform(F.map_entries(subjects), lambda e: F.struct(e["key"], _token(e["value"])))
    return F.struct(_token("result_status"), safe_float("sgpa"), safe_float("cgpa"), F.array_sort(grades))


def _token(text) -> Column:
    return F.coalesce(normalize_token(text), F.lit(""))
