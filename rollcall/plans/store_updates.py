"""Jobs that update durable tables: the records store, the skip log, reports.

The store is append-only: a job computes the records of keys the store does
not hold yet, materialises them (so the append never reads the path it
writes), and appends them partitioned by cohort.  Running a job twice on the
same input therefore adds nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..operators import merge as mg
from ..operators import outcomes as oc
from ..operators import reshape as rs
from ..functions.numbers import rounded_ratio
from ..operators.analytics import cohort_aggregates
from ..operators.store import current_store, done_keys, valid_records
from ..session import cut_lineage, work_dir
from ..sources import sinks
from ..sources.paths import path_exists
from ..sources.schemas import RECORDS
from ..sources import tables as tb
from ..sources.tables import read_store
from .capture_jobs import resolutions
from .store_jobs import report_tables

SKIP_COLUMNS = ("run_id", *KEY, "reason")


def seed_store(spark: SparkSession, store_path: str, seed: DataFrame) -> None:
    """Create the store from ``seed`` records when it does not exist yet."""
    if not path_exists(spark, store_path):
        sinks.append_records(valid_records(seed).select(*RECORDS.fieldNames()), store_path)


def read_skip_log(spark: SparkSession, path: str) -> DataFrame:
    schema = "roll_no string, reason string, run_id long, course_type string, semester string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**sinks.SKIP_FORMAT).csv(path)


def merge_captures_into_store(spark: SparkSession, captures: DataFrame, store_path: str, skip_log_path: str,
                              resolved: DataFrame | None = None) -> dict:
    """The main run: resolve every captured attempt, append new keys and skip lines.

    Stored rows always win and are never rewritten; among new records the
    first resolving arrival wins.  Skip lines (roll, reason; one per run key
    not found or failed after retries) are appended under the cohort's folder,
    and lines a run already has are not written again.  ``resolved`` are the
    captures' resolutions with records, where the caller has them already.
    """
    store = current_store(read_store(spark, store_path))
    res = cut_lineage(resolutions(captures)) if resolved is None else resolved
    fresh = mg.first_arrivals(mg.resolved_records(res)).join(store.select(*KEY), on=list(KEY), how="left_anti")
    fresh = cut_lineage(fresh.select(*RECORDS.fieldNames()))
    added = fresh.count()
    if added:
        sinks.append_records(fresh, store_path)
    return {"added": added, "skip_lines": log_skips(oc.skip_lines(res), skip_log_path)}


def log_skips(lines: DataFrame, path: str) -> int:
    """Append the skip lines that a run does not have in the log yet; returns how many."""
    logged = read_skip_log(lines.sparkSession, path)
    same = [lines[c].eqNullSafe(logged[c]) for c in SKIP_COLUMNS]
    new = cut_lineage(lines.select(*SKIP_COLUMNS).join(logged, same, "left_anti"))
    if count := new.count():
        sinks.append_skip_lines(new, path)
    return count


def import_sheets_into_store(spark: SparkSession, sheet: DataFrame, store_path: str, quarantine_path: str) -> dict:
    """Append sheet records for keys the store lacks; lines without a roll go to quarantine."""
    store = current_store(read_store(spark, store_path))
    rejected = rs.rejected_sheet_lines(sheet)
    if path_exists(spark, quarantine_path):
        rejected = rejected.exceptAll(spark.read.parquet(quarantine_path))
    rejected = cut_lineage(rejected)
    new = rs.legacy_records(sheet).join(store.select(*KEY), on=list(KEY), how="left_anti")
    new = cut_lineage(new.select(*RECORDS.fieldNames()))
    n_new, n_bad = new.count(), rejected.count()
    if n_new:
        sinks.append_records(new, store_path)
    if n_bad:
        rejected.write.mode("append").parquet(quarantine_path)
    return {"imported": n_new, "quarantined": n_bad}


def build_report_tables(spark: SparkSession, store_path: str, scale: DataFrame, out_dir: str) -> dict[str, str]:
    """Write results (also wide), summary, subject analysis and backlog for the store's cohorts."""
    store = cut_lineage(current_store(read_store(spark, store_path)))
    return sinks.write_report(report_tables(store, scale), out_dir, wide=True)


def update_and_report(spark, d, work: str | None = None):
    """Import sheets, merge captures, log skips, rebuild reports, and say what each cohort gained.

    Store, skip log, quarantine and reports are written under ``work``, with the
    wide results of each cohort.  Run again on the same folder and input, it adds
    no store row and no skip line.
    """
    keep = work is not None
    work = (work or work_dir(spark, "session")).rstrip("/")
    captures, sheet, stored = tb.captures(spark, d), tb.legacy_sheet(spark, d), tb.stored_records(spark, d)
    resolved = cut_lineage(resolutions(captures))
    seed_store(spark, f"{work}/store", stored)
    import_sheets_into_store(spark, sheet, f"{work}/store", f"{work}/quarantine")
    merge_captures_into_store(spark, captures, f"{work}/store", f"{work}/skips", resolved)
    store = cut_lineage(current_store(read_store(spark, f"{work}/store")))
    # The wide results are for people to read; a run whose folder nobody named leaves them out.
    sinks.write_report(report_tables(store, tb.grade_scale(spark, d)), f"{work}/report", wide=keep)

    first = done_keys(stored).withColumn("origin", F.lit("stored"))
    sheets = rs.legacy_records(sheet).select(*KEY).join(first, list(KEY), "left_anti").withColumn("origin", F.lit("imported"))
    rows = store.select(*KEY, "name").join(first.unionByName(sheets), list(KEY), "left")
    # A result page always has a name; a placeholder never has one.
    origin = F.coalesce("origin", F.when(F.col("name") == "", "stubs").otherwise("fetched"))
    origins = ("stored", "imported", "fetched", "stubs")
    counts = rows.groupBy(*COHORT).agg(*[F.count_if(origin == name).alias(name) for name in origins])
    figures = cohort_aggregates(store).select(*COHORT, "total", "passed", "backlog")
    skipped = oc.skip_lines(resolved).groupBy(*COHORT).agg(F.count(F.lit(1)).alias("skipped"))
    out = captures.select(*COHORT).union(store.select(*COHORT)).distinct()
    for part in (counts, figures, skipped):
        out = out.join(part, list(COHORT), "left")
    out = out.na.fill(0)
    return out.select(*COHORT, *origins, "total", "skipped", "passed",
                      rounded_ratio("passed", "total", 2, 100).alias("pass_pct"), "backlog")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append offending rows (e.g. gpa_validation output) to a quarantine table."""
    df.withColumn("quarantined_at", F.current_timestamp()).write.mode("append").parquet(path)


def quarantine_new(df: DataFrame, path: str) -> None:
    """Append the offending rows that a quarantine table does not hold yet."""
    if path_exists(df.sparkSession, path):
        df = cut_lineage(df.exceptAll(df.sparkSession.read.parquet(path).select(*df.columns)))
    if not df.isEmpty():
        write_quarantine(df, path)


def snapshot_store(spark: SparkSession, store_path: str, out_path: str) -> int:
    """Write the store as reports see it (one row per key) to a new path, compacted by cohort.

    Appends leave many small files; a snapshot rewrites them into a few files
    per cohort.  Nothing is deleted: point readers at the new path when it is
    complete.  Returns the number of keys written.
    """
    if path_exists(spark, out_path):
        raise ValueError(f"{out_path} exists; a snapshot is always written to a new path")
    store = cut_lineage(current_store(read_store(spark, store_path)))
    sinks.append_records(store, out_path)
    return store.count()
