"""Merging new records into the store.

The store always wins: a new record is added only for a key the store does
not hold, and among new records for one key the one that arrived first
(smallest ``ingest_seq``) wins.  Both rules are an aggregation (``min_by``)
and an anti join, so merging the output again with the same new records
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.text import strip_ws
from .outcomes import NOT_FOUND, OK, RECORD_FIELDS, REASON_FAILED, REASON_NOT_FOUND, STUB_STATUS
from .store import first_per_key

RECORD_COLUMNS = (*KEY, "ingest_seq", *RECORD_FIELDS)


def resolved_records(resolutions: DataFrame) -> DataFrame:
    """Records of resolved run keys: the parsed page for OK, a NOT REGISTERED stub for NOT_FOUND.

    ``resolutions`` must carry the record fields of the resolving attempt
    (``resolve(..., carry=RECORD_FIELDS)``).
    """
    r = resolutions.where(F.col("resolution").isin(OK, NOT_FOUND))
    stub = F.col("resolution") == NOT_FOUND
    empty_map = F.create_map().cast("map<string,string>")
    fields = []
    for f in RECORD_FIELDS:
        if f == "subjects":
            val = F.when(stub, empty_map).otherwise(F.coalesce(F.col(f), empty_map))
        elif f == "result_status":
            val = F.when(stub, F.lit(STUB_STATUS)).otherwise(F.col(f))
        else:
            val = F.when(stub, F.lit("")).otherwise(F.col(f))
        fields.append(val.alias(f))
    return r.select(*KEY, F.col("resolved_seq").alias("ingest_seq"), *fields)


def first_arrivals(records: DataFrame) -> DataFrame:
    """One record per key: the smallest ingest_seq."""
    return first_per_key(records.select(*RECORD_COLUMNS))


def cumulative_merge(store: DataFrame, new: DataFrame, origin: bool = False) -> DataFrame:
    """Store rows plus the first new record of every key the store lacks.

    ``store`` must already be one row per key.  With ``origin`` a column
    marks each row 'stored' or 'new'.
    """
    old = store.select(*RECORD_COLUMNS)
    fresh = first_arrivals(new).join(old.select(*KEY), on=list(KEY), how="left_anti")
    if origin:
        old = old.withColumn("origin", F.lit("stored"))
        fresh = fresh.withColumn("origin", F.lit("new"))
    return old.unionByName(fresh)


def first_wins_dedup(parsed_ok: DataFrame) -> DataFrame:
    """Per key the OK record with the smallest ingest_seq, and how many later ones were dropped."""
    cols = [c for c in parsed_ok.columns if c not in KEY]
    g = parsed_ok.groupBy(*KEY).agg(
        F.min_by(F.struct(*cols), F.col("ingest_seq")).alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    return g.select(*KEY, *[F.col("_r")[c].alias(c) for c in cols], (F.col("_n") - 1).cast("long").alias("dropped"))


def retry_worklist(skips: DataFrame, merged_keys: DataFrame) -> DataFrame:
    """Keys given up on after retries that are still not stored, with skip counts and last run."""
    s = skips.withColumn("roll_no", strip_ws("roll_no"))
    final = s.where(F.col("reason") == REASON_NOT_FOUND).select(*KEY).distinct()
    failed = s.where(F.col("reason") == REASON_FAILED)
    g = failed.groupBy(*KEY).agg(
        F.count_distinct("entry_id").alias("times_skipped"),
        F.max_by("run_id", F.struct("logged_at", "entry_id")).alias("last_run_id"),
    )
    g = g.join(merged_keys.select(*KEY), on=list(KEY), how="left_anti")
    return g.join(final, on=list(KEY), how="left_anti")


def run_replay(steps: DataFrame, range_keys: DataFrame, resolutions: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Replay runs in order, growing the store, without a loop over runs.

    A key enters the store at the first step whose run resolves it, unless the
    initial store holds it.  ``added`` counts keys entering at a step,
    ``store_keys`` is the initial size plus the running sum of ``added``, and
    ``still_pending`` counts a run's range keys that are neither in the
    initial store nor resolved at or before its step.
    ``steps``: run_id, step.  ``range_keys``: run_id, key.
    ``resolutions``: run_id, key, resolution.  ``store_keys``: key.
    """
    s0 = store_keys.select(*KEY).distinct().withColumn("_s0", F.lit(True))
    resolved = resolutions.where(F.col("resolution").isin(OK, NOT_FOUND)).join(steps, on="run_id", how="inner")
    entry = resolved.groupBy(*KEY).agg(F.min("step").alias("_entry"))
    added = entry.join(s0, on=list(KEY), how="left_anti").groupBy(F.col("_entry").alias("step")).agg(
        F.count(F.lit(1)).alias("added")
    )
    base = s0.agg(F.count(F.lit(1))).scalar()
    per_step = steps.join(added, on="step", how="left").withColumn("added", F.coalesce("added", F.lit(0)).cast("long"))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    per_step = per_step.withColumn("store_keys", (base + F.sum("added").over(upto)).cast("long"))
    rk = range_keys.select("run_id", *KEY).join(steps, on="run_id", how="inner")
    rk = rk.join(entry, on=list(KEY), how="left").join(s0, on=list(KEY), how="left")
    pending = rk.where(F.col("_s0").isNull() & (F.col("_entry").isNull() | (F.col("_entry") > F.col("step"))))
    pending = pending.groupBy("run_id").agg(F.count(F.lit(1)).alias("still_pending"))
    out = per_step.join(pending, on="run_id", how="left")
    return out.select("run_id", "step", "added", "store_keys", F.coalesce("still_pending", F.lit(0)).cast("long").alias("still_pending"))
