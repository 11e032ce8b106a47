"""Jobs over run requests: worklists, progress, skip reasons, retries and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.numbers import rounded_ratio
from ..operators import merge as mg
from ..operators import outcomes as oc
from ..operators import reviews as rv
from ..operators import store as st
from ..operators import worklist as wl
from ..session import cut_lineage
from ..sources import tables as tb
from .capture_jobs import held_keys


def key_range(spark, d):
    """Every valid request's roll range expanded to its roll numbers."""
    return wl.key_range(tb.run_requests(spark, d))


def rejected_requests(spark, d):
    """Requests whose roll range cannot be expanded, with the reason."""
    return wl.rejected_requests(tb.run_requests(spark, d))


def cohort_completeness(spark, d):
    """Per cohort: keys requested in any run versus keys the store holds."""
    return wl.cohort_completeness(tb.run_requests(spark, d), tb.stored_records(spark, d))


def pending_keys(spark, d):
    """Requested keys the store does not hold yet."""
    return wl.pending_keys(tb.run_requests(spark, d), tb.stored_records(spark, d))


def program_lookup(spark, d):
    """Each request with its portal endpoint and programme label."""
    return wl.program_lookup(tb.run_requests(spark, d), tb.programs(spark, d))


def shard_assignment(spark, d):
    """Each run's pending keys dealt round-robin over its workers."""
    return wl.shard_assignment(tb.run_requests(spark, d), tb.stored_records(spark, d))


def build_worklist(spark, d):
    """Keys still to fetch with their owning run, shard, endpoint and label."""
    return wl.build_worklist(tb.run_requests(spark, d), tb.stored_records(spark, d), tb.programs(spark, d))


def _resolutions(spark, d) -> DataFrame:
    c = tb.captures(spark, d)
    return oc.resolve(oc.attempts(c), seqs=c)


def progress(requests: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Per request: keys requested, attempted in the run, resolved in the run, pending, % done."""
    keys = wl.key_range(requests).select(*oc.RUN_KEY)
    # Every run key with an attempt has a resolution.
    res = resolutions.select(*oc.RUN_KEY, F.col("resolution").isin(oc.OK, oc.NOT_FOUND).alias("_res"))
    k = keys.join(res, on=list(oc.RUN_KEY), how="left")
    g = k.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("_res").isNotNull()).alias("attempted"),
        F.count_if(F.coalesce(F.col("_res"), F.lit(False))).alias("resolved"),
    )
    out = requests.select("run_id", "course_type", "semester").join(g, on="run_id", how="left")
    zero = F.lit(0).cast("long")
    out = out.select(
        "run_id", "course_type", "semester",
        F.coalesce("requested", zero).alias("requested"),
        F.coalesce("attempted", zero).alias("attempted"),
        F.coalesce("resolved", zero).alias("resolved"),
    )
    return out.withColumn("pending", F.col("requested") - F.col("resolved")).withColumn(
        "pct_done", rounded_ratio("resolved", "requested", 2, 100)
    )


def run_progress(spark, d):
    """Per request: keys requested, attempted, resolved, pending and percentage done."""
    return progress(tb.run_requests(spark, d), _resolutions(spark, d))


def skip_reasons(spark, d):
    """Every requested run key without a record, with the reason."""
    keys = wl.key_range(tb.run_requests(spark, d))
    return oc.skip_reasons(keys, _resolutions(spark, d))


def retry_worklist(spark, d):
    """Keys given up on after retries that are still not stored."""
    return mg.retry_worklist(tb.skip_log(spark, d), held_keys(spark, d)).select(*KEY, "times_skipped", "last_run_id")


def plan_next_runs(spark, d):
    """Requested keys still missing after the merge, as inclusive roll ranges to request next."""
    wanted = wl.key_range(tb.run_requests(spark, d)).select(*KEY).distinct()
    return rv.roll_stretches(wanted.join(held_keys(spark, d), list(KEY), "left_anti"))


def run_replay(spark, d):
    """Runs replayed in request order: what each added to the store and left pending."""
    requests = tb.run_requests(spark, d)
    steps = wl.run_order(requests).select("run_id", "step")
    keys = wl.key_range(requests)
    store_keys = st.done_keys(tb.stored_records(spark, d))
    # Resolutions feed both the per-step additions and the pending counts: tokenise once.
    res = cut_lineage(_resolutions(spark, d).select(*oc.RUN_KEY, "resolution"))
    return mg.run_replay(steps, keys, res, store_keys)
