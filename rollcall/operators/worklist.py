"""Run planning: roll ranges, resume and shards.

A request's inclusive range is expanded in two steps: first into blocks of
``BLOCK`` numbers, which are repartitioned, then each block into rolls, so a
very long range spreads over many tasks.  Positions within a run come from
per-block counts and a running sum over the small block table (see
:func:`rollcall.operators.ranking.ordinal`), never from one window over a
whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.keys import PLAIN_INTEGER, PREFIXED_ROLL, format_roll
from ..functions.numbers import rounded_ratio
from ..functions.text import strip_ws
from .lookup import lookup
from .ranking import ordinal
from .store import done_keys

BLOCK = 4096
DEFAULT_PROGRAM = "B.Tech"


def parse_ranges(requests: DataFrame) -> DataFrame:
    """Classify each request's stripped ends: kind 'prefixed', 'plain' or NULL (rejected)."""
    s, e = strip_ws("start_roll"), strip_ws("end_roll")
    both_prefixed = s.rlike(PREFIXED_ROLL) & e.rlike(PREFIXED_ROLL)
    both_plain = s.rlike(PLAIN_INTEGER) & e.rlike(PLAIN_INTEGER)
    kind = F.when(both_prefixed, "prefixed").when(both_plain, "plain")
    lo = F.when(both_prefixed, F.regexp_extract(s, PREFIXED_ROLL, 2)).when(both_plain, s).try_cast("long")
    hi = F.when(both_prefixed, F.regexp_extract(e, PREFIXED_ROLL, 2)).when(both_plain, e).try_cast("long")
    return requests.select(
        "*", kind.alias("_kind"), lo.alias("_lo"), hi.alias("_hi"),
        F.when(both_prefixed, F.regexp_extract(s, PREFIXED_ROLL, 1)).alias("_prefix"),
        F.when(both_prefixed, F.length(F.regexp_extract(s, PREFIXED_ROLL, 2))).alias("_width"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose ends are neither both prefixed rolls nor both plain integers."""
    p = parse_ranges(requests)
    bad = p.where(F.col("_kind").isNull() | F.col("_lo").isNull() | F.col("_hi").isNull())
    reason = F.when(
        (strip_ws("start_roll").rlike(PREFIXED_ROLL) & strip_ws("end_roll").rlike(PLAIN_INTEGER))
        | (strip_ws("start_roll").rlike(PLAIN_INTEGER) & strip_ws("end_roll").rlike(PREFIXED_ROLL)),
        "mixed prefixed and plain ends",
    ).otherwise("unreadable range")
    return bad.select("run_id", "course_type", "semester", "start_roll", "end_roll", reason.alias("reason"))


def key_range(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand every valid request into (run_id, course_type, semester, roll_no, position)."""
    p = parse_ranges(requests).where(F.col("_kind").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    span = F.col("_hi") - F.col("_lo")
    blocks = p.select(
        "run_id", "course_type", "semester", *keep, "_kind", "_lo", "_hi", "_prefix", "_width",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(span / BLOCK).cast("long"))).alias("_blk"),
    )
    blocks = blocks.repartition("run_id", "_blk")
    first = F.col("_blk") * BLOCK
    last = F.least(first + (BLOCK - 1), F.col("_hi") - F.col("_lo"))
    rolls = blocks.select(
        "run_id", "course_type", "semester", *keep, "_kind", "_lo", "_prefix", "_width",
        F.explode(F.sequence(first, last)).alias("position"),
    )
    n = F.col("_lo") + F.col("position")
    roll = F.when(F.col("_kind") == "prefixed", format_roll(F.col("_prefix"), n, F.col("_width"))).otherwise(n.cast("string"))
    return rolls.select("run_id", "course_type", "semester", roll.alias("roll_no"), F.col("position").cast("long"), *keep)


def pending_keys(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct requested keys that the store does not hold yet (stubs count as held)."""
    wanted = key_range(requests).select(*KEY).distinct()
    return wanted.join(done_keys(records), on=list(KEY), how="left_anti")


def program_lookup(requests: DataFrame, programs: DataFrame) -> DataFrame:
    """Each request with its portal endpoint and programme label; unknown types take B.Tech's."""
    out = lookup(requests, F.col("course_type"), programs, "course_type", ["endpoint", "label"], DEFAULT_PROGRAM)
    return out.select("run_id", "course_type", "endpoint", "label")


def shard_assignment(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: its range minus stored keys, in range order, dealt round-robin over its threads."""
    keys = key_range(requests, keep=("threads",))
    remaining = keys.join(done_keys(records), on=list(KEY), how="left_anti")
    remaining = remaining.withColumn("_blk", F.floor(F.col("position") / BLOCK))
    placed = ordinal(remaining, ["run_id"], ["_blk"], [F.col("_blk").asc()], [F.col("position").asc()], "_pos")
    placed = placed.withColumn("position", F.col("_pos") - 1)
    shard = F.when(F.col("threads") > 0, F.col("position") % F.col("threads")).otherwise(F.lit(0))
    return placed.select("run_id", "course_type", "semester", "roll_no", "position",
                         shard.cast("long").alias("shard"))


def build_worklist(requests: DataFrame, records: DataFrame, programs: DataFrame) -> DataFrame:
    """One row per key still to fetch: owning run (smallest run_id), shard, endpoint and label."""
    shards = shard_assignment(requests, records)
    owned = shards.groupBy(*KEY).agg(F.min_by(F.struct("run_id", "shard"), F.col("run_id")).alias("_o"))
    owned = owned.select(*KEY, F.col("_o")["run_id"].alias("run_id"), F.col("_o")["shard"].alias("shard"))
    out = lookup(owned, F.col("course_type"), programs, "course_type", ["endpoint", "label"], DEFAULT_PROGRAM)
    return out.select(*KEY, "run_id", "shard", "endpoint", "label")


def run_order(requests: DataFrame) -> DataFrame:
    """Requests with ``step``: 1-based order by requested_at, then run_id.

    Requests are bucketed by the day they were made; only the per-day counts
    are ordered in one place, and row numbers run inside each day.
    """
    day = requests.withColumn("_day", F.to_date(F.col("requested_at")))
    ordered = ordinal(day, [], ["_day"], [F.col("_day").asc_nulls_last()],
                      [F.col("requested_at").asc(), F.col("run_id").asc()], "step")
    return ordered.drop("_day")


def cohort_completeness(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per cohort: keys ever requested, how many the store holds, and the share complete.

    Store keys outside every requested range are counted separately, so a
    report can be called final when ``missing`` is zero.
    """
    wanted = key_range(requests).select(*KEY).distinct().withColumn("_w", F.lit(True))
    held = done_keys(records).withColumn("_h", F.lit(True))
    k = wanted.join(held, on=list(KEY), how="full")
    g = k.groupBy("course_type", "semester").agg(
        F.count_if(F.col("_w").isNotNull()).alias("requested"),
        F.count_if(F.col("_w").isNotNull() & F.col("_h").isNotNull()).alias("held"),
        F.count_if(F.col("_w").isNull()).alias("held_unrequested"),
    )
    g = g.withColumn("missing", F.col("requested") - F.col("held"))
    return g.withColumn("pct_complete", rounded_ratio("held", "requested", 2, 100))
