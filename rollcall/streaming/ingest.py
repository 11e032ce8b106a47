"""Streaming capture ingest, report refresh and fetch monitors.

The ingest, the report refresh and the de-duplication keep what they need to
know about earlier batches in Spark's state store (:mod:`.state`), so the work
of a batch does not grow with the stream's age.  With captures arriving in
``ingest_seq`` order the final store equals the batch merge over the whole
capture table.

The monitors share another first step (:meth:`CaptureLog.append`): classify
the batch's pages, drop attempts already logged by earlier batches
(re-delivered copies), and write the new attempts to the attempt log.
Progress keeps a small state row per run key (attempts seen so far and the
resolution once known).
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import COHORT, KEY
from ..functions.numbers import rounded_ratio
from ..operators import merge as mg
from ..operators import outcomes as oc
from ..operators import worklist as wl
from ..sources.schemas import RECORDS
from ..sources.sinks import write_partitioned
from ..operators.lookup import bounded_rows
from ..session import cut_lineage
from .state import first_of_each_key, new_resolutions
from .tables import BatchTable, path_exists

# Cohorts one micro-batch may touch before the store check stops filtering by cohort.
MAX_BATCH_COHORTS = 1000
# Capture hours one micro-batch may touch before the hourly key check stops filtering by hour.
MAX_BATCH_HOURS = 10_000

S, L = T.StringType(), T.LongType()

LOG_SCHEMA = T.StructType([
    T.StructField("ingest_seq", L), T.StructField("run_id", L),
    T.StructField("course_type", S), T.StructField("semester", S), T.StructField("roll_no", S),
    T.StructField("captured_at", T.TimestampType()), T.StructField("outcome", S),
])

STATE_SCHEMA = T.StructType([
    T.StructField("run_id", L), T.StructField("course_type", S), T.StructField("semester", S),
    T.StructField("roll_no", S), T.StructField("attempts", L), T.StructField("resolution", S),
    T.StructField("resolved_seq", L),
])


class CaptureLog:
    """The monitors' de-duplicated attempt log: one row per ingest_seq with its outcome.

    A page is read only as far as its outcome needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, LOG_SCHEMA)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log the batch's new attempts and return them (read back from the log)."""
        new = oc.attempts(batch, keep=("captured_at",))
        if batch_id > 0 and path_exists(self.table.spark, self.table.path):
            # Copies of attempts logged by earlier batches are dropped; only log rows in the
            # batch's ingest_seq range can match, which lets Parquet statistics skip the rest.
            lo_hi = batch.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
            if lo_hi[0] is None:
                self.table.write(new.limit(0), batch_id)
                return self.table.read(only=batch_id)
            seen = self.table.read(before=batch_id).where(F.col("ingest_seq").between(lo_hi[0], lo_hi[1]))
            new = new.join(seen.select("ingest_seq"), on="ingest_seq", how="left_anti")
        self.table.write(new, batch_id)
        return self.table.read(only=batch_id)


class RunKeyState:
    """Per run key: attempts seen and the resolution (OK/NOT_FOUND) once reached."""

    def __init__(self, spark: SparkSession, path: str, limit: int = oc.MAX_ATTEMPTS):
        self.table = BatchTable(spark, path, STATE_SCHEMA)
        self.limit = limit

    def current(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """Latest state of every run key, or only of the run keys (or runs) in ``among``."""
        return self.table.latest(list(oc.RUN_KEY), before, among)

    def advance(self, new_att: DataFrame, batch_id: int) -> None:
        """Fold the batch's attempts into the state."""
        rk = list(oc.RUN_KEY)
        counts = new_att.groupBy(*rk).agg(F.count(F.lit(1)).alias("_n"))
        prev = self.current(before=batch_id, among=counts.select(*rk))
        j = counts.join(prev, on=rk, how="left").withColumn("_c", F.coalesce(F.col("attempts"), F.lit(0)))
        open_keys = j.where(F.col("resolution").isNull() & (F.col("_c") < self.limit)).select(*rk, "_c")
        # Only the first `limit` new attempts of a run key can resolve it (a group limit).
        first = Window.partitionBy(*rk).orderBy("ingest_seq")
        firsts = new_att.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= self.limit)
        cand = firsts.join(open_keys, on=rk, how="inner").where(
            F.col("outcome").isin(*oc.TERMINAL) & (F.col("_c") + F.col("_rn") <= self.limit)
        )
        newly = cand.groupBy(*rk).agg(F.min_by("outcome", "ingest_seq").alias("_nr"), F.min("ingest_seq").alias("_ns"))
        upd = j.join(newly, on=rk, how="left")
        state = upd.select(
            *rk, (F.col("_c") + F.col("_n")).alias("attempts"),
            F.coalesce("resolution", "_nr").alias("resolution"), F.coalesce("resolved_seq", "_ns").alias("resolved_seq"),
        )
        self.table.write(state, batch_id)


def cohort_filter(cohorts) -> "F.Column":
    """``(course_type = a AND semester = b) OR ...`` for the given cohort rows (pushable to scans)."""
    terms = [reduce(and_, [F.col(c) == F.lit(r[c]) for c in COHORT]) for r in cohorts]
    while len(terms) > 1:
        # Joined in pairs: one chain of some hundred terms is too deep for Spark to analyse.
        terms = [reduce(or_, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]


class CaptureIngest:
    """The streaming main run: resolve run keys and append the first record of every new key.

    ``resolutions`` finds the page that resolves each run key, ``results`` turns
    such pages into records, each key's once; both use the stream's keyed state.
    The call then writes the records that the base store lacks.  A batch reads
    the base store's keys for its own cohorts and nothing that earlier batches
    wrote.
    """

    def __init__(self, spark: SparkSession, work: str, base_store: DataFrame, limit: int = oc.MAX_ATTEMPTS):
        self.work = work.rstrip("/")
        self.table = BatchTable(spark, f"{self.work}/records", RECORDS)
        self.base = base_store.select(*RECORDS.fieldNames())
        self.limit = limit

    def resolutions(self, captures: DataFrame) -> DataFrame:
        """The stream of pages that resolve a run key."""
        return new_resolutions(oc.classify(captures, with_records=True), self.limit)

    def results(self, resolutions: DataFrame) -> DataFrame:
        """The stream of records: a parsed page or a placeholder for every key that gets resolved."""
        resolved = resolutions.withColumnsRenamed({"outcome": "resolution", "ingest_seq": "resolved_seq"})
        return first_of_each_key(mg.resolved_records(resolved))

    def process(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's records whose key the base store lacks, and return them."""
        records = cut_lineage(records)
        held = self.base.select(*KEY)
        cohorts = bounded_rows(records.select(*COHORT).distinct(), MAX_BATCH_COHORTS)
        if cohorts is not None:
            # The literal filter on the cohort columns is pushed below the store's one-row-per-key
            # step into the scan, so a store partitioned by cohort reads only those partitions.
            held = held.where(cohort_filter(cohorts)) if cohorts else held.limit(0)
        self.table.write(records.join(held, on=list(KEY), how="left_anti").sortWithinPartitions(*COHORT), batch_id)
        return self.table.read(only=batch_id)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        self.process(records, batch_id)

    def store(self, upto: int | None = None) -> DataFrame:
        """The base store and all records appended so far, or up to a batch."""
        added = self.table.read(before=None if upto is None else upto + 1).drop("batch_id")
        return self.base.unionByName(added)


class ReportRefresh(CaptureIngest):
    """Streaming main run that also rewrites the report for every cohort a batch touched."""

    def __init__(self, spark, work, base_store, scale: DataFrame, limit: int = oc.MAX_ATTEMPTS):
        super().__init__(spark, work, base_store, limit)
        self.scale = scale
        self.report_dir = f"{self.work}/report"

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        from ..plans.store_jobs import report_tables

        added = self.process(records, batch_id)
        store = self.store(upto=batch_id)
        if batch_id > 0:
            # The first batch reports the whole store; later ones read the cohorts that they changed.
            touched = added.select(*COHORT).distinct()
            cohorts = bounded_rows(touched, MAX_BATCH_COHORTS)
            if cohorts is None:
                store = store.join(touched, on=list(COHORT), how="left_semi")
            elif cohorts:
                store = store.where(cohort_filter(cohorts))
            else:
                return
        store = cut_lineage(store)
        if store.isEmpty():
            return
        for name, df in report_tables(store, self.scale).items():
            write_partitioned(df, f"{self.report_dir}/{name}")


class StreamDedup:
    """Streaming first-wins: each key's first OK record is emitted once, never again."""

    COLUMNS = (*KEY, "ingest_seq", "name", "result_status", "sgpa", "cgpa", "subjects")

    def __init__(self, spark, work):
        schema = T.StructType([f for f in RECORDS.fields if f.name in self.COLUMNS])
        self.emitted = BatchTable(spark, f"{work}/emitted", schema)

    def results(self, captures: DataFrame) -> DataFrame:
        """The stream of first OK records."""
        pages = oc.classify(captures, with_records=True)
        return first_of_each_key(pages.where(F.col("outcome") == oc.OK).select(*self.COLUMNS))

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        self.emitted.write(records, batch_id)

    def result(self) -> DataFrame:
        return self.emitted.read().select(*self.COLUMNS)


# -- monitors ---------------------------------------------------------------

HOURLY_KEYS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("outcome", S),
    T.StructField("course_type", S), T.StructField("semester", S), T.StructField("roll_no", S),
])
HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("outcome", S), T.StructField("attempts", L),
])
BLOCK_COUNTS = T.StructType([
    T.StructField("run_id", L), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("blocked", L), T.StructField("attempts", L),
])


def hour_start(ts) -> "F.Column":
    """Start of the UTC hour holding ``ts``, computed from epoch seconds (no time-zone rules)."""
    secs = F.unix_seconds(ts) if not isinstance(ts, str) else F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


class OutcomeHourly:
    """Attempts and distinct keys per hour of capture time and outcome; late rows update old hours.

    Both measures are kept additively: per-batch attempt counts (the log has
    no repeats) and the distinct (hour, outcome, key) triples not seen before.
    """

    def __init__(self, spark, work):
        self.log = CaptureLog(spark, f"{work}/attempts")
        self.counts = BatchTable(spark, f"{work}/hour_counts", HOURLY_COUNTS)
        self.keys = BatchTable(spark, f"{work}/hour_keys", HOURLY_KEYS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new_att = self.log.append(batch, batch_id).withColumn("window_start", hour_start("captured_at"))
        self.counts.write(new_att.groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("attempts")), batch_id)
        triples = new_att.select("window_start", "outcome", *KEY).distinct()
        seen = self.keys.read(before=batch_id).select("window_start", "outcome", *KEY)
        hours = bounded_rows(triples.select(F.unix_seconds("window_start").alias("s")).distinct(), MAX_BATCH_HOURS)
        if hours is not None:
            # Only triples of the hours this batch touches can repeat.  The hours travel as epoch
            # seconds (no local-time conversion) and fold into an IN filter that reaches the scan.
            stamps = [F.timestamp_seconds(F.lit(r["s"])) for r in hours]
            seen = seen.where(F.col("window_start").isin(*stamps)) if stamps else seen.limit(0)
        self.keys.write(triples.join(seen, on=["window_start", "outcome", *KEY], how="left_anti"), batch_id)

    def result(self) -> DataFrame:
        a = self.counts.read().groupBy("window_start", "outcome").agg(F.sum("attempts").cast("long").alias("attempts"))
        k = self.keys.read().groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("keys"))
        return a.join(k, on=["window_start", "outcome"], how="left").select(
            "window_start", "outcome", "attempts", F.coalesce("keys", F.lit(0)).cast("long").alias("keys")
        )


class BlockAlert:
    """Blocked and total attempts per run in 10-minute windows sliding by 5 minutes."""

    def __init__(self, spark, work, threshold: int = 5, length: str = "10 minutes", slide: str = "5 minutes"):
        self.log = CaptureLog(spark, f"{work}/attempts")
        self.counts = BatchTable(spark, f"{work}/window_counts", BLOCK_COUNTS)
        self.threshold, self.length, self.slide = threshold, length, slide

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new_att = self.log.append(batch, batch_id)
        w = F.window("captured_at", self.length, self.slide)
        g = new_att.groupBy("run_id", w.alias("w")).agg(
            F.count_if(F.col("outcome") == oc.BLOCKED).alias("blocked"), F.count(F.lit(1)).alias("attempts")
        )
        self.counts.write(g.select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                   "blocked", "attempts"), batch_id)

    def result(self) -> DataFrame:
        g = self.counts.read().groupBy("run_id", "window_start", "window_end").agg(
            F.sum("blocked").cast("long").alias("blocked"), F.sum("attempts").cast("long").alias("attempts")
        )
        return g.where(F.col("blocked") >= self.threshold)


PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_id", L), T.StructField("course_type", S), T.StructField("semester", S),
    T.StructField("requested", L), T.StructField("attempted", L), T.StructField("resolved", L),
    T.StructField("pending", L), T.StructField("pct_done", T.DoubleType()),
])


def progress_from_state(requests: DataFrame, state: DataFrame) -> DataFrame:
    """run_progress from run-key state rows (any attempt = attempted, a resolution = resolved)."""
    keys = wl.key_range(requests).select(*oc.RUN_KEY)
    s = state.select(*oc.RUN_KEY, F.lit(True).alias("_att"), F.col("resolution").isNotNull().alias("_res"))
    k = keys.join(s, on=list(oc.RUN_KEY), how="left")
    g = k.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("_att").isNotNull()).alias("attempted"),
        F.count_if(F.coalesce("_res", F.lit(False))).alias("resolved"),
    )
    zero = F.lit(0).cast("long")
    out = requests.select("run_id", "course_type", "semester").join(g, on="run_id", how="left").select(
        "run_id", "course_type", "semester", *[F.coalesce(c, zero).alias(c) for c in ("requested", "attempted", "resolved")]
    )
    return out.withColumn("pending", F.col("requested") - F.col("resolved")).withColumn(
        "pct_done", rounded_ratio("resolved", "requested", 2, 100)
    )


class RunProgress:
    """Per-run progress refreshed after every batch for the runs the batch touched."""

    def __init__(self, spark, work, requests: DataFrame, limit: int = oc.MAX_ATTEMPTS):
        self.log = CaptureLog(spark, f"{work}/attempts")
        self.state = RunKeyState(spark, f"{work}/run_keys", limit)
        self.progress = BatchTable(spark, f"{work}/progress", PROGRESS_SCHEMA)
        self.requests = requests

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new_att = self.log.append(batch, batch_id)
        self.state.advance(new_att, batch_id)
        runs = new_att.select("run_id").distinct()
        reqs = self.requests.join(runs, on="run_id", how="left_semi")
        state = self.state.current(among=runs)
        self.progress.write(progress_from_state(reqs, state), batch_id)

    def result(self) -> DataFrame:
        latest = self.progress.latest(["run_id"]).drop("batch_id")
        untouched = self.requests.join(latest.select("run_id"), on="run_id", how="left_anti")
        empty = self.state.current().limit(0)
        return latest.select(*PROGRESS_SCHEMA.fieldNames()).unionByName(progress_from_state(untouched, empty))
