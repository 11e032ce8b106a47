"""Streams over several micro-batches, with a stop and restart, equal the batch jobs."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from rollcall import KEY
from rollcall.operators import merge as mg
from rollcall.operators import outcomes as oc
from rollcall.operators.store import current_store
from rollcall.plans import capture_jobs as cj
from rollcall.plans import run_jobs as rj
from rollcall.plans import store_jobs as sj
from rollcall.sources import tables as tb
from rollcall.sources.schemas import CAPTURES, RECORDS
from rollcall.streaming import jobs
from rollcall.streaming.ingest import (
    MAX_BATCH_COHORTS, BlockAlert, CaptureIngest, OutcomeHourly, ReportRefresh, RunProgress, StreamDedup, cohort_filter,
)
from rollcall.streaming.jobs import run_stream
from rollcall.streaming.state import new_resolutions
from rollcall.streaming.tables import capture_stream

PARTS = 4


def land(folder_in: str, landing: str, parts: int, upto: int):
    """Write files 0..upto-1 of the captures split into ``parts`` ingest_seq ranges."""
    t = pq.read_table(os.path.join(folder_in, "captures.parquet")).sort_by("ingest_seq")
    seqs = t.column("ingest_seq").to_pylist()
    cuts = [seqs[len(seqs) * i // parts] for i in range(parts)] + [seqs[-1] + 1]
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        mask = pc.and_(pc.greater_equal(t.column("ingest_seq"), cuts[i]), pc.less(t.column("ingest_seq"), cuts[i + 1]))
        pq.write_table(t.filter(mask), path)
        time.sleep(0.05)


def run_in_two_goes(spark, folder, scratch, handler):
    landing = os.path.join(scratch, "landing")
    ckpt = os.path.join(scratch, "checkpoint")
    land(folder, landing, PARTS, PARTS // 2)
    run_stream(capture_stream(spark, landing, max_files_per_trigger=1), handler, ckpt)
    land(folder, landing, PARTS, PARTS)
    run_stream(capture_stream(spark, landing, max_files_per_trigger=1), handler, ckpt)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_ingest_equals_batch_merge_across_restart(spark, folder, scratch):
    store = current_store(tb.stored_records(spark, folder))
    handler = CaptureIngest(spark, os.path.join(scratch, "work"), store)
    run_in_two_goes(spark, folder, scratch, handler)
    got = handler.store()
    want = cj.capture_merge_run(spark, folder)
    assert spark_rows(got, want.columns) == spark_rows(want)
    # One batch for each file, and a batch of new records before and after the restart.
    commits = os.listdir(os.path.join(scratch, "checkpoint", "resolve", "commits"))
    assert {name for name in commits if name.isdigit()} == {str(n) for n in range(PARTS)}
    assert handler.table.read().select("batch_id").distinct().count() == 2


def test_writing_a_batch_again_changes_nothing(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.01")

    class Twice(CaptureIngest):
        """Takes every batch twice, as after a stop between its write and its commit."""

        def __call__(self, records, batch_id):
            super().__call__(records, batch_id)
            super().__call__(records, batch_id)

    handler = Twice(spark, os.path.join(scratch, "work"), current_store(tb.stored_records(spark, folder)))
    run_in_two_goes(spark, folder, scratch, handler)
    want = cj.capture_merge_run(spark, folder)
    assert spark_rows(handler.store(), want.columns) == spark_rows(want)


def test_attempts_count_across_batches_and_copies_do_not(spark, scratch):
    """Pages made up for the test: one capture a batch, the fourth one delivered twice."""
    found = "<span id='lblNameGrading'>A</span>"
    # A roll that resolves with its fifth attempt, and one whose sixth would have.
    pages = [(n, "R1", found if n == 5 else "busy") for n in (1, 2, 3, 4, 4, 5)]
    pages += [(n, "R2", found if n == 16 else "busy") for n in range(11, 17)]
    store = spark.createDataFrame([], RECORDS)
    handler = CaptureIngest(spark, f"{scratch}/work", store)
    for i, (seq, roll, html) in enumerate(pages):
        row = spark.createDataFrame([(seq, 1, None, "B", "1", roll, None, html)], CAPTURES)
        row.coalesce(1).write.parquet(f"{scratch}/in-{i:02d}")
    source = capture_stream(spark, f"{scratch}/in-*", max_files_per_trigger=1)
    run_stream(source, handler, f"{scratch}/checkpoint")
    assert [(r["roll_no"], r["ingest_seq"], r["name"]) for r in handler.store().collect()] == [("R1", 5, "A")]


def test_neighbouring_rolls_share_a_state_row(spark, scratch):
    """Pages made up for the test: two runs of the same 200 rolls, 0100 to 0299."""
    pages = [(1000 * run + n, run, None, "B", "1", f"{n:04d}", None, "No Result") for run in (1, 2) for n in range(100, 300)]
    spark.createDataFrame(pages, CAPTURES).write.parquet(f"{scratch}/landing")
    rows = new_resolutions(oc.classify(capture_stream(spark, f"{scratch}/landing"), with_records=True))
    query = jobs._start(rows.writeStream.format("parquet").option("path", f"{scratch}/out"), spark, f"{scratch}/ckpt", True)
    kept = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.numInputRows]
    assert kept == [4]
    assert spark.read.parquet(f"{scratch}/out").select("run_id", "roll_no").distinct().count() == len(pages)


def test_filter_of_many_cohorts(spark):
    """A batch may touch a thousand cohorts, made up here."""
    rows = [(f"C{n}", str(n % 8)) for n in range(MAX_BATCH_COHORTS)]
    cohorts = spark.createDataFrame(rows, "course_type string, semester string")
    assert cohorts.where(cohort_filter(cohorts.collect()[1:])).count() == len(rows) - 1


def test_a_batch_needs_nothing_that_earlier_batches_wrote(spark, tables_root, scratch):
    """The second half of the stream writes to an empty folder; only the checkpoint links it to the first."""
    folder, landing, ckpt = os.path.join(tables_root, "sf0.01"), f"{scratch}/landing", f"{scratch}/checkpoint"
    store = current_store(tb.stored_records(spark, folder))
    added = None
    for go in (1, 2):
        land(folder, landing, PARTS, PARTS * go // 2)
        handler = CaptureIngest(spark, f"{scratch}/work-{go}", store)
        run_stream(capture_stream(spark, landing), handler, ckpt)
        rows = handler.table.read().select(*handler.base.columns)
        assert not rows.isEmpty()
        added = rows if added is None else added.unionByName(rows)
    want = cj.capture_merge_run(spark, folder)
    assert spark_rows(store.select(*want.columns).unionByName(added.select(*want.columns))) == spark_rows(want)


def test_stream_dedup_equals_first_wins(spark, folder, scratch):
    handler = StreamDedup(spark, os.path.join(scratch, "work"))
    run_in_two_goes(spark, folder, scratch, handler)
    want = cj.first_wins_dedup(spark, folder).drop("dropped")
    assert spark_rows(handler.result(), want.columns) == spark_rows(want)


def test_hourly_counts_equal_batch(spark, folder, scratch):
    handler = OutcomeHourly(spark, os.path.join(scratch, "work"))
    run_in_two_goes(spark, folder, scratch, handler)
    att = oc.attempts(tb.captures(spark, folder), keep=("captured_at",))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("captured_at") / 3600) * 3600)
    want = att.groupBy(hour.alias("window_start"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct(*KEY).alias("keys"))
    assert spark_rows(handler.result(), want.columns) == spark_rows(want)


def test_block_alert_equals_batch(spark, folder, scratch):
    handler = BlockAlert(spark, os.path.join(scratch, "work"), threshold=2)
    run_in_two_goes(spark, folder, scratch, handler)
    att = oc.attempts(tb.captures(spark, folder), keep=("captured_at",))
    w = F.window("captured_at", "10 minutes", "5 minutes")
    want = att.groupBy("run_id", w.alias("w")).agg(
        F.count_if(F.col("outcome") == oc.BLOCKED).alias("blocked"), F.count(F.lit(1)).alias("attempts")
    ).where("blocked >= 2").select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                   "blocked", "attempts")
    assert spark_rows(handler.result(), want.columns) == spark_rows(want)


def test_run_progress_equals_batch(spark, folder, scratch):
    handler = RunProgress(spark, os.path.join(scratch, "work"), tb.run_requests(spark, folder))
    run_in_two_goes(spark, folder, scratch, handler)
    want = rj.run_progress(spark, folder)
    assert spark_rows(handler.result(), want.columns) == spark_rows(want)


def test_report_refresh_equals_batch_report(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.01")
    store = current_store(tb.stored_records(spark, folder))
    handler = ReportRefresh(spark, os.path.join(scratch, "work"), store, tb.grade_scale(spark, folder))
    run_in_two_goes(spark, folder, scratch, handler)
    final = handler.store()
    tables = sj.report_tables(final, tb.grade_scale(spark, folder))
    for name in ("results", "summary", "subject_analysis", "backlog"):
        want = tables[name]
        got = spark.read.schema(want.schema).parquet(f"{handler.report_dir}/{name}")
        assert spark_rows(got, want.columns) == spark_rows(want), name
    merged = mg.cumulative_merge(store, mg.resolved_records(cj.resolutions(tb.captures(spark, folder))))
    assert final.count() == merged.count()


def test_json_landing_files_stream_like_parquet(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    landing = os.path.join(scratch, "json")
    tb.captures(spark, folder).write.json(landing)
    handler = StreamDedup(spark, os.path.join(scratch, "work"))
    run_stream(capture_stream(spark, landing, fmt="json"), handler, os.path.join(scratch, "ckpt"))
    want = cj.first_wins_dedup(spark, folder).drop("dropped")
    assert spark_rows(handler.result(), want.columns) == spark_rows(want)


@pytest.mark.parametrize("name", ["outcome_counts_hourly", "stream_dedup"])
def test_job_goes_on_from_its_work_folder(spark, tables_root, scratch, name):
    folder, tables, work = os.path.join(tables_root, "sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    job = getattr(jobs, name)
    land(folder, f"{tables}/captures.parquet", PARTS, 2)
    part = spark_rows(job(spark, tables, work=work))
    land(folder, f"{tables}/captures.parquet", PARTS, PARTS)
    whole = spark_rows(job(spark, tables, work=work))
    assert part != whole
    # The same captures as one file, streamed at once.
    assert whole == spark_rows(job(spark, folder))
    assert whole == spark_rows(job(spark, tables, work=work))
