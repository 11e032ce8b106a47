"""Stream jobs over a tables folder: run the stream to the end of its input, return the result.

Stream checkpoint and batch tables live in the folder ``work``: a job started
again with the same folder goes on where it stopped.  Without one, a run gets a
new folder under the session's checkpoint folder.  A job reads the folder's
``captures.parquet`` (a file, or a folder that may receive more) as a file stream with ``trigger(availableNow=True)``,
which drains everything already there and then stops, and returns the
job's result table.  Pointing the same handler and checkpoint at a landing
folder that keeps receiving files gives the long-running form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.store import current_store
from ..session import work_dir
from ..sources import tables as tb
from ..sources.paths import make_folder
from .ingest import BlockAlert, CaptureIngest, OutcomeHourly, ReportRefresh, RunProgress, StreamDedup
from .state import state_settings
from .tables import capture_stream

RECORD_OUTPUT = ("course_type", "semester", "roll_no", "ingest_seq", "name", "father_name",
                 "result_status", "sgpa", "cgpa", "subjects")


def run_stream(source: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``handler`` as the foreachBatch sink of ``source`` and wait for the input to drain.

    A handler with a method ``results`` gets the stream that this makes of the
    source.  One with ``resolutions`` too has two steps with state, and so two
    queries: the first writes its rows to a folder in ``checkpoint``, which the
    second reads as a stream.
    """
    spark = source.sparkSession
    if hasattr(handler, "resolutions"):
        folder = f"{checkpoint}/resolved"
        make_folder(spark, folder)
        rows = handler.resolutions(source)
        _start(rows.writeStream.format("parquet").option("path", folder), spark, f"{checkpoint}/resolve", available_now)
        source, checkpoint = spark.readStream.schema(rows.schema).parquet(folder), f"{checkpoint}/append"
    if hasattr(handler, "results"):
        source = handler.results(source)
    # Without an aggregation, "update" is the same as "append".
    return _start(source.writeStream.outputMode("update").foreachBatch(handler), spark, checkpoint, available_now)


def _start(writer, spark: SparkSession, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_settings(spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _captures_stream(spark: SparkSession, d: str, max_files: int | None = None) -> DataFrame:
    # A file source takes a folder or a pattern; as a pattern, a table of one file can be read too.
    return capture_stream(spark, f"{d.rstrip('/')}/captures.[p]arquet", max_files_per_trigger=max_files)


def stream_capture_ingest(spark, d, work: str | None = None):
    """The store after streaming every capture through the main run."""
    work = work or work_dir(spark, "stream-ingest")
    handler = CaptureIngest(spark, work, current_store(tb.stored_records(spark, d)))
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    return handler.store().select(*RECORD_OUTPUT)


def stream_report_refresh(spark, d, work: str | None = None):
    """The results report kept current by the streaming main run."""
    work = work or work_dir(spark, "stream-report")
    handler = ReportRefresh(spark, work, current_store(tb.stored_records(spark, d)), tb.grade_scale(spark, d))
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    from ..plans.store_jobs import report_tables

    schema = report_tables(handler.store().limit(0), tb.grade_scale(spark, d))["results"].schema
    return spark.read.schema(schema).parquet(f"{handler.report_dir}/results").select(*schema.fieldNames())


def stream_dedup(spark, d, work: str | None = None):
    """Streamed captures: each key's first OK record, emitted once."""
    work = work or work_dir(spark, "stream-dedup")
    handler = StreamDedup(spark, work)
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    return handler.result()


def outcome_counts_hourly(spark, d, work: str | None = None):
    """Streamed captures: attempts and keys per outcome and hour of capture time."""
    work = work or work_dir(spark, "stream-hourly")
    handler = OutcomeHourly(spark, work)
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    return handler.result()


def stream_block_alert(spark, d, threshold: int = 5, work: str | None = None):
    """Streamed captures: runs with many block pages within ten minutes."""
    work = work or work_dir(spark, "stream-blocks")
    handler = BlockAlert(spark, work, threshold)
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    return handler.result()


def stream_run_progress(spark, d, work: str | None = None):
    """Streamed captures: run progress kept current batch by batch."""
    work = work or work_dir(spark, "stream-progress")
    handler = RunProgress(spark, work, tb.run_requests(spark, d))
    run_stream(_captures_stream(spark, d), handler, f"{work}/checkpoint")
    return handler.result()
