"""The bucketed ranks and positions equal plain windows on random inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from rollcall import COHORT, KEY
from rollcall.operators import ranking as rk
from rollcall.operators import worklist as wl

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rolls = st.text(alphabet="0123456789ABCZé ", min_size=0, max_size=12)
sgpas = st.one_of(st.none(), st.sampled_from([0.0, 5.5, 7.25, 7.25, 9.0, 10.0, -1.0]))
rows = st.lists(st.tuples(st.sampled_from(["B.Tech", "MCA"]), st.sampled_from(["1", "7"]), rolls, sgpas),
                min_size=0, max_size=60, unique_by=lambda r: (r[0], r[1], r[2]))


def frame(spark, data):
    return spark.createDataFrame(data, "course_type string, semester string, roll_no string, sgpa double")


@SETTINGS
@given(rows)
def test_rank_equals_plain_window(spark, data):
    df = frame(spark, data).repartition(3)
    got = rk.rank_by_sgpa(df)
    w = Window.partitionBy(*COHORT).orderBy(F.col("sgpa").desc_nulls_last(), F.col("roll_no").asc())
    want = df.withColumn("rank", F.row_number().over(w).cast("long"))
    assert spark_rows(got, [*KEY, "rank"]) == spark_rows(want, [*KEY, "rank"])


@SETTINGS
@given(rows, st.integers(1, 4))
def test_top_k_prunes_without_changing_ranks(spark, data, k):
    df = frame(spark, data).withColumn("result_status", F.lit("PASS"))
    full = rk.rank_by_sgpa(df).where(F.col("rank") <= k)
    assert spark_rows(rk.top_ranked(df, k), [*KEY, "rank"]) == spark_rows(full, [*KEY, "rank"])


@SETTINGS
@given(rows)
def test_sort_position_equals_global_window(spark, data):
    df = frame(spark, data)
    got = rk.sort_by_sgpa(rk.rank_by_sgpa(df))
    w = Window.orderBy("course_type", "semester", F.col("sgpa").desc_nulls_last(), "roll_no")
    want = df.withColumn("position", F.row_number().over(w).cast("long"))
    assert spark_rows(got, ["position", *KEY]) == spark_rows(want, ["position", *KEY])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 10_000), st.integers(0, 5 * 24 * 3600)), min_size=0, max_size=40,
                unique_by=lambda r: r[0]))
def test_run_order_equals_global_window(spark, reqs):
    t0 = dt.datetime(2026, 1, 1)
    data = [(rid, t0 + dt.timedelta(seconds=s)) for rid, s in reqs]
    df = spark.createDataFrame(data, "run_id long, requested_at timestamp")
    got = wl.run_order(df)
    want = df.withColumn("step", F.row_number().over(Window.orderBy("requested_at", "run_id")).cast("long"))
    assert spark_rows(got, ["run_id", "step"]) == spark_rows(want, ["run_id", "step"])


attempt_rows = st.lists(
    st.tuples(st.integers(0, 10_000), st.sampled_from([1, 1, 1, 2, 3]), st.sampled_from(["BLOCKED", "BLOCKED", "RETRY", "OK"]),
              st.integers(0, 500)),
    min_size=0, max_size=80, unique_by=lambda r: r[0])


def attempts_frame(spark, data):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(seq, run, t0 + dt.timedelta(minutes=m), out) for seq, run, out, m in data]
    return spark.createDataFrame(rows, "ingest_seq long, run_id long, captured_at timestamp, outcome string")
