"""Properties: round trips, idempotence, rank shape, totals, partitioning and hot keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from rollcall import COHORT, KEY
from rollcall.operators import analytics as an
from rollcall.operators import merge as mg
from rollcall.operators import ranking as rk
from rollcall.operators import reshape as rs
from rollcall.operators import store as st
from rollcall.plans import capture_jobs as cj
from rollcall.plans import store_jobs as sj
from rollcall.sources import tables as tb
from rollcall.sources.schemas import RECORDS

REPORT_BASE = ("course_type", "semester", "rank", "roll_no", "name", "result_status", "sgpa", "cgpa")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_unpivot_undoes_pivot(spark, folder, scratch):
    ranked = sj._ranked(spark, folder)
    wide = rs.grade_pivot(ranked)
    path = os.path.join(scratch, "wide_csv")
    wide.write.option("header", True).csv(path)
    back = rs.wide_to_subjects(tb.read_wide_csv(spark, path), REPORT_BASE).select("course_type", "semester", "roll_no", "subjects")
    cleaned = ranked.select("course_type", "semester", "roll_no", F.map_filter(
        "subjects", lambda k, v: v.isNotNull() & (F.trim(v) != "") & (F.lower(F.trim(v)) != "nan")).alias("subjects"))
    assert spark_rows(back) == spark_rows(cleaned)
    assert all(t == "string" for _, t in tb.read_wide_csv(spark, path).dtypes)


def test_merge_is_idempotent(spark, folder):
    store = st.current_store(tb.stored_records(spark, folder))
    new = mg.resolved_records(cj.resolutions(tb.captures(spark, folder)))
    once = mg.cumulative_merge(store, new)
    twice = mg.cumulative_merge(once, new)
    assert spark_rows(twice) == spark_rows(once)


def test_ranks_are_one_to_n(spark, folder):
    ranked = sj._ranked(spark, folder)
    g = ranked.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                    F.count_distinct("rank").alias("d"))
    assert g.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_passed_plus_failed_is_total(spark, folder):
    s = an.batch_summary(st.current_store(tb.stored_records(spark, folder)))
    assert s.where("passed + failed != total").count() == 0
    sub = an.subject_pass_fail(st.current_store(tb.stored_records(spark, folder)))
    assert sub.where("passed + failed != appeared").count() == 0


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, tables_root, parts):
    folder = os.path.join(tables_root, "sf0.01")
    records = tb.stored_records(spark, folder).repartition(parts)
    ranked = rk.rank_by_sgpa(st.report_rows(st.current_store(records)))
    want = sj._ranked(spark, folder)
    assert spark_rows(ranked, want.columns) == spark_rows(want)


def test_hot_key_and_hot_cohort(spark):
    # Made-up store: one key repeated for a third of all rows, one cohort holding most students.
    rows = [(i, "B.Tech", "7", "HOT1", f"copy{i}", "", "PASS", "7", "7", {}) for i in range(3000)]
    rows += [(10_000 + i, "B.Tech", "7", f"R{i:05d}", "n", "", "PASS", str(i % 97 / 10), "7", {"CS1": "A"})
             for i in range(5000)]
    rows += [(20_000 + i, "MCA", "1", f"M{i}", "n", "", "FAIL", "", "", {}) for i in range(1000)]
    rows.append((30_000, "B.Tech", "7", "R" * 400, "n", "", "PASS", "", "7", {}))
    df = spark.createDataFrame(rows, RECORDS).repartition(9)
    store = st.current_store(df)
    hot = store.where("roll_no = 'HOT1'").collect()
    assert len(hot) == 1 and hot[0]["ingest_seq"] == 0
    ranked = rk.rank_by_sgpa(st.report_rows(store))
    by_cohort = Window.partitionBy(*COHORT).orderBy(F.col("sgpa").desc_nulls_last(), F.col("roll_no"))
    plain = st.report_rows(store).withColumn("rank", F.row_number().over(by_cohort).cast("long"))
    assert spark_rows(ranked, [*KEY, "rank"]) == spark_rows(plain, [*KEY, "rank"])


def test_positional_pivot_holds_the_same_grades(spark, folder):
    ranked = sj._ranked(spark, folder)
    by_name = rs.grade_pivot(ranked, layout="names")
    by_pos = rs.grade_pivot(ranked, layout="positions")
    names = {r["roll_no"] + "|" + r["course_type"] + "|" + r["semester"]: r.asDict() for r in by_name.collect()}
    grade_cols = [c for c in by_pos.columns if c.startswith("grade_")]
    for r in by_pos.collect():
        wide = names[r["roll_no"] + "|" + r["course_type"] + "|" + r["semester"]]
        got = {code: r[g] for code, g in zip(r["subject_codes"], grade_cols)}
        assert got == {code: wide[code] for code in r["subject_codes"]}
        assert all(r[g] == "" for g in grade_cols[len(r["subject_codes"]):])
    assert len(grade_cols) < len(by_name.columns)
