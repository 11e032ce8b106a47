"""Every job that has reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables; the comparison is
order-insensitive and exact up to ten significant digits for doubles.
"""

from __future__ import annotations

import importlib
import os

import pytest

from helpers import diff, duckdb_rows, spark_rows
from rollcall.plans import reference_sql

JOB_MODULES = ("store_jobs", "capture_jobs", "run_jobs", "legacy_jobs")


def job(name):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"rollcall.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.reference_queries()))
def test_matches_reference_sql(spark, tables_root, folder, name):
    path = os.path.join(tables_root, folder)
    df = job(name)(spark, path)
    got = spark_rows(df)
    want = duckdb_rows(reference_sql.reference_queries()[name], path, df.columns)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: only in Spark {only_spark}; only in SQL {only_sql}"
