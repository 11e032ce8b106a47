"""Table writers: report tables, the records store and the skip log.

Reports replace only the cohorts they contain (dynamic partition overwrite
on ``course_type``/``semester``), the store and the skip log are only ever
appended to, and a write never targets a path that the same plan reads.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .. import COHORT
from .paths import path_exists

REPORTS = ("results", "summary", "subject_analysis", "backlog")


def _by_cohort(df: DataFrame) -> DataFrame:
    """Gather each cohort's rows; adaptive execution splits large cohorts and joins small ones by size."""
    return df.hint("rebalance", *[F.col(c) for c in COHORT])


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", cohorts: DataFrame | None = None) -> None:
    """Overwrite the cohort partitions present in ``df``; other cohorts stay.

    With ``cohorts``, those without a row in ``df`` lose their earlier rows too.
    """
    _writer(_by_cohort(df), fmt).option("partitionOverwriteMode", "dynamic").partitionBy(*COHORT).save(path)
    if cohorts is not None:
        spark = df.sparkSession
        nothing = spark.createDataFrame([], df.drop(*COHORT).schema)
        for row in cohorts.join(df.select(*COHORT).distinct(), list(COHORT), "left_anti").collect():
            if path_exists(spark, folder := cohort_folder(path, row)):
                _writer(nothing, fmt).save(folder)


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").format(fmt)
    return writer.option("header", True) if fmt == "csv" else writer


def cohort_folder(path: str, row: Row) -> str:
    """The partition folder of a cohort, named as Spark names it."""
    escape = SparkContext._active_spark_context._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join([path, *[f"{c}={escape.escapePathName(row[c])}" for c in COHORT]])


def write_wide(results: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write each cohort's wide results to a folder of its own, with the columns of its own subjects.

    Cohorts have different subjects, so each folder is a table by itself;
    ``COHORT`` columns are kept in it.
    """
    from ..operators.reshape import grade_pivot

    for row in results.select(*COHORT).distinct().collect():
        same = [F.col(c) == F.lit(row[c]) for c in COHORT]
        folder = cohort_folder(path, row)
        _writer(grade_pivot(results.where(same[0] & same[1])), fmt).save(folder)


def write_report(tables: dict[str, DataFrame], out_dir: str, wide: bool = True, fmt: str = "parquet") -> dict[str, str]:
    """Write the report tables under ``out_dir/<name>``, partitioned by cohort.

    Cohorts of ``results`` replace their earlier report in every table, also
    where they have no rows now.  Nothing is written for an empty input.  With
    ``wide``, ``results_wide`` gets one folder per cohort (one column per
    subject code).  ``fmt`` is ``parquet`` or ``csv`` (CSV gets a header row;
    maps and arrays are written as JSON text).  Returns the paths written.
    """
    results = tables["results"]
    if results.isEmpty():
        return {}
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in REPORTS}
    cohorts = results.select(*COHORT).distinct()
    for name, path in paths.items():
        write_partitioned(_for_format(tables[name], fmt), path, fmt, cohorts)
    if wide:
        paths["results_wide"] = f"{out_dir.rstrip('/')}/results_wide"
        write_wide(results, paths["results_wide"], fmt)
    return paths


def _for_format(df: DataFrame, fmt: str) -> DataFrame:
    if fmt != "csv":
        return df
    nested = [c for c, t in df.dtypes if t.startswith(("map", "array", "struct"))]
    return df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])


def append_records(records: DataFrame, store_path: str) -> None:
    """Append records to the store, partitioned by cohort; stored rows are never rewritten."""
    _by_cohort(records).write.mode("append").partitionBy(*COHORT).parquet(store_path)


#: Skip lines keep white space around rolls, and tell an empty roll from a missing one.
SKIP_FORMAT = {
    "sep": "\t", "header": False, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def append_skip_lines(lines: DataFrame, path: str) -> None:
    """Append ``roll<TAB>reason`` lines per cohort: no header, no dedup against earlier lines."""
    out = lines.select(*COHORT, "roll_no", "reason", *[c for c in lines.columns if c == "run_id"])
    _by_cohort(out).write.mode("append").partitionBy(*COHORT).options(**SKIP_FORMAT).csv(path)


def read_skip_lines(spark, path: str) -> DataFrame:
    """Read back skip lines written by :func:`append_skip_lines`; cohort columns stay text."""
    schema = "roll_no string, reason string, course_type string, semester string"
    return spark.read.schema(schema).options(**SKIP_FORMAT).csv(path)

