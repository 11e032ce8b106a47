"""Table readers.

Every reader takes the folder that holds the tables (``<dir>/<name>.parquet``)
or an explicit path, and applies the declared schema where one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from . import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, with its declared schema when it has one."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def captures(spark, tables_dir):
    return read_table(spark, tables_dir, "captures")


def run_requests(spark, tables_dir):
    return read_table(spark, tables_dir, "run_requests")


def stored_records(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_records")


def skip_log(spark, tables_dir):
    return read_table(spark, tables_dir, "skip_log")


def grade_scale(spark, tables_dir):
    return read_table(spark, tables_dir, "grade_scale")


def archived_grades(spark, tables_dir):
    return read_table(spark, tables_dir, "archived_grades")


def programs(spark, tables_dir):
    return read_table(spark, tables_dir, "programs")


def legacy_sheet(spark, tables_dir):
    """Wide sheets: the subject columns differ by export, so the file schema is used."""
    return spark.read.parquet(table_path(tables_dir, "legacy_sheet"))


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a records store.

    A store that does not exist yet reads as an empty table, so a first run
    starts from nothing; a store that exists but cannot be read raises.
    Partition folders (``course_type=…/semester=…``) keep their text type
    because the schema is declared.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schemas.RECORDS)
    try:
        df = spark.read.schema(schemas.RECORDS).format(fmt).load(path)
    except AnalysisException as exc:
        raise RuntimeError(f"store at {path} exists but cannot be read: {exc}") from exc
    return df.select(*schemas.RECORDS.fieldNames())


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide result export written as CSV with a header; every column is text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
