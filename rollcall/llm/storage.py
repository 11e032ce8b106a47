"""Written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it from there.

    Used where several branches need one costly result, so that it is computed
    once and survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
