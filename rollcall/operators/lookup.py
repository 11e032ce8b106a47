"""Reference tables (grade scale, programme list) as lookups.

A lookup is an ordinary equi-join with a table whose key is unique; the
optimiser broadcasts the table when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_rows(table: DataFrame, max_rows: int):
    """The table's rows if it has at most ``max_rows`` of them, else None."""
    rows = table.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def lookup(df: DataFrame, key_expr: Column, table: DataFrame, key: str, values: list[str],
           default_key: str | None = None) -> DataFrame:
    """Add ``values`` columns from ``table`` matched on ``table[key] == key_expr``.

    With ``default_key``, unmatched rows take the values of that table row.
    """
    out = df.withColumn("_key", key_expr)
    if default_key is not None:
        known = table.select(F.col(key).alias("_key"), F.lit(True).alias("_known"))
        out = out.join(known, "_key", "left")
        out = out.withColumn("_key", F.when(F.col("_known"), F.col("_key")).otherwise(default_key)).drop("_known")
    return out.join(table.select(F.col(key).alias("_key"), *values), "_key", "left").drop("_key")
