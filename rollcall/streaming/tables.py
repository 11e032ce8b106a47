"""Tables written one micro-batch at a time.

Every micro-batch writes its rows into its own ``batch_id=N`` partition with
a dynamic-partition overwrite.  If a batch is replayed after a restart it
rewrites exactly that partition, so the tables never hold a batch twice,
and a batch only ever reads partitions ``< N`` of its own outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.paths import path_exists
from ..sources.schemas import CAPTURES


class BatchTable:
    """A Parquet table partitioned by ``batch_id`` with idempotent per-batch writes."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields if f.name != "batch_id"]
        out = df.select(*cols).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.path))

    def read(self, before: int | None = None, only: int | None = None) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if only is not None:
            df = df.where(F.col("batch_id") == only)
        return df

    def latest(self, key: list[str], before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The newest version (largest batch_id) of every key, or only of the keys in ``among``.

        ``among`` is applied before the versions are compared, so a batch that
        touches few keys reads their history only.
        """
        df = self.read(before)
        if among is not None:
            on = [c for c in among.columns if c in key]
            df = df.join(among.select(*on).distinct(), on=on, how="left_semi")
        rest = [c for c in df.columns if c not in key]
        g = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_v"))
        return g.select(*key, *[F.col("_v")[c].alias(c) for c in rest])


def capture_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Captures as a stream: files arriving in ``source_dir`` (matching ``glob``).

    ``fmt`` is ``parquet`` or ``json`` (one capture per line, fields named as
    in the captures table); either way the declared schema is applied.
    """
    reader = spark.readStream.schema(CAPTURES).option("pathGlobFilter", glob or f"*.{fmt}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(source_dir)
