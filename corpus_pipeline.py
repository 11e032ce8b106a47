"""From raw documents to training sequences, stage by stage.

Every stage is a function ``(spark, docs, tables_dir)``.  It works on all rows
that the stage before it kept; its result is written and read again before the
next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontamination, near_duplicates, packing, quality, secrets
from rollcall.llm.batches import map_rows, row_key
from rollcall.llm.storage import stored
from rollcall.llm.tokens import default_tokenizer

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the table ``labels``, rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.train(docs, labels)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates; rows that share a ``doc_id`` are judged each by its text."""
    groups = stored(near_duplicates.find_near_duplicates(docs, keys=True), "groups")
    kept = groups.where("kept and doc_id is not null")
    # Several rows of one group are kept only if they share the doc_id.
    repeated = kept.groupBy("group").agg(F.min("row_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = groups.where("not kept").select("row_key").union(kept.join(repeated, "group").select("row_key"))
    keyed = docs.select(*COLUMNS, row_key("doc_id", "text").alias("row_key"))
    once = keyed.join(dropped, "row_key", "left_anti")
    again = keyed.join(repeated.selectExpr("first as row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionByName(again).select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the table ``benchmark``."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        texts = [secrets.redact(text) for text in columns["text"]]
        return columns | {"text": texts, "n_chars": [None if text is None else len(text) for text in texts]}

    return map_rows(
        docs.select(*COLUMNS), rows, ", ".join(f"{name} {kind}" for name, kind in docs.select(*COLUMNS).dtypes)
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return last(spark, docs, tables_dir)
