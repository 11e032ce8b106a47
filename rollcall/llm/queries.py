"""Queries ``(spark, tables_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    quality,
    secrets,
    token_store,
)
from rollcall.llm.tokens import default_tokenizer
from rollcall.session import work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as compressed shards, read them back and sum up each document."""
    path = f"{work_dir(spark, 'token-store')}/shards"
    token_store.write_token_store(read(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_store.read_digests(spark, path)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.find_near_duplicates(read(spark, tables_dir, "documents"), words=2)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), default_tokenizer())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: numbers by known form, a digest of those spans, and all spans."""
    found = secrets.scan_secrets(read(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != "entropy")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other numbers, names and units."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def _remainder(divisor: int):
    """The checksum of a document's id, by which folds are dealt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    names, weights = language.train(docs.where(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    return language.identify(docs, names, weights).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
