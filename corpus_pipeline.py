"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.llm.language import identify_languages, learn_languages
from foodweb.llm.packing import pack_documents
from foodweb.llm.secret_scan import mask_secrets
from foodweb.llm.similar_documents import similar_groups
from foodweb.llm.staging import staged, with_row_keys
from foodweb.llm.tokens import tokenizer_file


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(spark: SparkSession) -> None:
    """Texts reach Python a thousand at a time: long ones would fill a worker's memory at Spark's default of ten thousand.

    The setting must still hold when a stage's result is written. `run` restores the caller's.
    """
    spark.conf.set(_BATCH_ROWS, "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, and those that fit two languages alike.

    If no document has both a text and a `lang`, there is no language to learn, and all documents with letters stay.
    """
    _short_batches(spark)
    samples = learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select("text", F.struct("*").alias("document")), samples, keep=("document",))
    return found.where(~F.col("rejected")).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same (five-word shingles, similarity 0.8), keep the one with the smallest doc_id.

    Each row counts as a document of its own: of repeated rows one stays, whichever it is, and other texts under the same
    doc_id are judged by themselves. A null doc_id comes after all others. Rows without words are in no group, and stay.
    """
    _short_batches(spark)
    rows = with_row_keys(docs.select("text", "doc_id", F.struct("*").alias("document")), "key")
    groups = similar_groups(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = staged(rows.select("key", "doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("key")), "kept-rows")
    return rows.join(kept, "key", "left_semi").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    _short_batches(spark)
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with the sequence of 1,024 tokens and the place in it that each piece takes."""
    _short_batches(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written as Parquet before the next stage reads it."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(_BATCH_ROWS, None)
    try:
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    finally:
        spark.conf.unset(_BATCH_ROWS) if before is None else spark.conf.set(_BATCH_ROWS, before)
    return docs
