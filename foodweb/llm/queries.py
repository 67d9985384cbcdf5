"""The operators of this package applied to whole tables; each query takes the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.llm import (byte_bpe, decontamination, fingerprints, language, manifest, packing, ranked_search, secret_scan, similar_documents,
                         token_counts, token_store, url_filter, vector_search)
from foodweb.llm.tokens import tokenizer_file
from foodweb.session import fresh_dir

PAGE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


#: Letters whose case a text may lose unnoticed by a reader, though not by its digest.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, cut and packed into sequences of 1,024 tokens; one row for each piece."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts of the kinds found by shape, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    by_shape = F.filter("spans", lambda span: span["kind"] != "literal")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan(documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_shape), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("literal"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how much they change when half of the text does."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by the rules on their addresses and those of their aliases."""
    return url_filter.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a new store, read them back, and return a checksum of each document."""
    path = fresh_dir(spark, "token-store")
    token_store.write_store(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them; held_out marks the others."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, counted in the encoding of the whole document."""
    return token_counts.tokens_by_section(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return similar_documents.similar_groups(documents(spark, folder), width=3, similarity="0.9")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-level token ids and of the bytes decoded from them."""
    decoded = byte_bpe.encode_and_decode(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vector_search.search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item, and which items those are."""
    found = decontamination.find_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document that it belongs to the dataset, tried on a third of them with a text whose case has changed."""
    fields = ("doc_id", "source", "lang", "n_chars")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    changed = F.when(tampered, manifest.row_digest(*fields, F.translate("text", UPPER, LOWER)))
    proven = manifest.prove_rows(documents(spark, folder), manifest.row_digest(*fields, "text"), tree="lang", key="doc_id",
                                 keep={"doc_id": F.col("doc_id"), "changed": changed})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    root = manifest.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
