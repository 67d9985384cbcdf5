"""A store of token ids on disk, in which each document can be read alone.

Each document's ids are compressed on their own with zstandard. Short documents compress well all the same, since
they share a dictionary trained on ids of the corpus. A store is a folder with two Parquet tables that Spark
writes and commits:

- `dictionary`: one row with the dictionary's hash and its bytes.
- `blocks`: about 1 MiB of compressed documents in each row, in ascending order of doc_id. Beside the payload lie
  the hash of the dictionary, the doc_ids, the number of tokens of each, and the offset at which each one starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from foodweb.llm.columns import with_worked_columns
from foodweb.llm.sampling import bounded_sample
from foodweb.llm.tokens import encode_texts, shared_file

BLOCK_BYTES = 1 << 20
#: Ids below 65,536 take two bytes, others four.
_WIDTHS = {2: "<u2", 4: "<u4"}


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A zstandard dictionary for such byte strings; with too few of them to train on, the strings themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


@lru_cache(maxsize=4)
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def _narrowed(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype(_WIDTHS[width]).tobytes()


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, sample_rows: int = 1_000,
                sample_tokens: int = 4_096) -> None:
    """Encode each whole text, append `end_id`, and write a new store to `path`, ordered by doc_id.

    The dictionary is trained on at most `sample_rows` documents and the first `sample_tokens` of each. A null or
    empty text has the end id alone. A null doc_id comes first. Rows that share a doc_id lie next to each other.
    """
    spark = docs.sparkSession
    model = shared_file(spark, tokenizer_path)
    from foodweb.llm.tokens import load_tokenizer
    width = 2 if max(load_tokenizer(model.value).get_vocab_size(), end_id + 1) <= 65_536 else 4
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(texts: pa.Array) -> Iterator[bytes]:
        return (_narrowed(ids + end, width) for ids in encode_texts(model.value, texts.to_pylist()))

    sample = with_worked_columns(bounded_sample(docs, sample_rows), [], [F.col("text")],
                                 lambda texts: [pa.array((ids[:width * sample_tokens] for ids in encoded(texts)), pa.binary())],
                                 StructType([StructField("ids", BinaryType())]))
    dictionary = train_dictionary(sorted(bytes(row["ids"]) for row in sample.collect()))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    key = docs.schema["doc_id"]
    schema = StructType([StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("dictionary", StringType()),
                         StructField("id_bytes", IntegerType()), StructField("doc_ids", ArrayType(key.dataType)), StructField("n_tokens", ArrayType(LongType())),
                         StructField("offsets", ArrayType(LongType())), StructField("payload", BinaryType())])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, part = _codec(dictionary)[0].compress, TaskContext.get().partitionId()
        block, doc_ids, counts, frames, size = 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            row = [part, block, digest, width, doc_ids, counts, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names=schema.names)

        for batch in batches:
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                counts.append(len(ids) // width)
                frames.append(compress(ids))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield flush()
                    block, doc_ids, counts, frames, size = block + 1, [], [], [], 0
        if frames:
            yield flush()

    # The hash spreads rows that share a doc_id, should there be many.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    (ordered.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(blocks, schema)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    content = bytes(row["content"])
    if hashlib.sha256(content).hexdigest() != row["hash"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    return row["hash"], content


def _documents(blocks: DataFrame, path: str, only: frozenset | None = None) -> DataFrame:
    digest, dictionary = _dictionary(blocks.sparkSession, path)
    key = StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    schema = StructType([key, StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = _codec(dictionary)[1].decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != digest:
                    raise ValueError(f"a block of {path} needs another dictionary: {block['dictionary']}")
                starts = (block["start"] + np.cumsum([0, *block["n_tokens"]])).tolist()
                ends = [*block["offsets"][1:], len(block["payload"])]
                rows = [(doc_id, starts[i], n, np.frombuffer(decompress(block["payload"][block["offsets"][i]:ends[i]]), _WIDTHS[block["id_bytes"]]).astype("<u4").tobytes())
                        for i, (doc_id, n) in enumerate(zip(block["doc_ids"], block["n_tokens"], strict=True)) if only is None or doc_id in only]
                if rows:
                    kinds = (batch.schema.field("doc_ids").type.value_type, pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)], names=schema.names)

    return blocks.select("dictionary", "id_bytes", "doc_ids", "n_tokens", "offsets", "payload", "start").mapInArrow(run, schema)


def _with_starts(blocks: DataFrame) -> DataFrame:
    """Add the tokens before each block: those of earlier parts, then those of earlier blocks of its part."""
    sized = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    earlier = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # one row for each task that wrote the store
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("before_part"))
    within = sized.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("before_block"))
    starts = within.join(parts, "part").select("part", "block", (F.col("before_part") + F.col("before_block")).alias("start"))
    return blocks.join(starts, ["part", "block"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (tokens of all documents before it), n_tokens and ids (32-bit)."""
    return _documents(_with_starts(spark.read.parquet(f"{path}/blocks")), path)


def read_documents(spark: SparkSession, path: str, doc_ids: Iterable) -> DataFrame:
    """The same columns for a few documents; no other document is decompressed. `start` counts from their block."""
    wanted = frozenset(doc_ids)
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("start", F.lit(0).cast("long"))
    return _documents(blocks.where(F.exists("doc_ids", lambda doc_id: doc_id.isin(*wanted))), path, wanted)
