"""Language identification by compression: a text is in the language whose sample text compresses it best.

For each language a piece of sample text serves as a zstandard dictionary. A text of that language finds more of
its words in it, and comes out smaller, than with any other dictionary.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from foodweb.llm.columns import with_worked_columns
from foodweb.llm.sampling import share_by_hash
from foodweb.llm.worker_memory import kept_alone

UNDETERMINED = "und"
_WORDS = regex.compile(r"\p{L}+")
#: Words are compressed in parts of so many bytes, so that the dictionary counts in long texts as well.
PART_BYTES = 2_000


def words_only(text: str) -> str:
    """The lower-cased words: digits, signs and capitals say little about the language."""
    return " ".join(_WORDS.findall(text.lower()))


def learn_languages(labelled: DataFrame, rows_per_language: int = 100) -> dict[str, bytes]:
    """Sample text for each value of `lang`, the language with the most rows first.

    `labelled` has doc_id, text and lang. The whole texts of at most `rows_per_language` rows of each language are
    used, so the sample doesn't grow with the corpus. Rows without a text or a language are left out; repeated texts count once.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, 1.5 * rows_per_language / count))).otherwise(share)
    sample = (usable.where(share_by_hash("doc_id", share))
              .select("lang", F.xxhash64("doc_id").alias("at"), "text"))
    texts: dict[str, dict[str, None]] = {lang: {} for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sorted(sample.collect()):
        if len(texts[row["lang"]]) < rows_per_language:
            texts[row["lang"]][words_only(row["text"])] = None
    return {lang: "\n".join(own).encode("utf-8") for lang, own in texts.items()}


@kept_alone
def _compressors(samples: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, sample in samples:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(sample) >= 8 else None
        if dictionary:
            dictionary.precompute_compress(level=level)
        found.append((lang, zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)))
    return found


def classify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """The best language and the margin: by what share the second best is larger. The first wins a tie."""
    words = words_only(text or "").encode("utf-8")
    if not words or not compressors:
        return UNDETERMINED, 0.0
    parts = [words[at:at + PART_BYTES] for at in range(0, len(words), PART_BYTES)]
    sizes = [sum(len(compressor.compress(part)) for part in parts) for _, compressor in compressors]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((size for i, size in enumerate(sizes) if i != best), default=None)
    return compressors[best][0], 1.0 - sizes[best] / second if second else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], narrow_margin: float = 0.002, level: int = 6,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, then lang_pred, score (the margin, 0 to 1) and rejected.

    A null text or one without letters gets "und" and a score of 0. A language whose margin is below
    `narrow_margin` is still named, but the row counts as rejected, as does an undetermined one. Repeated rows are judged alike.
    """
    model = tuple(samples.items())
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])

    def work(texts: pa.Array) -> list[pa.Array]:
        compressors = _compressors(model, level)
        found = [classify(text.as_py(), compressors) for text in texts]
        return [pa.array([lang for lang, _ in found], pa.string()), pa.array([margin for _, margin in found], pa.float64()),
                pa.array([lang == UNDETERMINED or margin < narrow_margin for lang, margin in found], pa.bool_())]

    return with_worked_columns(docs, keep, [F.col("text")], work, added)
