"""Tokens of each section of a document, from one encoding of the whole document.

Encoding sections one by one would count other tokens than training sees, as a token can lie across a boundary.
Here the character spans of the document's tokens are joined with the spans of its sections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from foodweb.llm.tokens import PieceCache, grouped_by_size, load_tokenizer, piece_keys, shared_file
from foodweb.llm.worker_memory import kept_alone

#: A token across a boundary belongs to the section of its first character, of its last, or of most of its characters.
RULES = ("first", "last", "most")


def line_sections(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each line, its line feed included: title, table, blank or text."""
    sections, start = [], 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        if end > start:
            kind = "blank" if not line.strip() else "table" if line.count("|") > 1 else "title" if not start else "text"
            sections.append((kind, start, end))
        start = end
    return sections


@kept_alone
def _span_cache(model: bytes) -> PieceCache:
    tokenizer = load_tokenizer(model)

    def work_out(pieces: list[str]) -> Iterator[tuple[bytes, int, int]]:
        for at in range(0, len(pieces), 20_000):
            part = pieces[at:at + 20_000]
            for piece, encoding in zip(part, tokenizer.encode_batch(part, add_special_tokens=False), strict=True):
                yield np.array(encoding.offsets, dtype=np.int64).tobytes(), len(encoding), len(piece)

    return PieceCache(work_out)


def token_spans(model: bytes, texts: list[str]) -> Iterator[np.ndarray]:
    """For each whole text, an array with the first character and the end of each of its tokens."""
    cache = _span_cache(model)
    keyed = [piece_keys(text) for text in texts]
    value = cache.values(keyed)
    for keys in keyed:
        if not keys:
            yield np.empty((0, 2), dtype=np.int64)
            continue
        spans, counts, sizes = zip(*map(value, keys))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        yield np.frombuffer(b"".join(spans), dtype=np.int64).reshape(-1, 2) + np.repeat(starts, counts)[:, None]


def count_by_section(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section; sections are in order and don't overlap. Tokens outside all sections aren't counted."""
    if not len(starts) or not len(spans):
        return np.zeros(len(starts), dtype=np.int64)
    first, last = spans[:, 0], np.maximum(spans[:, 1] - 1, spans[:, 0])
    at = last if rule == "last" else first
    if rule == "most":  # of the sections that a token touches, the one with most of it; the earlier of equals
        low, high = (np.clip(np.searchsorted(starts, x, side="right") - 1, 0, None) for x in (first, last))
        at, best = first.copy(), np.full(len(first), -1)
        for step in range(int((high - low).max()) + 1):
            section = np.minimum(low + step, high)
            inside = np.minimum(last + 1, ends[section]) - np.maximum(first, starts[section])
            at = np.where(inside > best, np.maximum(first, starts[section]), at)
            best = np.maximum(best, inside)
    section = np.searchsorted(starts, at, side="right") - 1
    covered = (section >= 0) & (at < ends[section])
    return np.bincount(section[covered], minlength=len(starts))


def tokens_by_section(docs: DataFrame, tokenizer_path: str, rule: str = "first",
                      sections: Callable[[str], list[tuple[str, int, int]]] = line_sections) -> DataFrame:
    """doc_id, section (from 0), kind, start and end (code points, end exclusive) and n_tokens.

    `sections` lists the sections of a text in order, without overlap. A null or empty text has no sections and so
    no rows. Each row of `docs` is counted on its own, also where a doc_id is null or repeated.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    model = shared_file(docs.sparkSession, tokenizer_path)
    schema = StructType([docs.schema["doc_id"], StructField("section", IntegerType()), StructField("kind", StringType()),
                         StructField("start", LongType()), StructField("end", LongType()), StructField("n_tokens", LongType())])

    def run(batches):
        for batch in batches:
            at = 0
            for group in grouped_by_size(batch.column(1).to_pylist()):
                rows, columns = [], [[] for _ in range(5)]
                for row, (text, spans) in enumerate(zip(group, token_spans(model.value, group), strict=True), at):
                    found = sections(text)
                    bounds = np.array([x[1:] for x in found], dtype=np.int64).reshape(-1, 2)
                    counts = count_by_section(spans, bounds[:, 0], bounds[:, 1], rule)
                    rows += [row] * len(found)
                    for column, values in zip(columns, (range(len(found)), [x[0] for x in found], bounds[:, 0], bounds[:, 1], counts), strict=True):
                        column.extend(values)
                at += len(group)
                kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                                  *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
