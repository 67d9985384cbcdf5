"""Finds passages of benchmark items in documents, by the search of Wu and Manber for many patterns at once.

The patterns are all runs of ten consecutive words of an item. The search looks at the last two words of the place where
a passage could end. A table says how far the next end can be from there: mostly nine words on, since most pairs of words
occur in no item. Only where a pair ends a passage are the passages with that end and the same beginning compared.

Documents stay where they are. The items go to every executor, in parts of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from foodweb.llm.parts import bounded_parts
from foodweb.llm.words import text_bytes, words_of

#: Bytes of item texts that one pass over the documents searches for; more items take more passes.
PART_BYTES = 2_000_000

Item = tuple[object, bytes]


class PassageSearch:
    """Finds all passages of `length` words, each given as (item, its words, first word of the passage)."""

    def __init__(self, length: int, passages: Iterable[tuple[int, list[bytes], int]]):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[bytes, int] = {}
        self.by_end: dict[bytes, dict[bytes, list]] = {}
        for item, words, first in passages:
            for end in range(self.block, length + 1):
                block = self._block(words, first + end)
                self.shifts[block] = min(length - end, self.shifts.get(block, length))
            self.by_end.setdefault(block, {}).setdefault(self._block(words, first + self.block), []).append((item, words, first))

    def _block(self, words: list[bytes], end: int) -> bytes:
        return b" ".join(words[end - self.block:end])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """The end of each passage in `words`, with its item."""
        end, length, furthest = self.length, self.length, self.length - self.block + 1
        while end <= len(words):
            block = self._block(words, end)
            shift = self.shifts.get(block, furthest)
            if not shift:
                start, shift = end - length, 1
                for item, own, first in self.by_end[block].get(self._block(words, start + self.block), ()):
                    if own[first:first + length] == words[start:end]:
                        yield end, item
            end += shift


@lru_cache(maxsize=2)
def item_searches(items: tuple[Item, ...], width: int) -> list[PassageSearch]:
    """One search for each length of passage; an item of fewer than `width` words is one passage."""
    by_length: dict[int, list] = {}
    for item, (_, text) in enumerate(items):
        words = words_of(text)
        length = min(width, len(words))
        by_length.setdefault(length, []).extend((item, words, first) for first in range(len(words) - length + 1) if length)
    return [PassageSearch(length, passages) for length, passages in by_length.items() if length]


def merged(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """The same places as `spans` (first, end), as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where each document repeats a passage of an item: the columns `keep`, then n_words, spans and item_ids.

    A passage is a run of `width` words of an item, or the whole item if it has fewer. `spans` has the first word and the
    end of each stretch of words that lie in a passage; `item_ids` has the items that they come from, each once and in no
    order. A null or empty text has no words, and an item without words has no passages. Repeated rows are documents of
    their own. Without items, no document has spans.
    """
    spark = docs.sparkSession
    spans = ArrayType(StructType([StructField("first", IntegerType()), StructField("end", IntegerType())]))
    found = StructType([StructField("n_words", LongType()), StructField("spans", spans), StructField("item_ids", ArrayType(items.schema["item_id"].dataType))])
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), text_bytes().alias("text"),
                       *(F.lit(None).cast(field.dataType).alias(field.name) for field in found))
    parts = [tuple((row["item_id"], bytes(row["text"])) for row in part) for part in bounded_parts(items.select("item_id", "text"), PART_BYTES)]
    for at, part in enumerate(parts):
        searched = spark.sparkContext.broadcast(part)  # of a bounded size
        passed_on = 1 if at == len(parts) - 1 else 2  # the last search needn't hand the texts on

        def search(batches: Iterable[pa.RecordBatch], searched=searched, passed_on=passed_on) -> Iterator[pa.RecordBatch]:
            items, searches = searched.value, item_searches(searched.value, width)
            for batch in batches:
                out = []
                for text, before, known in zip(batch.column("text"), batch.column("spans"), batch.column("item_ids"), strict=True):
                    words = words_of(text.as_py())
                    hits = [(end - own.length, end, item) for own in searches for end, item in own.find(words)]
                    places = merged([hit[:2] for hit in hits] + [(span["first"], span["end"]) for span in before.as_py() or ()])
                    ids = {items[item][0] for item in {hit[2] for hit in hits}}.union(known.as_py() or ())
                    out.append((len(words), [{"first": first, "end": end} for first, end in places], list(ids)))
                counted = [pa.array(values, batch.schema.field(field.name).type) for field, values in zip(found, zip(*out), strict=True)] if out else batch.columns[2:]
                yield pa.RecordBatch.from_arrays([*batch.columns[:passed_on], *counted], names=names)

        schema = StructType(rows.schema.fields[:passed_on] + found.fields)
        names = schema.names
        rows = rows.mapInArrow(search, schema)
    return rows.select("row.*", *found.names)
