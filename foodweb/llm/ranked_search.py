"""Ranked search for words in whole texts: the exact best documents of every query, with most of them never scored.

A document is a vector with one coordinate for each term, and a query adds up the coordinates of its own terms. Each task
takes its documents in shards. There the documents of a term are grouped into blocks of similar ones, and each block has
a summary: the largest value of each coordinate in it. No document of a block can score more than its summary, so a block
is skipped if that is less than the query's tenth best score so far. That score is kept from shard to shard.

A query takes its terms from the heaviest to the lightest. Documents that have a heavier one were met before, so only the
coordinates from the present term on count. Thus the long lists of common words are mostly skipped as a whole.

Only terms of the queries are indexed. Statistics such as document frequencies cover all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from foodweb.llm.columns import with_worked_columns
from foodweb.llm.parts import bounded_parts
from foodweb.llm.staging import staged
from foodweb.llm.words import text_bytes, words_of

#: Bytes of query texts that are searched for at a time; more queries take more passes.
PART_BYTES = 200_000
#: Documents that a block has on average.
BLOCK_ROWS = 16
_DIRECTIONS = 16


@dataclass(frozen=True)
class Query:
    """A query's distinct terms from the heaviest to the lightest, and how often it has each."""

    terms: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and the weight of each term that queries use."""

    documents: int
    terms: int
    weights: np.ndarray

    def values(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of `lengths` terms that has it `counts` times."""
        spread = 25 + 75 * lengths * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread))


def term_weight(documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


class Shard:
    """The vectors of some documents, and for each term the documents that have it."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int):
        self.starts, self.terms, self.values, self.size = starts, terms, values, size
        self.rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        self.listed = self.rows[order]
        self.lists = np.searchsorted(terms[order], np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)
        np.maximum.at(self.highest, terms, values)
        # Where documents lie in a few random directions tells similar ones from others.
        directions = np.random.default_rng(1).normal(size=(size, _DIRECTIONS))
        self.places = np.zeros((len(starts) - 1, _DIRECTIONS))
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            self.places[filled] = np.add.reduceat(values[:, None] * directions[terms], starts[filled])
            self.places[filled] /= np.maximum(np.linalg.norm(self.places[filled], axis=1, keepdims=True), 1e-9)

    def has(self, term: int) -> bool:
        return self.lists[term] < self.lists[term + 1]

    def coordinates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All coordinates of some documents: which of `rows` has it, its term and its value."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), lengths)
        at = np.arange(len(owner)) + np.repeat(self.starts[rows] - (np.cumsum(lengths) - lengths), lengths)
        return owner, self.terms[at], self.values[at]

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents of a term in blocks of similar ones, and the summary of each block."""
        rows = self.listed[self.lists[term]:self.lists[term + 1]]
        count = -(-len(rows) // BLOCK_ROWS)
        nearest = np.zeros(len(rows), np.int64)
        if count > 1:  # the documents closest to each of a few that are spread over the list
            nearest = np.unique((self.places[rows] @ self.places[rows[::BLOCK_ROWS]].T).argmax(axis=1), return_inverse=True)[1]
            count = nearest.max() + 1
        summaries = np.zeros(count * self.size, np.int64)
        owner, terms, values = self.coordinates(rows)
        np.maximum.at(summaries, nearest[owner] * self.size + terms, values)
        order = np.argsort(nearest, kind="stable")
        return np.split(rows[order], np.searchsorted(nearest[order], np.arange(1, count))), summaries.reshape(count, self.size)


class Best:
    """The best documents of one query so far."""

    def __init__(self, query: Query, size: int, most: int):
        self.query, self.most, self.found = query, most, []
        self.repeats = np.zeros(size, np.int64)
        self.repeats[query.terms] = query.repeats

    @property
    def least(self) -> int:
        """The score that a document needs to be among them."""
        return -self.found[-1][0] if len(self.found) == self.most else 1

    def may_find(self, shard: Shard, at: int) -> bool:
        """Whether a document could be good enough by the query's terms from number `at` on."""
        return shard.highest[self.query.terms[at:]] @ self.query.repeats[at:] >= self.least

    def search(self, shard: Shard, at: int, blocks: list[np.ndarray], summaries: np.ndarray, doc_ids: pa.Array, seen: np.ndarray) -> None:
        """Score the documents of term number `at`, but for blocks that their summary rules out. The best summaries come first."""
        bounds = summaries[:, self.query.terms[at:]] @ self.query.repeats[at:]
        order, taken = np.argsort(-bounds, kind="stable"), 1
        while len(order) and bounds[order[0]] >= self.least:
            rows = np.concatenate([blocks[i] for i in order[:taken] if bounds[i] >= self.least])
            order, taken = order[taken:], 2 * taken
            rows = rows[~seen[rows]]
            if len(rows):
                seen[rows] = True
                self.score(shard, rows, doc_ids)

    def score(self, shard: Shard, rows: np.ndarray, doc_ids: pa.Array) -> None:
        owner, terms, values = shard.coordinates(rows)
        scores = np.zeros(len(rows), np.int64)
        np.add.at(scores, owner, self.repeats[terms] * values)
        good = scores >= self.least
        ids = (doc_ids[row].as_py() for row in rows[good].tolist())
        new = [(-score, doc_id is None, doc_id or 0, doc_id) for score, doc_id in zip(scores[good].tolist(), ids, strict=True)]
        self.found = sorted(self.found + new, key=lambda found: found[:3])[:self.most]


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), and which terms of the vocabulary occur how often, for documents with a term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # of a bounded size, as the queries are
    lists = ArrayType(IntegerType())

    def count(texts: pa.Array) -> list[pa.Array]:
        ids, lengths, ends, terms, counts = known.value, [], [0], [], []
        for text in texts:
            words = words_of(text.as_py())
            own = Counter(words)
            for word in ids.keys() & own.keys():
                terms.append(ids[word])
                counts.append(own[word])
            lengths.append(len(words))
            ends.append(len(terms))
        offsets = pa.array(ends, pa.int32())
        return [pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (terms, counts))]

    added = StructType([StructField("n", LongType()), StructField("terms", lists), StructField("counts", lists)])
    return with_worked_columns(docs, ["doc_id"], [text_bytes()], count, added).where("n > 0")


def _search_part(docs: DataFrame, queries: list[tuple[int, bytes]], most: int) -> DataFrame | None:
    """number, doc_id and score: the best documents of each query in each task."""
    spark = docs.sparkSession
    counted = {number: Counter(words_of(text)) for number, text in queries}
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counted.values())))}
    rows = staged(_count_terms(docs, vocabulary), "term-counts")
    documents, terms = rows.agg(F.count("*"), F.sum("n")).first()
    if not documents or not vocabulary:
        return None
    frequency = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each known term
    weights = np.array([term_weight(documents, frequency.get(i, 0)) for i in range(len(vocabulary))])
    asked = {}
    for number, words in counted.items():
        terms_used, repeats = np.array([vocabulary[word] for word in words], np.int64), np.array(list(words.values()), np.int64)
        heaviest_first = np.lexsort((terms_used, -weights[terms_used]))
        asked[number] = Query(terms_used[heaviest_first], repeats[heaviest_first])
    shared = spark.sparkContext.broadcast((Corpus(documents, terms, weights), asked))
    schema = StructType([StructField("number", LongType()), rows.schema["doc_id"], StructField("score", LongType())])
    flat = lambda column: column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, asked = shared.value
        best = {number: Best(query, len(corpus.weights), most) for number, query in asked.items()}
        users: dict[int, list[tuple[int, int]]] = {}
        for number, query in asked.items():
            for at, term in enumerate(query.terms.tolist()):
                users.setdefault(term, []).append((number, at))
        heaviest_first = sorted(users, key=lambda term: (-corpus.weights[term], term))
        for batch in batches:
            doc_ids, lengths = batch.column("doc_id"), batch.column("n").to_numpy()
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            terms, counts = flat(batch.column("terms")), flat(batch.column("counts"))
            shard = Shard(np.concatenate([[0], np.cumsum(sizes)]), terms, corpus.values(np.repeat(lengths, sizes), terms, counts), len(corpus.weights))
            seen = {number: np.zeros(batch.num_rows, bool) for number in asked}
            for term in heaviest_first:
                askers = [(number, at) for number, at in users[term] if best[number].may_find(shard, at)] if shard.has(term) else []
                if askers:
                    blocks, summaries = shard.blocks(term)
                    for number, at in askers:
                        best[number].search(shard, at, blocks, summaries, doc_ids, seen[number])
        found = [(number, doc_id, -score) for number, own in best.items() for score, _, _, doc_id in own.found]
        for number, doc_id, score in [zip(*found, strict=True)] if found else []:
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(doc_id, doc_type), pa.array(score, pa.int64())], names=schema.names)

    doc_type = pa.int64() if isinstance(schema["doc_id"].dataType, LongType) else None
    return rows.mapInArrow(search, schema)


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: the `most` best documents for the text of each query, or all with a score above 0.

    The score is that of BM25 in whole numbers. Terms are words as `words_of` gives them, and a term that a query repeats
    counts as often. Equal scores rank by doc_id, nulls last. Repeated rows are documents or queries of their own. Null
    and empty texts have no terms: such documents are never found nor counted, and such queries find nothing.
    """
    numbered = staged(queries.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()), "queries")
    found = numbered.select("number", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    for part in bounded_parts(numbered, PART_BYTES):
        own = _search_part(docs, [(row["number"], row["text"]) for row in part], most)
        found = found if own is None else found.unionByName(own)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
