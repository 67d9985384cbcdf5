"""Exact search for the vectors with the highest integer inner products, by MaxScore.

The dimensions of a query are its terms, and a shard of vectors keeps a posting list for each: the values that its vectors
have there. The highest and the lowest value of a list bound what a dimension can add to a score. Those bounds split the
dimensions in two: the lists of the essential ones are traversed, the others are probed one after another, and only for
vectors that are still competitive.

Vectors stay where they are. The queries go to every executor, in parts of a bounded size, and only the best of each task
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from foodweb.llm.staging import staged

#: Components of query vectors that one pass over the vectors searches for; more queries take more passes.
PART_VALUES = 4_000_000
#: Vectors in a shard. A task starts with a small one, which sets the scores that others must reach.
FIRST_ROWS, SHARD_ROWS = 128, 4_096
#: Queries that share one split of the dimensions.
GROUP_QUERIES = 16
#: How much of the score to reach the dimensions that are probed may add at most, taken together.
PROBED_SHARE = 0.5
#: The score to reach of a query that hasn't found enough vectors yet.
_NO_FLOOR = -(1 << 62)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: floor(scale * x) of each component x. Rows with a null or non-finite part are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
            .select("vec_id", F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vector")))


class Best:
    """The best `k` vectors of each query of a group so far: positions of queries, ids and scores."""

    def __init__(self, k: int, query_ids: np.ndarray, queries: np.ndarray):
        self.k, self.query_ids, self.queries = k, query_ids, queries
        self.at = self.ids = self.scores = np.empty(0, dtype=np.int64)
        self.floors = np.full(len(queries), _NO_FLOOR)

    def add(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        others = ids != self.query_ids[at]
        at, ids, scores = (np.concatenate((old, new[others])) for old, new in ((self.at, at), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        repeated = np.zeros(len(at), dtype=bool)
        repeated[1:] = (at[1:] == at[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1])
        at, ids, scores = at[~repeated], ids[~repeated], scores[~repeated]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        self.at, self.ids, self.scores = (x[rank < self.k] for x in (at, ids, scores))
        self.floors[at[rank == self.k - 1]] = scores[rank == self.k - 1]


class Shard:
    """Posting lists of some vectors: row d of `lists` has the values of dimension d."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.lists = ids, np.ascontiguousarray(vectors.T)
        self.doubles, self.largest = self.lists.astype(np.float64), float(np.abs(vectors).max(initial=0))
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)
        self.products = 0

    def traverse(self, queries: np.ndarray, dims: np.ndarray) -> np.ndarray:
        """What these dimensions add to the score of each vector; by way of doubles wherever those are exact, as they are faster."""
        self.products += len(queries) * len(self.ids) * len(dims)
        if len(dims) * self.largest * float(np.abs(queries).max(initial=0)) < 2.0**53:
            return (queries[:, dims].astype(np.float64) @ self.doubles[dims]).astype(np.int64)
        return queries[:, dims] @ self.lists[dims]

    def search(self, best: Best) -> None:
        """Add all vectors that may be among the best of a query."""
        queries, floors = best.queries, best.floors
        bounds = np.maximum(queries * self.high, queries * self.low)
        gains = np.maximum(bounds, 0)
        # Dimensions that can add little to any query of the group come first. Those that stay below a share of every floor are probed.
        order = np.argsort(gains.max(axis=0), kind="stable")
        few = np.cumsum(gains[:, order], axis=1) <= PROBED_SHARE * np.maximum(floors, 0)[:, None]
        others, essential = np.split(order, [int(few.all(axis=0).sum())])
        rest = bounds[:, others].sum(axis=1)
        scores = self.traverse(queries, essential)
        at, row = np.nonzero(scores >= (floors - rest)[:, None])
        scores = scores[at, row]
        for d in others[::-1]:
            self.products += len(scores)
            rest, scores = rest - bounds[:, d], scores + queries[at, d] * self.lists[d, row]
            still = scores >= (floors - rest)[at]
            at, row, scores = at[still], row[still], scores[still]
        best.add(at, self.ids[row], scores)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    """Number of dimensions and shard; vectors of different lengths never share one."""
    met = set()
    for batch in batches:
        ids, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
        values, starts = batch.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
        for dims in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dims)
            first = SHARD_ROWS if dims in met else FIRST_ROWS
            met.add(dims)
            for part in np.split(rows, range(first, len(rows), SHARD_ROWS)):
                yield dims, Shard(ids[part], values[starts[part][:, None] + np.arange(dims)])


def _grouped(queries: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in groups of one number of dimensions."""
    return [(shard.ids[i:i + GROUP_QUERIES], shard.lists.T[i:i + GROUP_QUERIES]) for _, shard in _shards(queries.to_batches())
            for i in range(0, len(shard.ids), GROUP_QUERIES)]


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the `k` best of all other vectors for each one where `is_query` holds.

    `vectors` has vec_id and embedding. Scores are inner products of floor(scale * component), which must fit in 62 bits; of
    equal scores the smaller vec_id comes first. See `quantised` for rows that take no part. Only vectors of the same number
    of dimensions are compared, and never two with the same vec_id. Repeated rows count once. If several vectors share a
    vec_id, the best of all of them count.
    """
    spark, usable = vectors.sparkSession, quantised(vectors, scale)
    asked = staged(usable.where(is_query).distinct(), "query-vectors")
    parts = 1 + (asked.agg(F.sum(F.size("vector"))).first()[0] or 0) // PART_VALUES
    schema = StructType([StructField(name, LongType()) for name in ("query_id", "vec_id", "score")])
    found = None
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)) == part)
        groups = spark.sparkContext.broadcast(_grouped(own.toArrow()))  # of a bounded size

        def run(batches: Iterable[pa.RecordBatch], groups=groups) -> Iterator[pa.RecordBatch]:
            best = [Best(k, *group) for group in groups.value]
            for dims, shard in _shards(batches):
                for group in best:
                    if group.queries.shape[1] == dims:
                        shard.search(group)
            for group in best:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (group.query_ids[group.at], group.ids, group.scores)], names=schema.names)

        searched = usable.mapInArrow(run, schema)
        found = searched if found is None else found.unionByName(searched)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
