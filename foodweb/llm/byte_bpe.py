"""Byte-level byte-pair encoding and decoding with numpy, from a vocabulary of ranked byte strings.

Words of similar length lie in one padded matrix. In each round, every row merges its leftmost pair of the lowest
rank; rows without a pair left leave the matrix. Ranks of pairs come from an open-addressing hash table.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from foodweb.llm.columns import with_worked_columns
from foodweb.llm.tokens import PieceCache, grouped_by_size, piece_keys, shared_file
from foodweb.llm.worker_memory import kept_alone

#: How text is split into words before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**31 - 1)
#: Words of more bytes are merged one by one with a heap: a matrix would need time in the square of their length.
LONGEST_ROW = 512


class PairTable:
    """Ranks of pairs of ids, found by hash with linear probing, for whole arrays at once."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int64)
        self.probes = 0
        at = self._slot(keys)
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.keys[at] == -1)
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[at[placed]], self.ranks[at[placed]] = keys[placed], ranks[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, ranks, at = keys[rest], ranks[rest], (at[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NO_PAIR; padding is negative and pairs with nothing."""
        keys = np.where((left < 0) | (right < 0), -2, (left << 32) | right)
        at, out = self._slot(keys), np.full(keys.shape, NO_PAIR)
        open_ = np.flatnonzero(keys.ravel() >= 0)
        flat, keys, at = out.ravel(), keys.ravel(), at.ravel()
        for _ in range(self.probes):
            if not len(open_):
                break
            there = self.keys[at[open_]]
            hit = there == keys[open_]
            flat[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
        return flat.reshape(out.shape)


class ByteBpe:
    """Encodes words and decodes ids. `ranks` gives each token's bytes its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs = {(a << 32) | b: rank for token, rank in ranks.items() for i in range(1, len(token))
                      if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None}
        self.table = PairTable(np.fromiter(self.pairs.keys(), np.int64, len(self.pairs)),
                               np.fromiter(self.pairs.values(), np.int64, len(self.pairs)))

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word. A word that is a token itself is that token."""
        out: list = [None] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if (whole := self.ranks.get(word)) is not None:
                out[i] = np.array([whole], dtype=np.int64)
            elif len(word) > LONGEST_ROW:
                out[i] = self.merge_long(word)
            else:
                buckets.setdefault((len(word) + 3) // 4 * 4, []).append(i)
        for width, rows in buckets.items():
            step = max(1, 4_000_000 // width)
            for at in range(0, len(rows), step):
                self._merge_rows(words, rows[at:at + step], width, out)
        return out

    def _merge_rows(self, words: list[bytes], rows: list[int], width: int, out: list) -> None:
        sizes = np.array([len(words[i]) for i in rows])
        raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.of_byte[raw], -1)
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)  # so that every merge has two neighbours
        ranks = self.table.find(ids[:, :-1], ids[:, 1:])
        rows = np.array(rows)
        while len(rows):
            best = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            rank = ranks[every, best]
            done = rank == NO_PAIR
            if done.any():
                for i, row in zip(rows[done], ids[done], strict=True):
                    out[i] = row[row >= 0]
                go = ~done
                rows, ids, ranks, best, rank = rows[go], ids[go], ranks[go], best[go], rank[go]
                every = np.arange(len(rows))
                if not len(rows):
                    break
            ids[every, best] = rank
            # The right half of each merged pair goes; what follows it moves up.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= best[:, None]), axis=1)
            ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1) if ids.shape[1] < 3 else ids
            ranks = np.pad(ranks, ((0, 0), (0, ids.shape[1] - 1 - ranks.shape[1])), constant_values=NO_PAIR)
            ranks[every, best - 1] = self.table.find(ids[every, best - 1], ids[every, best])
            ranks[every, best] = self.table.find(ids[every, best], ids[every, best + 1])

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long word, with the open pairs in a heap ordered by rank and place."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank_at(i: int) -> int | None:
            return self.pairs.get((ids[i] << 32) | ids[after[i]]) if i >= 0 and after[i] < len(ids) else None

        heap = [(rank, i) for i in range(len(ids)) if (rank := rank_at(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_at(i) != rank:
                continue  # one of its halves has merged with another neighbour
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if (new := rank_at(j)) is not None:
                    heapq.heappush(heap, (new, j))
        return np.array([x for x in ids if x >= 0], dtype=np.int64)


@lru_cache(maxsize=2)
def load_ranks(file: bytes) -> ByteBpe:
    """From the bytes of a rank file: a base64 token and its rank on each line."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token})


@kept_alone
def _piece_cache(file: bytes) -> PieceCache:
    bpe, split = load_ranks(file), regex.compile(SPLIT_PATTERN).findall

    def work_out(pieces: list[str]) -> Iterator[bytes]:
        words = [[word.encode("utf-8") for word in split(piece)] for piece in pieces]
        distinct = list(set().union(*words))
        ids = {word: found.astype("<u4").tobytes() for word, found in zip(distinct, bpe.encode_words(distinct), strict=True)}
        return (b"".join(map(ids.__getitem__, own)) for own in words)

    return PieceCache(work_out)


def encode_texts(file: bytes, texts: Iterable[str | None]) -> Iterator[bytes]:
    """The ids of each whole text as little-endian unsigned 32-bit integers; a null text has none."""
    cache = _piece_cache(file)
    for group in grouped_by_size(texts):
        keyed = [piece_keys(text) for text in group]
        value = cache.values(keyed)
        yield from (b"".join(map(value, keys)) for keys in keyed)


def decode_ids(file: bytes, ids: bytes) -> bytes:
    return b"".join(map(load_ranks(file).bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and ids: the ids of each text as little-endian unsigned 32-bit integers, without special tokens.

    A null or empty text has empty ids. Each row is encoded, also where a doc_id is null or repeated.
    """
    file = shared_file(docs.sparkSession, rank_path)
    return with_worked_columns(docs, ["doc_id"], [F.col("text")],
                               lambda text: [pa.array(encode_texts(file.value, text.to_pylist()), pa.binary())],
                               StructType([StructField("ids", BinaryType())]))


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, ids and decoded: the bytes that the ids stand for. Null ids count as empty."""
    file = shared_file(encoded.sparkSession, rank_path)
    return with_worked_columns(encoded, ["doc_id", "ids"], [F.coalesce(F.col("ids"), F.lit(b""))],
                               lambda ids: [pa.array((decode_ids(file.value, x) for x in ids.to_pylist()), pa.binary())],
                               StructType([StructField("decoded", BinaryType())]))


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, ids and decoded, as from `decode(encode(docs))`.

    Each text is encoded and decoded by the same Python worker. Chained, the two steps would take two workers for each task,
    and in time both would hold a full cache of pieces.
    """
    file = shared_file(docs.sparkSession, rank_path)

    def work(texts: pa.Array) -> list[pa.Array]:
        ids = list(encode_texts(file.value, texts.to_pylist()))
        return [pa.array(ids, pa.binary()), pa.array((decode_ids(file.value, x) for x in ids), pa.binary())]

    return with_worked_columns(docs, ["doc_id"], [F.col("text")], work,
                               StructType([StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))
