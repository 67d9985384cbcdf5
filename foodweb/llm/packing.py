"""Packing of tokenised documents into training sequences of a fixed capacity, with as little padding as possible.

Only the lengths of the pieces matter for a packing, and there are at most `capacity` different ones. So Spark
counts the pieces of each length, the packing is planned on those counts, and Spark then gives each piece its
place. The plan has patterns such as "600 + 300 + 124, 5,000 times"; its size depends on the capacity alone.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from foodweb.llm.staging import staged
from foodweb.llm.tokens import encode_texts, shared_file

PLACE = ("sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 keep_ids: bool = False, numbered: bool = False) -> DataFrame:
    """Tokenise `text` and cut only documents of more than `capacity` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before the piece), length, ids_crc32 and,
    if asked for, ids (little-endian unsigned 32-bit). Each document ends with `end_id`, so that a null or
    empty text has one token. All pieces of a document but the first are full. Rows with a null or repeated
    doc_id are documents like any other; columns other than doc_id and text are ignored. With `numbered`,
    `_pack_row` tells how many pieces of the same length the task has made before.
    """
    model = shared_file(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType()),
                         *[StructField("ids", BinaryType())] * keep_ids, *[StructField("_pack_row", LongType())] * numbered])

    def filled(doc_ids: pa.Array, rows: list[int], cuts: list[tuple]) -> pa.RecordBatch:
        piece, start, length, crc, parts, number = zip(*cuts)
        columns = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                   *[pa.array(parts, pa.binary())] * keep_ids, *[pa.array(number, pa.int64())] * numbered]
        return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(rows)), *columns], names=schema.names)

    def run(batches):
        made = Counter()
        for batch in batches:
            rows, cuts, tokens = [], [], 0
            for row, ids in enumerate(encode_texts(model.value, batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[4 * start:4 * stop]
                    rows.append(row)
                    cuts.append((piece, start, stop - start, zlib.crc32(part), part if keep_ids else None, made[stop - start]))
                    made[stop - start] += 1
                tokens += n
                if tokens >= 250_000:
                    yield filled(batch.column(0), rows, cuts)
                    rows, cuts, tokens = [], [], 0
            if rows:
                yield filled(batch.column(0), rows, cuts)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def exact_fill(left: np.ndarray, gap: int, most: int = 3) -> tuple[int, ...] | None:
    """One, two or three available lengths (at most `most`) whose sum is `gap`, the largest first; None if there are none."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        fits = np.flatnonzero((left[a] > 0) & (left[total - a] > (a == total - a)))
        return (int(a[fits[0]]), int(total - a[fits[0]])) if len(fits) else None

    if most < 2:
        return None
    if (found := pair(gap, gap - 1)) or most < 3:
        return found
    for a in np.flatnonzero(left[:gap - 1])[::-1]:
        if 3 * a < gap:
            return None
        left[a] -= 1
        found = pair(gap - int(a), int(a))
        left[a] += 1
        if found:
            return (int(a), *found)
    return None


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is used; together they use up `counts`.

    Filling gaps with several short pieces can leave too few of them for later gaps. So there are three plans, with
    up to three, two or one pieces in a gap that is filled exactly, and the one with the fewest sequences counts.
    """
    plans = [_plan(counts, capacity, most) for most in (3, 2, 1)]
    return min(plans, key=lambda patterns: sum(times for _, times in patterns))


def _plan(counts: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """From the longest piece down, fill the gap beside each one exactly if other pieces can.

    Otherwise the gap takes the longest piece that fits, again and again. Each pattern is used as often as the
    counts allow.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            parts, room = [longest], capacity - longest
            left[longest] -= 1
            if exact := exact_fill(left, room, most):
                parts += exact
            else:
                while room and len(fits := np.flatnonzero(left[:room + 1])):
                    parts.append(int(fits[-1]))
                    left[parts[-1]] -= 1
                    room -= parts[-1]
                for length in parts[1:]:
                    left[length] += 1
            left[longest] += 1
            times = min(int(left[length]) // uses for length, uses in Counter(parts).items())
            for length in parts:
                left[length] -= times
            patterns.append((tuple(parts), times))
    return patterns


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, sequence of the first, offset).

    Pieces of one length are numbered from 0; numbers `first` to `last` take consecutive sequences.
    """
    used: Counter[int] = Counter()
    slots, sequence = [], 0
    for parts, times in patterns:
        offset = 0
        for length in parts:
            slots.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to each row, so that the rows of a sequence lie side by side from 0.

    Columns of these two names are replaced. A row whose length is null or below 1 takes no room and gets
    nulls. A length over `capacity` is an error, as is a column whose name starts with `_pack_`.
    """
    # Sorted by length within its partition, a row has its number in that length by its place, without a shuffle.
    return _placed(pieces.drop(*PLACE).withColumn("_pack_length", F.col(length).cast("long")).sortWithinPartitions("_pack_length")
                   .withColumn("_pack_row", F.monotonically_increasing_id()), capacity)


def _placed(rows: DataFrame, capacity: int) -> DataFrame:
    """Pack rows with `_pack_length` and `_pack_row`, which has consecutive numbers for the rows of one length in a partition."""
    spark = rows.sparkSession
    rows = staged(rows.withColumn("_pack_block", F.spark_partition_id()), "packing")
    sized = rows.where("_pack_length >= 1")
    if not sized.where(F.col("_pack_length") > capacity).isEmpty():
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    blocks = staged(sized.groupBy("_pack_length", "_pack_block").agg(F.count("*").alias("_pack_count"), F.min("_pack_row").alias("_pack_least")), "lengths")
    counts = dict(blocks.groupBy("_pack_length").agg(F.sum("_pack_count")).collect())
    slots = spark.createDataFrame(pattern_slots(plan_patterns(counts, capacity)),
                                  "_pack_length long, _pack_first long, _pack_last long, _pack_sequence long, offset long")
    # Rows of one length are numbered from 0: those of earlier blocks first.
    before = Window.partitionBy("_pack_length").orderBy("_pack_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_pack_count").over(before), F.lit(0)) - F.col("_pack_least")
    shifts = (blocks.select("_pack_block", F.struct("_pack_length", shift.alias("_pack_shift")).alias("_pack_entry"))
              .groupBy("_pack_block").agg(F.map_from_entries(F.collect_list("_pack_entry")).alias("_pack_shifts")))
    # One number for each length in a block, so at most 16 KB for each task that wrote rows if the capacity is 1,024.
    numbered = (sized.join(F.broadcast(shifts), "_pack_block")
                .withColumn("_pack_number", F.col("_pack_row") + F.col("_pack_shifts")[F.col("_pack_length")]).drop("_pack_shifts"))
    # The slots number a few for each length, whatever the number of rows.
    placed = (numbered.join(F.broadcast(slots), "_pack_length")
              .where(F.col("_pack_number").between(F.col("_pack_first"), F.col("_pack_last")))
              .withColumn("sequence_id", F.col("_pack_sequence") + F.col("_pack_number") - F.col("_pack_first")))
    names = [F.col(f"`{name}`") for name in rows.columns if not name.startswith("_pack_")]
    unplaced = rows.where("_pack_length is null or _pack_length < 1").select(
        *names, *(F.lit(None).cast("long").alias(name) for name in PLACE))
    return placed.select(*names, *PLACE).unionByName(unplaced)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise documents, cut the long ones and pack all pieces: the columns of `token_pieces` and `pack`."""
    # The workers that make the pieces number them too, which spares the ids a sort.
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids, numbered=True)
    return _placed(pieces.withColumn("_pack_length", F.col("length")), capacity)
