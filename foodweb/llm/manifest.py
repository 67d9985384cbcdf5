"""A Merkle tree over the rows of a dataset: one digest stands for all of them, and a short proof ties a row to it.

Rows are grouped into trees, and the roots of those trees are the leaves of a last one. Every eight consecutive nodes
have a common parent. Spark deals each tree out in blocks of 512 leaves. The builder of a block appends each node to a
log as soon as its last child is there, so the log is in postorder. A node's place in the log follows from its level and
its index alone, so a proof reads its digests there without searching. The roots of the blocks are the leaves of the next
tier of blocks, until one block is left of each tree.

Digests are SHA-256 as lower-case hexadecimal text, and a parent is the digest of its children's joined text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from foodweb.llm.staging import staged

FANOUT = 8
#: Levels that one block covers.
HEIGHT = 3
BLOCK = FANOUT ** HEIGHT

_STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*values: str | Column) -> Column:
    """Digest of the values, each as its length in bytes, a colon and its text; a null is a dash."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def parent(children: Iterable[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """Levels between the leaves of a tree and its root."""
    levels = 0
    while FANOUT ** levels < leaves:
        levels += 1
    return levels


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes up to `height` levels above the leaves, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < height and (len(waiting[level]) == FANOUT or number == len(leaves)):
            node = parent(waiting[level])
            waiting[level] = []
            level += 1
            log.append(node)
            waiting[level].append(node)
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where a node stands in the log of a tree of so many leaves.

    It follows its last leaf by `level` places. Before that leaf come all earlier leaves and the parents that they completed.
    """
    before = last = min((index + 1) * FANOUT ** level, leaves) - 1
    while before:
        before //= FANOUT
        last += before
    return last + level


def proof_steps(log: list[str], leaf: int, leaves: int, height: int) -> list[dict[str, str]]:
    """For each level, the digests before and after the leaf's ancestor among the children of the same parent."""
    steps = []
    for level in range(height):
        index, size = leaf // FANOUT ** level, -(-leaves // FANOUT ** level)
        first = index - index % FANOUT
        read = lambda span: "".join(log[log_position(level, i, leaves)] for i in span)
        steps.append({"before": read(range(first, index)), "after": read(range(index + 1, min(first + FANOUT, size)))})
    return steps


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add the leaf's place `at` in its tree, ordered by `key` and then `leaf`, and the tree's size `n`."""
    order = ["tree", "key", "leaf"]
    parts = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
                   .withColumn("part", F.spark_partition_id()), "leaves")
    # One row for each tree in each part; rows of a tree lie side by side there.
    counts = parts.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("count"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(whole).alias("n"))
    return parts.join(starts, ["tree", "part"]).select("tree", (F.col("row") + F.col("shift")).alias("at"), "n", "leaf", "entry")


def _tier(nodes: DataFrame) -> DataFrame:
    """The logs of all blocks over the nodes: tree, block, n (nodes of the whole tree), entries and log."""
    blocks = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    schema = StructType([*(blocks.schema[name] for name in ("tree", "block", "n")), StructField("entries", ArrayType(nodes.schema["entry"].dataType)),
                         StructField("log", ArrayType(StringType()))])

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at").combine_chunks()
        n = block["n"][0].as_py()
        log = build_log(block["leaf"].to_pylist(), HEIGHT if n > BLOCK else levels_above(n))
        entries = pa.concat_arrays(block["entry"].chunks)
        return pa.table([*(block[name].slice(0, 1) for name in ("tree", "block", "n")), pa.ListArray.from_arrays([0, len(entries)], entries), [log]], names=schema.names)

    return staged(blocks.groupBy("tree", "block").applyInArrow(build, schema), "manifest-log")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All tiers of the trees, from the leaves up."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    tiers = [_tier(nodes)]
    while largest > BLOCK:
        roots = tiers[-1].where(F.col("n") > BLOCK).select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                                            F.element_at("log", -1).alias("leaf"), F.lit(None).cast("int").alias("entry"))
        tiers.append(_tier(roots))
        largest = -(-largest // BLOCK)
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    whole = [tier.where(F.col("n") <= BLOCK).select("tree", F.element_at("log", -1).alias("root")) for tier in tiers]
    roots = whole[0]
    for more in whole[1:]:
        roots = roots.unionByName(more)
    return roots


def _open(logs: DataFrame) -> DataFrame:
    """One row for each leaf of the blocks: `shared` as it is, its entry, its place `at` in the block, and its steps there."""
    schema = StructType([logs.schema["shared"], StructField("entry", logs.schema["entries"].dataType.elementType), StructField("at", IntegerType()), StructField("steps", _STEPS)])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1)
                entries, log, n = own.column("entries").flatten(), own.column("log")[0].as_py(), own.column("n")[0].as_py()
                height = HEIGHT if n > BLOCK else levels_above(n)
                steps = [proof_steps(log, leaf, len(entries), height) for leaf in range(len(entries))]
                yield pa.RecordBatch.from_arrays([own.column("shared").take(pa.array([0] * len(entries))), entries, pa.array(range(len(entries)), pa.int32()),
                                                  pa.array(steps, steps_type)], names=schema.names)

    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return logs.select("shared", "entries", "log", "n").mapInArrow(read, schema)


def _prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """entry, proof and roots of every leaf. `above` has the proof of each tree's root, and `roots` to hand on."""
    known = None
    for tier in reversed(tiers):
        # A block is the last one of its tree, or has its proof from the tier above.
        single = tier.where(F.col("n") <= BLOCK).join(above, "tree")
        whole = single if known is None else single.unionByName(tier.where(F.col("n") > BLOCK).join(known, ["tree", "block"]))
        opened = _open(whole.withColumn("shared", F.struct("tree", "block", "proof", "roots")))
        known = opened.select("shared.tree", (F.col("shared.block") * BLOCK + F.col("at")).alias("block"), "entry",
                              F.concat("steps", "shared.proof").alias("proof"), "shared.roots")
        if tier is not tiers[0]:
            known = staged(known.drop("entry"), "block-proofs")
    return known.select("entry", "proof", "roots")


def prove_rows(rows: DataFrame, leaf: Column, tree: str, key: str, keep: dict[str, Column]) -> DataFrame:
    """Build the trees and return for each row: the columns `keep`, leaf, subroot (of its tree), root and proof.

    Rows with equal `tree` form one tree, ordered by `key`, nulls first; rows with equal keys are ordered by their leaf. A null
    `tree` is a tree of its own and comes first. Trees are ordered by the bytes of their name. `proof` has the digests to join before and
    after a node on its way to the root, level by level; `folded` applies it. Repeated rows are leaves of their own, and an
    empty table has no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))  # "-" comes before "="
    entry = F.struct(leaf.alias("leaf"), *(column.alias(label) for label, column in keep.items()))
    leaves = staged(rows.select(name.alias("tree"), F.col(key).alias("key"), entry.alias("entry")), "digests").withColumn("leaf", F.col("entry.leaf"))
    tiers = _grow(_numbered(leaves))
    trees = _grow(_numbered(_roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree", "root").alias("entry"))))
    top = _roots(trees).select("tree", F.array().cast(_STEPS).alias("proof"), F.col("root").alias("roots"))
    above = staged(_prove(trees, top).select("entry.tree", "proof", F.struct(F.col("entry.root").alias("subroot"), F.col("roots").alias("root")).alias("roots")), "tree-proofs")
    return _prove(tiers, above).select(*(F.col(f"entry.{label}") for label in keep), "entry.leaf", "roots.subroot", "roots.root", "proof")
