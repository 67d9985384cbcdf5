"""Finds all groups of documents whose sets of word shingles have a high Jaccard similarity, without missing a link.

Two sets can only be that similar if they share one of the first shingles of each, in any order that all sets follow.
Here rare shingles come first, so that few sets meet. Counting all shingles of a corpus would move more data than its texts
have, so there are two rounds. In the first, sets of many shingles count only those with low hashes, which come before the
others. A set without a first shingle in common with any other has no similar one, and that is true of most. Only the sets
that are left count all of their shingles in the second round.

For small sets, pairs of first shingles are the keys under which sets meet; for large sets that would be too many keys, so
single shingles are. The boundary is where the larger number of keys costs more than the comparisons that it saves.

Identical sets are one node of the graph. Within the sets that meet under a key, each is first compared with a few
of them. What is joined by then needs no further comparison, so that a group of thousands of near copies takes a
number of comparisons in proportion to its size. Pairs that remain are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from foodweb.llm.columns import with_worked_columns
from foodweb.llm.components import connected_components
from foodweb.llm.staging import staged
from foodweb.llm.worker_memory import kept_alone

#: Sets of up to so many shingles count all of them.
COUNTED_WHOLE = 100
#: Larger sets count so many times the shingles that can differ between two similar ones.
COUNTED_TIMES = 2.0
#: Fewer do for shingles of five words or more: most of these are in one set only, which soon shows that it is like no other.
COUNTED_TIMES_LONG = 1.5
#: What comparing two sets costs, in keys written.
COMPARISON_COST = 20
#: Stands for the count of shingles that aren't counted and come last; higher counts are taken for the one below it.
_LAST_COUNT = (1 << 15) - 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@kept_alone
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct runs of `width` words; a shorter text is one run.

    Words are separated by ASCII white space, and A-Z count as a-z. A text without words has an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique((runs >> np.uint64(1)).view(np.int64))


def similar(size_a: Column, size_b: Column, shared: Column, least: Fraction) -> Column:
    """Whether shared / union >= least, in whole numbers."""
    return least.denominator * shared >= least.numerator * (size_a + size_b - shared)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each telling whether an odd number of a set's shingles fall on it: two sets differ in as many shingles as bits, or more."""
    return np.packbits(np.bincount(shingles & 511, minlength=512) & 1).view(np.int64)


def _links(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Those of the pairs a, b whose sets are similar. Sketches dismiss most others, so that few pairs take whole sets along."""
    def of(node: str, *columns: str) -> DataFrame:
        return sets.select(F.col("node").alias(node), *(F.col(column).alias(f"{column}_{node}") for column in columns))

    sketched = pairs.join(of("a", "size", "sketch"), "a").join(of("b", "size", "sketch"), "b")
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    most_shared = F.floor((F.col("size_a") + F.col("size_b") - differing) / 2)
    likely = staged(sketched.where(similar(F.col("size_a"), F.col("size_b"), most_shared, least)).select("a", "b"), "likely-pairs")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    whole = likely.join(of("a", "size", "shingles"), "a").join(of("b", "size", "shingles"), "b")
    return whole.where(similar(F.col("size_a"), F.col("size_b"), shared, least)).select("a", "b")


def _may_link(least: Fraction) -> Column:
    """Whether two sets can be similar if the shingle at `at` and `other_at` is the first that they share.

    None of the rarer shingles is shared then, so what is left of either set must suffice.
    """
    left = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    return similar(F.col("size"), F.col("other_size"), left, least)


def _pairs(a: Column, b: Column) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _join_all(keys: DataFrame, sets: Callable[[DataFrame], DataFrame], least: Fraction, hubs: int = 4, rounds: int = 6) -> DataFrame:
    """node and component for all nodes with a link. `keys` has key, node, size and at; only keys with several nodes."""
    links, groups, before = None, None, None
    for step in range(rounds + 1):
        own = keys.withColumn("component", F.col("node"))
        if groups is not None:
            own = keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        own = staged(own.join(mixed, "key"), "open-keys")
        by_component = own.groupBy("key", "component").count()
        total, open_pairs = (by_component.groupBy("key").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("inner"))
                             .agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("inner")) / 2)).first())
        if not total:
            break
        last = step == rounds or open_pairs <= total or before is not None and total > 0.9 * before
        before = total
        if last:  # every pair that isn't joined yet
            other = own.select("key", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component"), F.col("at").alias("other_at"))
            met = own.join(other, "key").where("component < other_component")
        else:  # each node with a few of its key: those with few rare shingles are closest to all others
            choice = lambda i: F.struct(F.floor(F.col("at") / 2**i), F.xxhash64(F.lit(step * hubs + i), "node"))
            picks = [F.min_by(F.struct("node", "size", "component", "at"), choice(i)) for i in range(hubs)]
            other = own.groupBy("key").agg(F.array_distinct(F.array(*picks)).alias("picks")).select("key", F.explode("picks").alias("pick"))
            other = other.select("key", F.col("pick.node").alias("other"), F.col("pick.size").alias("other_size"), F.col("pick.component").alias("other_component"), F.col("pick.at").alias("other_at"))
            met = own.join(other, "key").where("component != other_component")
        pairs = staged(met.where(_may_link(least)).select(*_pairs(F.col("node"), F.col("other"))).distinct(), "pairs")
        compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        found = _links(pairs, sets(compared), least)
        links = staged(found if links is None else links.unionByName(found), "similar")
        groups = staged(connected_components(links), "groups")
        if last:
            break
    return groups


def _of_several_nodes(keys: DataFrame) -> DataFrame:
    """The rows whose key several nodes have. A window deals the rows out once, where a join with the counts of keys would do so again."""
    of_key = Window.partitionBy("key")
    return keys.withColumn("several", F.min("node").over(of_key) < F.max("node").over(of_key)).where("several").drop("several")


def _first_length(least: Fraction) -> Column:
    """How many first shingles two similar sets must share two of: one more than for a single one."""
    size = F.col("size")
    return F.least(size, size - F.ceil(size * least.numerator / least.denominator) + 2)


def _first_shingles(sets: DataFrame, least: Fraction, low: int = 1 << 63) -> DataFrame:
    """node, size, length and first: those of a set's first shingles that are in other sets too, as structs of at and key.

    The order is that of the number of sets which count a shingle, then of its hash. A shingle that only one set has takes a
    place (`at`) but isn't listed. Sets have the lists `small` and `large` of what they count in either of two orders; the
    keys of `small` come out negative; `n_small` and `n_large` are their lengths. `further` has what they need of the hashes from `low` on, which come last uncounted.
    """
    # There are more of these rows than of any others: they hold no more than the two keys. Counts and join read the same
    # columns in the same partitions, so that Spark may shuffle them once for both.
    # With nulls left out here, both have the same filters too.
    rows = sets.where(F.col("node").isNotNull()).select("node", F.explode(F.concat(F.transform("small", lambda key: -1 - key), "large", "further")).alias("key")).repartition("key")
    common = (rows.groupBy("key").agg(F.count("*").alias("count"), F.min("node").alias("least_node"), F.max("node").alias("greatest_node"))
              .where("least_node < greatest_node").select("key", "count"))
    # One number for the place in the order: the count, then 48 bits of the hash. Shingles that share it count as one, which
    # can only make more sets meet.
    last = F.lit(False) if low == 1 << 63 else F.col("key") >= low
    count = F.when(last, _LAST_COUNT).otherwise(F.least("count", F.lit(_LAST_COUNT - 1)))
    place = F.shiftleft(count.cast("long"), 48).bitwiseOR(F.col("key").bitwiseAND(F.lit((1 << 48) - 1)))
    # A set's own shingles are few enough for one list.
    listed = lambda wanted: F.array_sort(F.collect_list(F.when(wanted, place)))
    own = (rows.join(common, "key").groupBy("node")
           .agg(listed(F.col("key") < 0).alias("of_small"), F.count_if(~last & (F.col("key") < 0)).alias("shared_small"),
                listed(F.col("key") >= 0).alias("of_large"), F.count_if(~last & (F.col("key") >= 0)).alias("shared_large"))
           .join(sets.select("node", "size", "n_small", "n_large"), "node"))

    def placed(order: str, key: Callable[[Column], Column]) -> Column:
        counted, alone = F.col(f"n_{order}"), F.col(f"n_{order}") - F.col(f"shared_{order}")
        at = lambda one, i: F.when(one >= _LAST_COUNT << 48, counted).otherwise(alone + i)
        return F.transform(f"of_{order}", lambda one, i: F.struct(at(one, i).alias("at"), key(one).alias("key")))

    length = _first_length(least)
    both = F.concat(placed("small", lambda one: -1 - one), placed("large", lambda one: one))
    return own.select("node", "size", length.alias("length"), F.filter(both, lambda one: one["at"] < length).alias("first"))


def similar_groups(docs: DataFrame, width: int = 5, similarity: Fraction | str = "0.8") -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that a document reaches by links.

    Documents are linked if the Jaccard similarity of their sets of `width`-word shingles is at least `similarity`,
    which must be over a half. A null or empty text has no shingles and no links. Each row of `docs` is a document of
    its own, also where a doc_id is repeated; a null doc_id is never the smallest unless there is no other.
    """
    least = Fraction(similarity)
    if not Fraction(1, 2) < least <= 1:
        raise ValueError("similarity must be over 0.5 and at most 1")
    lists = ArrayType(LongType())
    added = StructType([StructField("size", LongType()), StructField("digest", BinaryType()), StructField("small", lists), StructField("large", lists), StructField("further", lists),
                        StructField("n_small", IntegerType()), StructField("n_large", IntegerType())])
    low = min((1 << 63) - 1, int((1 << 63) * (COUNTED_TIMES if width < 5 else COUNTED_TIMES_LONG) * (1 - least)))  # a share of all hashes

    def sign(texts: pa.Array) -> list[pa.Array]:
        sizes, digests, small, large, further = [], [], [], [], []
        for text in texts:
            own = shingle_set(text.as_py(), width)
            n = len(own)
            sizes.append(n)
            digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            small.append(own if n <= COUNTED_WHOLE else own[:0])
            # Sets just below the boundary can be similar to larger ones, so they are in both orders.
            counted = int(np.searchsorted(own, low)) if n >= least * COUNTED_WHOLE else 0
            large.append(own[:counted])
            further.append(own[counted:n - -(-least.numerator * n // least.denominator) + 2] if n >= least * COUNTED_WHOLE else own[:0])
        return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *(pa.array(values, pa.list_(pa.int64())) for values in (small, large, further)),
                *(pa.array(map(len, values), pa.int32()) for values in (small, large))]

    signed = staged(with_worked_columns(docs, ["doc_id"], [F.col("text")], sign, added).withColumn("row", F.monotonically_increasing_id()), "signatures")
    # Documents with identical sets are one node, named after one of their rows.
    nodes = staged(signed.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id")), "nodes")
    heads = signed.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")

    def whole_sets(wanted: DataFrame) -> DataFrame:
        """The whole sets of the wanted nodes, from the texts of the documents that they are named after."""
        named = staged(signed.join(wanted.withColumnRenamed("node", "row"), "row", "left_semi").select("doc_id", "digest", F.col("row").alias("node")), "wanted")
        # The ids are in a stored table, so Spark knows their size and moves the texts only if there are too many to broadcast.
        texts = docs.select("doc_id", "text").join(named.select(F.col("doc_id").alias("wanted")), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        made = StructType([StructField("digest", BinaryType()), StructField("size", LongType()), StructField("sketch", lists), StructField("shingles", lists)])

        def work(column: pa.Array) -> list[pa.Array]:
            own = [shingle_set(text.as_py(), width) for text in column]
            return [pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in own], pa.binary()), pa.array(map(len, own), pa.int64()),
                    pa.array(map(set_sketch, own), pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))]

        return (with_worked_columns(texts, [], [F.col("text")], work, made).join(named.select("digest", "node"), "digest")
                .dropDuplicates(["digest"]).select("node", "size", "sketch", "shingles"))  # by the key of the join, so that the sets are dealt out once

    met = staged(_first_shingles(heads, least, low).where(F.size("first") > 0).select("node"), "candidates")
    whole = staged(whole_sets(met), "shingle-sets")
    none = F.array().cast(lists)
    firsts = staged(_first_shingles(whole.select("node", "size", F.col("shingles").alias("small"), none.alias("large"), none.alias("further"),
                                                   F.size("shingles").alias("n_small"), F.lit(0).alias("n_large")), least), "first-shingles")

    single = firsts.select("node", "size", F.inline(F.filter("first", lambda one: one["at"] < F.greatest(F.lit(1), F.col("length") - 1))))
    shared, total = single.count(), heads.agg(F.sum(_first_length(least) - 1)).first()[0] or 1
    # A set with n first shingles has n (n - 1) / 2 pairs of them, or n - 1 single ones that each may ask for a comparison.
    boundary = 1 + int(2 * (1 + shared / total * COMPARISON_COST))
    pairs = F.flatten(F.transform("first", lambda a, i: F.transform(F.slice("first", i + 2, F.size("first")), lambda b: F.struct(a["at"].alias("at"), F.xxhash64(a["key"], b["key"]).alias("key")))))
    double = firsts.where(F.col("length") <= boundary).select("node", "size", F.inline(pairs))
    # Sets just below the boundary can be similar to larger ones, so they have keys of both kinds.
    lowest = firsts.where(F.col("length") > boundary).agg(F.min("size")).first()[0]
    single = single.where(F.lit(False) if lowest is None else F.col("size") * least.denominator >= lowest * least.numerator)
    keys = staged(_of_several_nodes(single.unionByName(double)), "keys")

    groups = _join_all(keys, lambda wanted: whole.join(wanted, "node", "left_semi"), least)
    classes = nodes.withColumn("component", F.col("node"))
    if groups is not None:
        classes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_ids = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_digest = classes.join(least_ids, "component").select("digest", "component_id")
    return (signed.where("size > 0").join(by_digest, "digest").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
            .unionByName(signed.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))))
