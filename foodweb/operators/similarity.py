"""Set-similarity joins of predators by their diet sets.

Both joins compare distinct sets, so that predators with equal diets are compared once and only listed pair by pair. Sets
that share a key are candidates. A few bits of each dismiss most candidates before their whole sets are compared.

The exact join deals the tokens into parts. Two similar sets differ in so few tokens that at least two parts hold the same
ones in both, so each pair of parts is a key. The approximate join uses MinHash signatures cut into bands, each a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("id", "name")
#: Each token flips one bit in so many numbers of 64 bits: sets that differ in few tokens differ in few bits.
BIT_WORDS = 2
LARGEST_SET = 2**31 - 1


def diet_sets(rows: DataFrame, key=("pred_id", "pred_name"), token: str = "rank_name", min_size: int = 5) -> DataFrame:
    """One row per set owner with its distinct tokens as an array and the array's size."""
    sets = rows.select(F.col(key[0]).alias("id"), F.col(key[1]).alias("name"), F.col(token).alias("token")).distinct()
    grouped = sets.groupBy(*KEY).agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return grouped.withColumn("size", F.size("tokens")).where(F.col("size") >= min_size)


def _with_node(sets: DataFrame) -> DataFrame:
    """Add `node`, a digest of 128 bits that stands for the whole set."""
    return sets.withColumn("node", F.unhex(F.md5(F.to_json("tokens"))))


def _nodes(sets: DataFrame) -> DataFrame:
    """Each distinct set with hashes of its tokens and its bits."""
    bit = "shiftleft(1L, int(pmod(one, 64)))"
    bits = [F.expr(f"aggregate(hashes, 0L, (seen, one) -> seen ^ if(pmod(shiftright(one, 6), {BIT_WORDS}) = {i}, {bit}, 0L))").alias(f"bits{i}")
            for i in range(BIT_WORDS)]
    hashed = _with_node(sets).select("node", "size", F.transform("tokens", lambda token: F.xxhash64(token)).alias("hashes"))
    return hashed.dropDuplicates(["node"]).select("*", *bits)


def _candidates(keyed: DataFrame, threshold: float) -> DataFrame:
    """Pairs a < b of nodes that share a key and whose bits allow similarity; at least one of the two must be `first`."""
    # Each set has many keys, which Spark's estimate of the table's size leaves out: without the hint it may broadcast them all.
    x, y = keyed.where("first").alias("x"), keyed.hint("merge").alias("y")
    once = F.when(F.col("y.first"), F.col("x.node") < F.col("y.node")).otherwise(F.lit(True))
    differing = sum((F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(BIT_WORDS)), F.lit(0))
    most = (F.col("x.size") + F.col("y.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    return x.join(y, (F.col("x.key") == F.col("y.key")) & once & (differing <= most)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _similar_owners(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs of owners whose sets are equal, or are candidates with an exact Jaccard of at least `threshold`."""
    sets = _with_node(sets).where("id IS NOT NULL AND name IS NOT NULL")
    whole = sets.select("node", "tokens").dropDuplicates(["node"])
    pairs = candidates.join(whole.toDF("a", "ta"), "a").join(whole.toDF("b", "tb"), "b")
    shared = F.size(F.array_intersect("ta", "tb"))
    pairs = pairs.select("a", "b", shared.cast("long").alias("n_shared"), (shared / (F.size("ta") + F.size("tb") - shared)).alias("jaccard"))
    owners = sets.select("node", F.struct(*KEY).alias("owner"))
    first, second = owners.toDF("a", "x"), owners.toDF("b", "y")
    alike = pairs.where(F.col("jaccard") >= threshold - 1e-12).join(first, "a").join(second, "b").select("x", "y", "jaccard", "n_shared")
    equal = sets.select(F.col("node").alias("a"), F.struct(*KEY).alias("x"), F.lit(1.0).alias("jaccard"), F.col("size").cast("long").alias("n_shared"))
    equal = equal.join(owners.toDF("a", "y"), "a").where("x < y").select("x", "y", "jaccard", "n_shared")
    rows = alike.unionByName(equal).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard", "n_shared")
    return rows.select(F.col("a.id").alias("pred_id_a"), F.col("a.name").alias("pred_name_a"),
                       F.col("b.id").alias("pred_id_b"), F.col("b.name").alias("pred_name_b"), "jaccard", "n_shared")


def _size_ranges(threshold: float) -> list[int]:
    """Where ranges of set sizes start: a set is only similar to larger ones of its own range and the next."""
    starts = [1]
    while starts[-1] <= LARGEST_SET:
        starts.append(int(starts[-1] / threshold + 1e-9) + 1)
    return starts


def part_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets, by their digests, among which are all that are similar.

    Sets are compared within a range of sizes and with the next one. There, similar sets differ in at most `apart` tokens,
    each of which changes one part; with two parts more than that, two are the same. The keys of a set thus number about
    the square of a tenth of its size, and each stands for several tokens, however few different tokens there are.
    """
    starts = F.array(*map(F.lit, _size_ranges(threshold)))
    own = F.size(F.filter(starts, lambda start: start <= F.col("size")))
    levels = F.explode(F.array(F.struct(own.alias("level"), F.lit(True).alias("first")), F.struct((own - 1).alias("level"), F.lit(False).alias("first"))))
    rows = _nodes(sets).select("*", levels.alias("_l")).select("*", "_l.*").where("level > 0")
    apart = F.floor((F.get(starts, F.col("level")) - 1) * ((1 - threshold) / threshold) + 1e-9).cast("int")
    rows = rows.withColumn("parts", apart + 2)
    held = lambda part: F.xxhash64(part, F.filter("hashes", lambda one: F.pmod(one, F.col("parts")) == part))
    rows = rows.withColumn("held", F.transform(F.sequence(F.lit(0), F.col("parts") - 1), held))
    later = lambda one, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda other: F.xxhash64("level", one, other))
    keys = F.flatten(F.transform("held", later))
    bits = [f"bits{i}" for i in range(BIT_WORDS)]
    keyed = rows.select("node", "size", *bits, "first", F.explode(keys).alias("key"))
    return _candidates(keyed, threshold)


def exact_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs with Jaccard >= threshold. `sets` is read several times, so it should be stored."""
    return _similar_owners(part_candidates(sets, threshold), sets, threshold)


def band_candidates(sets: DataFrame, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """Pairs of different sets, by their digests, that agree on a whole band of their MinHash signatures.

    Each set's signature is computed row-wise from its token array (no shuffle); a pair with similarity s
    becomes a candidate with probability 1 - (1 - s^r)^b, about 0.9996 at s = 0.8 for the defaults.
    """
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(bands * rows_per_band - 1)),
        lambda i: F.array_min(F.transform("hashes", lambda one: F.xxhash64(one, i))),
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(j, F.slice("_sig", j * rows_per_band + 1, rows_per_band)),
    )
    bits = [f"bits{i}" for i in range(BIT_WORDS)]
    keyed = _nodes(sets).withColumn("_sig", signature).select("node", "size", *bits, F.lit(True).alias("first"), F.explode(band_keys).alias("key"))
    return _candidates(keyed, threshold)


def minhash_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Pairs found by MinHash banding and kept when their exact Jaccard is >= threshold. `sets` should be stored."""
    found = _similar_owners(band_candidates(sets, threshold, bands, rows_per_band), sets, threshold)
    return found.select("pred_id_a", "pred_name_a", "pred_id_b", "pred_name_b", F.col("jaccard").alias("est_jaccard"))
