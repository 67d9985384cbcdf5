"""Approximate and similarity queries over the diet study's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.operators import similarity as S
from foodweb.plans.study import plan_for

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_prey_richness(spark: SparkSession, base_dir: str, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct provided prey terms per fish predator.

    The sketches are merged partially before the shuffle. A sketch starts as a short list of hashes and grows to at
    most 2**log2_buckets bytes, so that a predator with few prey terms costs little and one with many a fixed size.
    """
    edges = plan_for(spark, base_dir).namespace_edges
    term = F.xxhash64(F.col("prey_id").isNull(), "prey_id", "prey_name")  # a hash leaves nulls out
    return edges.groupBy("pred_id", "pred_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(term, log2_buckets)).alias("est_prey_terms")
    )


def approx_top_prey(spark: SparkSession, base_dir: str, share: float = 0.005) -> DataFrame:
    """Prey names on at least `share` of all namespace edges, with their counts.

    Counting per name is an aggregate with a partial step on every task, so even the hottest prey name
    crosses the network as one row per task; the counts are therefore exact, well inside the allowed error.
    """
    edges = plan_for(spark, base_dir).namespace_edges
    total = edges.select(F.count(F.lit(1))).scalar()
    counts = edges.where(F.col("prey_name").isNotNull()).groupBy("prey_name").agg(F.count(F.lit(1)).alias("est_n"))
    return counts.where(F.col("est_n") >= F.lit(share) * total)


def approx_breadth_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order breadth (Greenwald-Khanna summaries merged across tasks)."""
    breadth = plan_for(spark, base_dir).rank_pass("order").breadth
    values = breadth.agg(F.percentile_approx("n_ranks", list(QUANTILES), accuracy).alias("_v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    zipped = values.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"))
    return zipped.select(F.explode("_z").alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("long").alias("value")
    )


def _order_sets(spark, base_dir):
    plan = plan_for(spark, base_dir)
    return plan.staged(S.diet_sets(plan.rank_pass("order").predator_majority), "order_sets")


def diet_similarity_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Exact pairs of predators (5+ majority orders) whose order sets have Jaccard >= threshold."""
    return S.exact_pairs(_order_sets(spark, base_dir), threshold)


def approx_diet_similarity(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """MinHash-banded similarity join of the same sets, candidates verified on their whole sets."""
    return S.minhash_pairs(_order_sets(spark, base_dir), threshold)
