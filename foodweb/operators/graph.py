"""Iterative graph jobs on DataFrames: trophic levels and connected components.

Both loop in the Spark driver program over distributed steps and cut the lineage with reliable checkpoints in the
session's checkpoint folder, so each round's plan stays small and a lost executor only repeats work
since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodweb.session import checkpoint_root


def trophic_levels(links: DataFrame, rounds: int = 50, checkpoint_every: int = 5) -> DataFrame:
    """Level of every node after `rounds` rounds of level = 1 + mean level of its distinct resources.

    `links` holds (consumer, resource). Nodes that consume nothing keep level 1 in every round, so a
    consumer's resources split into a constant part (non-consumers) and the resources that are themselves
    consumers; only the consumer-to-consumer links take part in the iteration.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("consumer", "resource").where(F.col("consumer") != F.col("resource")).distinct().checkpoint()
    consumers = links.select(F.col("consumer").alias("node")).distinct()
    dynamic = links.join(consumers.withColumnRenamed("node", "resource"), "resource", "left_semi").checkpoint()
    counts = links.groupBy("consumer").agg(F.count(F.lit(1)).alias("n_resources"))
    dynamic_counts = dynamic.groupBy("consumer").agg(F.count(F.lit(1)).alias("_n_dyn"))
    stats = counts.join(dynamic_counts, "consumer", "left").select(
        "consumer", "n_resources", (F.col("n_resources") - F.coalesce("_n_dyn", F.lit(0))).alias("_n_const")
    ).checkpoint()
    levels = stats.select(F.col("consumer").alias("node"), F.lit(1.0).alias("level"))
    for step in range(rounds):
        sums = dynamic.join(levels.withColumnRenamed("node", "resource"), "resource").groupBy("consumer").agg(
            F.sum("level").alias("_s")
        )
        levels = stats.join(sums, "consumer", "left").select(
            F.col("consumer").alias("node"),
            (F.lit(1.0) + (F.col("_n_const") + F.coalesce("_s", F.lit(0.0))) / F.col("n_resources")).alias("level"),
        )
        if (step + 1) % checkpoint_every == 0:
            levels = levels.checkpoint()
    nodes = links.select(F.col("consumer").alias("node_id")).unionByName(
        links.select(F.col("resource").alias("node_id"))
    ).distinct()
    final = levels.join(stats.select(F.col("consumer").alias("node"), "n_resources"), "node")
    final = final.withColumnRenamed("node", "node_id")
    return nodes.join(final, "node_id", "left").select(
        "node_id",
        F.coalesce("level", F.lit(1.0)).alias("trophic_level"),
        F.coalesce("n_resources", F.lit(0)).cast("long").alias("n_resources"),
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    anchors = mins.select("u", F.col("m").alias("v"))
    return moved.unionByName(anchors).where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Changes with the set of edges: their number and a sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's connected component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) shrink every component to a star
    around its minimum in O(log^2 n) rounds; each round is a few aggregates and joins plus one count.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    before, state = None, _state(current)
    while state != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, state = state, _state(current)
    both = _both_ways(current)
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    return nodes.join(labels.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
