"""Graph queries: trophic levels of the fish food web and components of the name-link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.operators import graph as G
from foodweb.operators import resolve as R
from foodweb.plans.diet import PREY, TERM
from foodweb.plans.study import plan_for
from foodweb.sources.tables import Tables


def trophic_levels(spark: SparkSession, base_dir: str, rounds: int = 50) -> DataFrame:
    """Level of every entry in the fish food web after `rounds` rounds (consumer = predator entry)."""
    plan = plan_for(spark, base_dir)
    links = R.join_on_terms(plan.namespace_pairs, plan.prey_links, PREY, TERM).select(
        F.col("pred_id").alias("consumer"), F.col("resolved_id").alias("resource")
    )
    return G.trophic_levels(links, rounds)


def _term_key(id_col, name_col):
    """A string key for a provided term that sorts after every entry key and keeps NULL apart from ''."""
    id_part = F.when(F.col(id_col).isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("I"), F.length(id_col).cast("string"), F.lit(":"), F.col(id_col))
    )
    name_part = F.when(F.col(name_col).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(name_col)))
    return F.concat(F.lit("1"), id_part, F.lit("|"), name_part)


def name_link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of provided terms and entries joined by term-map links, per entry id."""
    t = Tables(spark, base_dir)
    links = R.valid_links(t.taxon_links, t.taxon_cache)
    edges = links.select(
        _term_key("provided_id", "provided_name").alias("u"), F.concat(F.lit("0"), "resolved_id").alias("v")
    ).distinct()
    labels = G.connected_components(edges)
    typed = labels.select(
        "component",
        F.when(F.col("node").startswith("0"), F.substring("node", 2, 1 << 30)).alias("resolved_id"),
        F.col("node").startswith("1").alias("_is_term"),
    )
    sizes = typed.groupBy("component").agg(
        F.count("resolved_id").alias("n_ids"), F.sum(F.col("_is_term").cast("long")).alias("n_terms")
    )
    return typed.where(F.col("resolved_id").isNotNull()).join(sizes, "component").select(
        "resolved_id", F.substring("component", 2, 1 << 30).alias("component"), "n_ids", "n_terms"
    )
