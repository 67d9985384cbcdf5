"""Queries about names and lineages: spelling, naming schemes, the predators' own taxonomy, and how kindred their prey are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.functions import columns as C
from foodweb.operators import resolve as R
from foodweb.operators.spelling import names_within_two_edits
from foodweb.plans.diet import PRED, PREY, TERM, DietPlan, RankPass
from foodweb.plans.study import plan_for


def correction_candidates(plan: DietPlan) -> DataFrame:
    """Unmatched prey names with the dictionary names that are at most two edits away, to fill the correction table from."""
    rows = plan.unmatched_prey.where(F.col("prey_name").isNotNull()).groupBy("prey_name").agg(F.count(F.lit(1)).alias("n_rows"))
    rows = plan.staged(rows, "unmatched_names")
    known = R.valid_links(plan.links, plan.cache).where(F.col("provided_name").isNotNull()).select(F.col("provided_name").alias("candidate")).distinct()
    pairs = names_within_two_edits(rows.select(F.col("prey_name").alias("name")), known).withColumnRenamed("name", "prey_name")
    pairs = plan.staged(pairs, "near_names")
    closest = pairs.groupBy("prey_name").agg(F.min("edits").alias("_least"))
    return pairs.join(closest, "prey_name").join(rows, "prey_name").select(
        "prey_name", "candidate", "edits", (F.col("edits") == F.col("_least")).alias("nearest"), "n_rows")


def name_correction_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely corrections of misspelt prey names: dictionary names within two edits of each unmatched one."""
    return correction_candidates(plan_for(spark, base_dir))


def crosswalk(ranks: RankPass) -> DataFrame:
    """For each pair of naming schemes, the names that they give to the same prey terms.

    A term has no more entries than the lookup keeps for it, so its names can be paired within its own row.
    """
    named = ranks.clean_entries.where(F.col("rank_id").isNotNull())
    name = F.struct(C.id_scheme("rank_id").alias("scheme"), F.col("rank_name").alias("name"))
    terms = named.groupBy(*PREY).agg(F.collect_set(name).alias("names"))
    terms = ranks.plan.staged(terms.where(F.size(F.array_distinct("names.scheme")) > 1), "names_by_scheme")
    first = terms.select(F.explode("names").alias("a"), "names")
    pairs = first.select("a", F.explode("names").alias("b")).where("a.scheme <> b.scheme")
    both = first.select("a", F.explode(F.array_distinct("names.scheme")).alias("scheme_b")).where("a.scheme <> scheme_b")
    columns = (F.col("a.scheme").alias("scheme_a"), F.col("a.name").alias("order_a"))
    shared = pairs.groupBy(*columns, F.col("b.scheme").alias("scheme_b"), F.col("b.name").alias("order_b")).agg(F.count(F.lit(1)).alias("n_terms"))
    totals = both.groupBy(*columns, "scheme_b").agg(F.count(F.lit(1)).alias("_total"))
    return shared.join(totals, ["scheme_a", "order_a", "scheme_b"]).select(
        "scheme_a", "order_a", "scheme_b", "order_b", "n_terms", (F.col("n_terms") / F.col("_total")).alias("share"))


def order_name_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which order names the naming schemes give to the same prey: shows missing rename rules and tests the present ones."""
    return crosswalk(plan_for(spark, base_dir).rank_pass("order"))


def lineage_breadth(ranks: RankPass) -> DataFrame:
    """Breadth of all predators below each taxon of their own lineage, from genus to kingdom.

    A kingdom holds every predator, so its rank names are reduced to distinct ones before they are counted.
    """
    eaten = ranks.plan.staged(ranks.predator_majority, f"predator_{ranks.rank}")
    part = F.posexplode("id_parts").alias("_at", "ancestor_id")
    text = lambda parts: F.coalesce(F.get(parts, F.col("_at")), F.lit(""))
    lineages = ranks.plan.entries.select(F.col("resolved_id").alias("pred_id"), "id_parts", "name_parts", "rank_parts")
    predators = eaten.groupBy(*PRED).agg(F.count(F.lit(1)).alias("n_ranks")).join(lineages, "pred_id")
    taxon = ("ancestor_id", "ancestor_name", "ancestor_rank")
    above = predators.select(*PRED, "n_ranks", "name_parts", "rank_parts", part).where("ancestor_id <> '' AND ancestor_id <> pred_id")
    above = ranks.plan.staged(above.select(*PRED, "n_ranks", "ancestor_id", text("name_parts").alias("ancestor_name"),
                                           text("rank_parts").alias("ancestor_rank")).distinct(), f"predator_taxa_{ranks.rank}")
    means = above.groupBy(*taxon).agg(F.count(F.lit(1)).alias("n_predators"), F.avg("n_ranks").alias("mean_breadth"))
    names = above.join(eaten, list(PRED)).select(*taxon, "rank_name").distinct().groupBy(*taxon).agg(F.count(F.lit(1)).alias("n_orders"))
    return means.join(names, list(taxon)).select(*taxon, "n_predators", "n_orders", "mean_breadth")


def breadth_by_predator_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order breadth rolled up the predators' taxonomy, for models of biological drivers."""
    return lineage_breadth(plan_for(spark, base_dir).rank_pass("order"))


def taxonomic_spread(plan: DietPlan) -> DataFrame:
    """Mean number of steps in the taxonomic tree between two prey entries of a predator, over all pairs, by naming scheme.

    The steps between two entries are the lengths of their lineages less twice the part that they share. A taxon that holds
    n of the entries is shared by n * (n - 1) / 2 pairs, so counts per taxon give the exact mean without forming the pairs.
    """
    entries = plan.prey_links.select(*TERM, "resolved_id")
    prey = R.join_on_terms(plan.namespace_pairs, entries, PREY, TERM).select(*PRED, "resolved_id").distinct()
    gap = F.array_position("id_parts", F.lit(""))
    depth = F.when(gap > 0, gap - 1).otherwise(F.size("id_parts")).cast("int")
    lineages = plan.entries.select("resolved_id", C.id_scheme("resolved_id").alias("scheme"), F.size("id_parts").alias("parts"),
                                   F.slice("id_parts", F.lit(1), depth).alias("shared_parts"))
    group = (*PRED, "scheme")
    rows = plan.staged(prey.join(lineages, "resolved_id").select(*group, "parts", "shared_parts"), "prey_lineages")
    taxa = F.transform(F.sequence(F.lit(1), F.size("shared_parts")), lambda n: F.array_join(F.slice("shared_parts", F.lit(1), n), "|"))
    held = rows.where(F.size("shared_parts") > 0).select(*group, F.explode(taxa).alias("taxon")).groupBy(*group, "taxon").agg(F.count(F.lit(1)).alias("n"))
    shared = held.groupBy(*group).agg(F.sum(F.expr("n * (n - 1)")).alias("twice_shared"))
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_entries"), F.sum("parts").alias("parts")).where("n_entries > 1")
    steps = F.expr("(n_entries - 1) * parts - coalesce(twice_shared, 0)")
    return sizes.join(shared, list(group), "left").select(*group, "n_entries", (steps / F.expr("n_entries * (n_entries - 1) / 2")).alias("mean_distance"))


def diet_taxonomic_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How distantly related the prey of each fish predator are: ten kindred orders make a narrower diet than ten unrelated ones."""
    return taxonomic_spread(plan_for(spark, base_dir))
