"""From raw interaction records to predator-prey edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.schemas import INTERACTION_FIELDS


def distinct_interactions(records: DataFrame) -> DataFrame:
    """One row per distinct five-field interaction, values exactly as stored (NULLs group together)."""
    return records.select(*INTERACTION_FIELDS).distinct()


def interaction_labels(interactions: DataFrame) -> DataFrame:
    """Every interaction label with the number of distinct interactions carrying it."""
    return interactions.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("n_interactions"))


def orient(interactions: DataFrame, forward=rules.FORWARD_LABELS, inverse=rules.INVERSE_LABELS,
           keep=()) -> DataFrame:
    """Predator-prey edges: forward labels keep the source as predator, inverse labels swap the ends.

    One scan with a conditional projection; other labels (case or spaces differing) give no edge.
    `keep` names extra columns to carry along.
    """
    label = F.col("interaction_type")
    is_forward = label.isin(*forward)
    is_inverse = label.isin(*inverse)

    def end(forward_col, inverse_col):
        return F.when(is_forward, F.col(forward_col)).otherwise(F.col(inverse_col))

    return interactions.where(is_forward | is_inverse).select(
        end("source_id", "target_id").alias("pred_id"),
        end("source_name", "target_name").alias("pred_name"),
        end("target_id", "source_id").alias("prey_id"),
        end("target_name", "source_name").alias("prey_name"),
        *keep,
    )


def oriented_edges(records: DataFrame) -> DataFrame:
    """Edges of the distinct interactions; a pair stated in both directions appears twice."""
    return orient(distinct_interactions(records))


def reciprocal_pairs(records: DataFrame) -> DataFrame:
    """Distinct edges produced both by a forward-labelled and by an inverse-labelled interaction."""
    labelled = orient(
        distinct_interactions(records),
        keep=[F.col("interaction_type").isin(*rules.FORWARD_LABELS).alias("is_forward")],
    )
    return (
        labelled.groupBy("pred_id", "pred_name", "prey_id", "prey_name")
        .agg(F.max("is_forward").alias("has_forward"), F.min("is_forward").alias("has_only_forward"))
        .where(F.col("has_forward") & ~F.col("has_only_forward"))
        .select("pred_id", "pred_name", "prey_id", "prey_name")
    )


def raw_prey_richness(records: DataFrame) -> DataFrame:
    """Distinct provided prey terms and edge count per provided predator term, before resolution."""
    edges = oriented_edges(records)
    per_pair = edges.groupBy("pred_id", "pred_name", "prey_id", "prey_name").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("pred_id", "pred_name").agg(
        F.count(F.lit(1)).alias("n_prey_terms"), F.sum("n").alias("n_edges")
    )


def terms_of(records: DataFrame) -> DataFrame:
    """Distinct provided (id, name) terms on either end of the records."""
    source = records.select(F.col("source_id").alias("term_id"), F.col("source_name").alias("term_name"))
    target = records.select(F.col("target_id").alias("term_id"), F.col("target_name").alias("term_name"))
    return source.unionByName(target).distinct()
