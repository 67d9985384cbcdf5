"""Named queries of the diet study. Each takes a session and the folder holding the tables.

These return lazy DataFrames; the jobs in `foodweb.plans.jobs` write the same results as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C
from foodweb.operators import edges as E
from foodweb.operators import lineage as L
from foodweb.operators import names as N
from foodweb.operators import quality as Q
from foodweb.operators import resolve as R
from foodweb.plans.diet import DietPlan
from foodweb.sources.tables import Tables


def plan_for(spark: SparkSession, base_dir: str, **options) -> DietPlan:
    return DietPlan(Tables(spark, base_dir), **options)


# ---- first job ------------------------------------------------------------------------------
def distinct_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct five-field interactions of all records, exactly as stored."""
    return plan_for(spark, base_dir).interactions


def interaction_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every interaction label with its number of distinct interactions."""
    return plan_for(spark, base_dir).labels


def oriented_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predator-prey edges of the distinct interactions with feeding labels."""
    return plan_for(spark, base_dir).edges


def resolve_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary lookup of every distinct provided term of the records."""
    t = Tables(spark, base_dir)
    return R.resolve_terms(E.terms_of(t.interaction_records), t.taxon_links, t.taxon_cache)


def prepare_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeding edges with the predator replaced by each dictionary entry it resolves to."""
    return plan_for(spark, base_dir).resolved_edges


def namespace_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved edges whose predator entry is in the fish namespace."""
    return plan_for(spark, base_dir).namespace_edges


def unmatched_prey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespace edges whose prey term resolves to nothing."""
    return plan_for(spark, base_dir).unmatched_prey


def unmatched_name_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched prey names that differ only by case, accents or authorship: candidates for name corrections."""
    return N.name_clusters(plan_for(spark, base_dir).unmatched_prey)


def match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and unmatched prey among namespace edges, as rows and as distinct terms."""
    return plan_for(spark, base_dir).match_summary


def link_overflow_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provided terms reaching more entries than the per-term cap keeps."""
    t = Tables(spark, base_dir)
    counts = R.link_counts(E.terms_of(t.interaction_records), t.taxon_links, t.taxon_cache)
    return counts.where(F.col("n_entries") > rules.MAX_LINKS_PER_TERM)


def dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term-map targets with no term-cache entry."""
    t = Tables(spark, base_dir)
    return R.dangling_links(t.taxon_links, t.taxon_cache)


# ---- matrix job -----------------------------------------------------------------------------
def path_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Namespace edges joined to each prey entry's full lineage."""
    return plan_for(spark, base_dir).path_links


def ambiguous_prey_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reached prey entries whose name another entry of the same scheme shares."""
    return plan_for(spark, base_dir).ambiguous_ids


def category_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predator by diet-category 0/1 matrix, sorted by species code and name."""
    return plan_for(spark, base_dir).category_matrix.orderBy("id", "name")


def category_matrix_after_class_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """The diet matrix with the class of each prey settled by the class vote."""
    return plan_for(spark, base_dir).category_matrix_after_vote.orderBy("id", "name")


def category_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many matrix predators eat each category, and their share of all matrix rows."""
    matrix = plan_for(spark, base_dir).category_matrix
    names = rules.CATEGORY_NAMES
    sums = matrix.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(n).alias(n) for n in names])
    stacked = sums.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("category"), F.col(n).alias("n")) for n in names])).alias("_c"),
    )
    return stacked.select(
        F.col("_c.category").alias("category"),
        F.coalesce(F.col("_c.n"), F.lit(0)).cast("long").alias("n_predators"),
        F.try_divide(F.coalesce(F.col("_c.n"), F.lit(0)), F.col("_rows")).cast("double").alias("share"),
    )


# ---- rank passes ----------------------------------------------------------------------------
def _pass(spark, base_dir, rank):
    return plan_for(spark, base_dir).rank_pass(rank)


def ranked_prey_links(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).ranked_links


def prey_map(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).prey_map


def likely_homonyms(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).homonyms


def pred_prey(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).pred_prey


def pair_frequency(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).pair_frequency.orderBy(
        F.col("n").desc(), F.col("prey_name").desc(), F.col("rank_name").desc()
    )


def rank_votes(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).votes


def rank_winners(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).winners


def majority_ranks(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).majority.orderBy("rank_name")


def minority_ranks(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).minority.orderBy("rank_name")


def predator_majority_ranks(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).predator_majority


def breadth(spark: SparkSession, base_dir: str, rank: str) -> DataFrame:
    return _pass(spark, base_dir, rank).breadth


def ranked_prey_links_order(spark, base_dir):
    """Namespace edges with each prey entry's order ancestor; entries without an order name dropped."""
    return ranked_prey_links(spark, base_dir, "order")


def ranked_prey_links_class(spark, base_dir):
    """Namespace edges with each prey entry's class ancestor; entries without a class name dropped."""
    return ranked_prey_links(spark, base_dir, "class")


def prey_map_order(spark, base_dir):
    """Distinct provided-prey to entry pairs that have an order name."""
    return prey_map(spark, base_dir, "order")


def likely_homonyms_order(spark, base_dir):
    """Provided prey terms mapping to two or more entries of one scheme (order pass)."""
    return likely_homonyms(spark, base_dir, "order")


def likely_homonyms_class(spark, base_dir):
    """Provided prey terms mapping to two or more entries of one scheme (class pass)."""
    return likely_homonyms(spark, base_dir, "class")


def pred_prey_order(spark, base_dir):
    """Predator, provided prey and order rows after homonym removal and renaming."""
    return pred_prey(spark, base_dir, "order")


def pred_prey_class(spark, base_dir):
    """Predator, provided prey and class rows after homonym removal and renaming."""
    return pred_prey(spark, base_dir, "class")


def pair_frequency_order(spark, base_dir):
    """Rows per (prey name, order name), most frequent first."""
    return pair_frequency(spark, base_dir, "order")


def pair_frequency_class(spark, base_dir):
    """Rows per (prey name, class name), most frequent first."""
    return pair_frequency(spark, base_dir, "class")


def rank_votes_order(spark, base_dir):
    """Ballots per prey term and order name."""
    return rank_votes(spark, base_dir, "order")


def rank_winners_order(spark, base_dir):
    """Winning order name per prey term."""
    return rank_winners(spark, base_dir, "order")


def rank_winners_class(spark, base_dir):
    """Winning class name per prey term."""
    return rank_winners(spark, base_dir, "class")


def majority_orders(spark, base_dir):
    """Order names that win for at least one prey term."""
    return majority_ranks(spark, base_dir, "order")


def majority_classes(spark, base_dir):
    """Class names that win for at least one prey term."""
    return majority_ranks(spark, base_dir, "class")


def minority_orders(spark, base_dir):
    """Votable order names that never win."""
    return minority_ranks(spark, base_dir, "order")


def minority_classes(spark, base_dir):
    """Votable class names that never win."""
    return minority_ranks(spark, base_dir, "class")


def predator_majority_orders(spark, base_dir):
    """Distinct majority order names eaten by each predator."""
    return predator_majority_ranks(spark, base_dir, "order")


def predator_majority_classes(spark, base_dir):
    """Distinct majority class names eaten by each predator."""
    return predator_majority_ranks(spark, base_dir, "class")


def breadth_by_order(spark, base_dir):
    """Distinct majority prey orders per fish predator, out of all majority orders."""
    return breadth(spark, base_dir, "order")


def breadth_by_order_cleaned_names(spark, base_dir):
    """Order breadth if stop words and known misspellings are removed from provided names before every lookup."""
    return plan_for(spark, base_dir, clean_names=True).rank_pass("order").breadth


def breadth_by_class(spark, base_dir):
    """Distinct majority prey classes per fish predator, out of all majority classes."""
    return breadth(spark, base_dir, "class")


def one_per_link_order(spark, base_dir):
    """Order rows keeping one predator per prey-entry link, as the original run did."""
    return _pass(spark, base_dir, "order").one_per_link


def per_prey_breadth_order(spark, base_dir):
    """Order breadth counting a prey only under the order that won for that prey."""
    return _pass(spark, base_dir, "order").per_prey_breadth


def substring_synonyms_order(spark, base_dir):
    """Order rows renamed by substring rewriting of all six columns."""
    return _pass(spark, base_dir, "order").substring_renamed


def synonym_rule_hits(spark, base_dir):
    """Rows renamed by each synonym rule, per rank pass, zero counts included."""
    plan = plan_for(spark, base_dir)
    return plan.rank_pass("order").synonym_hits.unionByName(plan.rank_pass("class").synonym_hits)


def disputed_prey_order(spark, base_dir):
    """Prey terms whose order votes split across several names, with winner and margin."""
    return _pass(spark, base_dir, "order").disputed


def consensus_lineage(spark, base_dir):
    """Each prey term's winning class and order, with their vote counts."""
    plan = plan_for(spark, base_dir)
    cls = plan.rank_pass("class").winners.select(
        "prey_id", "prey_name", F.col("rank_name").alias("class"), F.col("votes").alias("class_votes")
    )
    order = plan.rank_pass("order").winners.select(
        "prey_id", "prey_name", F.col("rank_name").alias("order"), F.col("votes").alias("order_votes")
    )
    joined = R.join_on_terms(cls, order, ("prey_id", "prey_name"), how="left")
    return joined.select("prey_id", "prey_name", "class", "class_votes", "order", "order_votes")


def predator_diet_profile(spark, base_dir):
    """Order breadth, class breadth and matched category count per fish predator."""
    plan = plan_for(spark, base_dir)
    orders = plan.rank_pass("order").breadth.select("pred_id", "pred_name", F.col("n_ranks").alias("n_orders"))
    classes = plan.rank_pass("class").breadth.select("pred_id", "pred_name", F.col("n_ranks").alias("n_classes"))
    both = orders.join(classes, ["pred_id", "pred_name"], "full_outer")
    matrix = plan.category_matrix.select(
        F.col("id").alias("_id"), F.col("name").alias("_name"), F.col("Categories_matched").alias("categories_matched")
    )
    keyed = both.withColumn("_code", C.strip_code_prefix("pred_id"))
    joined = keyed.join(matrix, (keyed["_code"] == matrix["_id"]) & (keyed["pred_name"] == matrix["_name"]), "left")
    return joined.select(
        "pred_id", "pred_name",
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce("n_classes", F.lit(0)).cast("long").alias("n_classes"),
        "categories_matched",
    )


def breadth_distribution(spark, base_dir):
    """Histogram of order breadth across fish predators."""
    b = breadth(spark, base_dir, "order")
    total = b.select(F.count(F.lit(1))).scalar()
    return b.groupBy("n_ranks").agg(F.count(F.lit(1)).alias("n_predators")).select(
        "n_ranks", "n_predators", F.try_divide(F.col("n_predators"), total).cast("double").alias("share")
    )


# ---- record quality -------------------------------------------------------------------------
def validate_records(spark, base_dir):
    """Distinct record rows failing any check, with the failed check codes."""
    t = Tables(spark, base_dir)
    return Q.validate_records(t.interaction_records, t.datasets)


def duplicate_deliveries(spark, base_dir):
    """Records delivered more than once and whether their deliveries differ."""
    return Q.duplicate_deliveries(Tables(spark, base_dir).interaction_records)


def dataset_contribution(spark, base_dir):
    """Rows, records and feeding rows per source dataset, and whether it is listed."""
    t = Tables(spark, base_dir)
    return Q.dataset_contribution(t.interaction_records, t.datasets)


def interaction_types_by_dataset(spark, base_dir):
    """Rows and records per dataset and label, as stored."""
    return Q.interaction_types_by_dataset(Tables(spark, base_dir).interaction_records)


def latest_records(spark, base_dir):
    """The latest delivery of each record id, with its number of deliveries."""
    return Q.latest_deliveries(Tables(spark, base_dir).interaction_records)


def late_record_report(spark, base_dir):
    """Per dataset, rows that arrived more than a day after rows with a later harvest time."""
    return Q.late_record_report(Tables(spark, base_dir).record_arrivals)


def reciprocal_pairs(spark, base_dir):
    """Predator-prey pairs stated both with a forward and with an inverse label."""
    return E.reciprocal_pairs(Tables(spark, base_dir).interaction_records)


def raw_prey_richness(spark, base_dir):
    """Distinct provided prey terms and edges per provided predator term."""
    return E.raw_prey_richness(Tables(spark, base_dir).interaction_records)


# ---- dictionary ---------------------------------------------------------------------------
def term_cache_lineages(spark, base_dir):
    """The term cache with its lineages split into arrays."""
    return L.term_cache_lineages(Tables(spark, base_dir).taxon_cache)


def predator_species_codes(spark, base_dir):
    """Species codes of fish-namespace ids, with ids whose code is not an integer marked invalid."""
    return L.predator_species_codes(Tables(spark, base_dir).taxon_cache)


def prey_category_flags(spark, base_dir):
    """The 29 diet-category flags of every dictionary entry."""
    return L.prey_category_flags(Tables(spark, base_dir).taxon_cache)


def cache_lineage_defects(spark, base_dir):
    """Dictionary entries whose lineages are inconsistent, with the defect codes."""
    return L.cache_lineage_defects(Tables(spark, base_dir).taxon_cache)


# ---- names ----------------------------------------------------------------------------------
def correct_names(spark, base_dir):
    """Provided terms whose name the correction table replaces."""
    t = Tables(spark, base_dir)
    return N.correct_names(E.terms_of(t.interaction_records), t.name_corrections)


def strip_stopwords(spark, base_dir):
    """Provided names that change when non-taxon words are removed."""
    t = Tables(spark, base_dir)
    return N.strip_stopwords(t.interaction_records, t.name_stopwords)


def name_cleanup_gain(spark, base_dir):
    """Unmatched prey terms that would resolve by name after cleaning."""
    plan = plan_for(spark, base_dir)
    t = plan.tables
    return N.name_cleanup_gain(plan.unmatched_prey_terms, t.taxon_links, t.taxon_cache, t.name_stopwords,
                               t.name_corrections)


def predator_resolution_outcomes(spark, base_dir):
    """Provided predator terms by whether they resolve into the fish namespace, elsewhere, or nowhere."""
    plan = plan_for(spark, base_dir)
    per_term = plan.edges.groupBy("pred_id", "pred_name").agg(F.count(F.lit(1)).alias("_edges"))
    kinds = plan.predator_links.groupBy("term_id", "term_name").agg(
        F.max(F.col("resolved_id").startswith(plan.namespace)).alias("_fish")
    )
    joined = R.join_on_terms(per_term, kinds, ("pred_id", "pred_name"), ("term_id", "term_name"), how="left")
    outcome = (F.when(F.col("_fish"), F.lit("namespace"))
               .when(F.col("_fish").isNotNull(), F.lit("outside")).otherwise(F.lit("none")))
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("_edges").alias("n_edges")
    )


def unresolved_rate_by_dataset(spark, base_dir):
    """Per dataset, the share of distinct prey terms in feeding records that resolve to nothing."""
    t = Tables(spark, base_dir)
    records = t.interaction_records
    forward = F.col("interaction_type").isin(*rules.FORWARD_LABELS)
    prey = records.where(Q.is_feeding()).select(
        "dataset_id",
        F.when(forward, F.col("target_id")).otherwise(F.col("source_id")).alias("term_id"),
        F.when(forward, F.col("target_name")).otherwise(F.col("source_name")).alias("term_name"),
    ).distinct()
    terms = prey.select("term_id", "term_name").distinct()
    matched = R.term_links(terms, t.taxon_links, t.taxon_cache).select("term_id", "term_name").distinct()
    flagged = R.join_on_terms(prey, matched.withColumn("_hit", F.lit(True)), ("term_id", "term_name"), how="left")
    per_dataset = flagged.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_prey_terms"), F.sum(F.col("_hit").isNull().cast("long")).alias("n_unresolved")
    )
    return per_dataset.withColumn("share", F.try_divide(F.col("n_unresolved"), F.col("n_prey_terms")).cast("double"))


def top_prey_names(spark, base_dir, k: int = 100):
    """The k provided prey names on most namespace edges, numbered from 1."""
    counts = plan_for(spark, base_dir).namespace_edges.where(F.col("prey_name").isNotNull()).groupBy("prey_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("prey_name").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("prey_name").asc()))
    return top.select(position.cast("int").alias("position"), "prey_name", "n")


# ---- breadth over time ------------------------------------------------------------------------
DEFAULT_CUTOFF = "2022-01-01 00:00:00"


def breadth_as_of(spark, base_dir, cutoff: str = DEFAULT_CUTOFF):
    """Order breadth from the records harvested strictly before `cutoff` (UTC)."""
    t = Tables(spark, base_dir)
    before = t.interaction_records.where(F.col("last_seen_at") < C.utc_instant(cutoff))
    return DietPlan(t, records=before).rank_pass("order").breadth


def breadth_delta(spark, base_dir, cutoff: str = DEFAULT_CUTOFF):
    """Order breadth at the cutoff against breadth over all records, per predator."""
    before = breadth_as_of(spark, base_dir, cutoff).select("pred_id", "pred_name", F.col("n_ranks").alias("n_before"))
    after = breadth(spark, base_dir, "order").select("pred_id", "pred_name", F.col("n_ranks").alias("n_after"))
    both = before.join(after, ["pred_id", "pred_name"], "full_outer")
    n_before = F.coalesce("n_before", F.lit(0)).cast("long")
    n_after = F.coalesce("n_after", F.lit(0)).cast("long")
    return both.select("pred_id", "pred_name", n_before.alias("n_before"), n_after.alias("n_after"),
                       (n_after - n_before).alias("delta"))


def prey_rank_coverage(spark, base_dir):
    """Per prey term of namespace edges: whether it reaches any entry, an order ancestor, a class ancestor.

    Sizes what the rank requirement of each breadth pass drops, term by term.
    """
    plan = plan_for(spark, base_dir)
    names = plan.entries.select(
        "resolved_id",
        C.part_at_rank("name_parts", "rank_parts", "order").isNotNull().alias("_order"),
        C.part_at_rank("name_parts", "rank_parts", "class").isNotNull().alias("_class"),
    )
    reach = plan.prey_links.join(names, "resolved_id").groupBy("term_id", "term_name").agg(
        F.max("_order").alias("has_order"), F.max("_class").alias("has_class")
    )
    joined = R.join_on_terms(plan.prey_terms, reach.withColumn("_hit", F.lit(True)), ("term_id", "term_name"), how="left")
    return joined.select(
        F.col("term_id").alias("prey_id"), F.col("term_name").alias("prey_name"),
        F.coalesce("_hit", F.lit(False)).alias("has_entry"),
        F.coalesce("has_order", F.lit(False)).alias("has_order"),
        F.coalesce("has_class", F.lit(False)).alias("has_class"),
    )
