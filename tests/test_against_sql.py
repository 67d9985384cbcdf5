"""Every query with a plain SQL statement agrees with it on the dirty sample tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over, spark_rows, sql_rows
from foodweb.plans import expected_sql as X
from foodweb.plans import study

CHECKED = [
    "distinct_interactions",
    "interaction_labels",
    "oriented_edges",
    "resolve_terms",
    "prepare_edges",
    "namespace_edges",
    "unmatched_prey",
    "match_summary",
    "link_overflow_terms",
    "dangling_links",
    "path_links",
    "ambiguous_prey_ids",
    "category_matrix",
    "category_prevalence",
    "ranked_prey_links_order",
    "ranked_prey_links_class",
    "prey_map_order",
    "likely_homonyms_order",
    "likely_homonyms_class",
    "pred_prey_order",
    "pred_prey_class",
    "pair_frequency_order",
    "pair_frequency_class",
    "rank_votes_order",
    "rank_winners_order",
    "rank_winners_class",
    "majority_orders",
    "majority_classes",
    "minority_orders",
    "minority_classes",
    "predator_majority_orders",
    "predator_majority_classes",
    "breadth_by_order",
    "breadth_by_class",
    "one_per_link_order",
    "per_prey_breadth_order",
    "substring_synonyms_order",
    "synonym_rule_hits",
    "disputed_prey_order",
    "consensus_lineage",
    "predator_diet_profile",
    "breadth_distribution",
    "validate_records",
    "duplicate_deliveries",
    "dataset_contribution",
    "interaction_types_by_dataset",
    "latest_records",
    "late_record_report",
    "reciprocal_pairs",
    "raw_prey_richness",
    "term_cache_lineages",
    "predator_species_codes",
    "prey_category_flags",
    "cache_lineage_defects",
    "correct_names",
    "strip_stopwords",
    "name_cleanup_gain",
    "predator_resolution_outcomes",
    "unresolved_rate_by_dataset",
    "top_prey_names",
    "breadth_as_of",
    "breadth_delta",
    "prey_rank_coverage",
    "category_matrix_after_class_vote",
    "breadth_by_order_cleaned_names",
]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, odd_dir, con, name):
    got = spark_rows(getattr(study, name)(spark, odd_dir))
    want = sql_rows(con, getattr(X, name.upper()))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
