"""Plan checks: built-in expressions only, no nested-loop joins, and pruned scans."""

from __future__ import annotations

import tempfile

import pytest

from foodweb.plans import approx, incremental, study
from foodweb.plans.evidence import Evidence
from foodweb.sources.tables import Tables

PLANNED = [
    study.prepare_edges, study.namespace_edges, study.unmatched_prey, study.path_links, study.category_matrix,
    study.breadth_by_order, study.breadth_by_class, study.per_prey_breadth_order, study.disputed_prey_order,
    study.validate_records, study.latest_records, study.name_cleanup_gain, approx.approx_prey_richness,
]


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=lambda q: q.__name__)
def test_no_python_udf_and_no_nested_loop_join(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in plan


def test_records_scan_reads_only_the_term_fields(spark, small_dir):
    plan = _plan(study.oriented_edges(spark, small_dir))
    assert "ReadSchema: struct<source_id:string,source_name:string,interaction_type:string,target_id:string," \
           "target_name:string>" in plan or "source_id:string,source_name:string,interaction_type:string" in plan
    assert "latitude" not in plan and "reference_citation" not in plan
    assert "In(interaction_type" in plan


def test_ranks_of_pairs_are_made_distinct_before_they_are_joined(spark, small_dir):
    ranked = study.plan_for(spark, small_dir, stage=False).rank_pass("order").pred_prey
    optimized = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in optimized[:optimized.index("Join")]


def test_merging_interactions_shuffles_them_once(spark, small_dir):
    store = incremental.interaction_store(spark, tempfile.mkdtemp(prefix="foodweb-upsert-"))
    incremental.upsert_interactions(store, Tables(spark, small_dir).interaction_records, 1)
    rows = spark.read.parquet(*store.part_paths().values())
    assert _plan(store.merged(rows)).count("Exchange") == 1


def test_citations_are_not_repeated_while_records_are_counted(spark, small_dir):
    sources = Evidence(study.plan_for(spark, small_dir)).sources
    expanded = [line for line in sources._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not any("reference_citation" in line for line in expanded)


def test_lineages_of_prey_are_joined_once_for_all_outputs(spark, small_dir):
    plan = study.plan_for(spark, small_dir)
    for frame in (plan.ambiguous_ids, plan.rank_pass("order").clean_entries, plan.rank_pass("class").clean_entries):
        assert "taxon_cache" not in _plan(frame)
