"""The study's whole jobs, writing every output: edges, order and class breadth, the diet matrix.

`full_diet_run` runs them in order. Each finished step commits a marker, so rerunning with the same run
id skips finished steps and resumes at the first unfinished one; a new run id writes a complete new set
of outputs that supersedes the previous one for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.operators import lineage as L
from foodweb.operators import quality as Q
from foodweb.plans.diet import DietPlan
from foodweb.session import fresh_dir
from foodweb.sources.outputs import OutputStore
from foodweb.sources.tables import Tables, TextTables

PATH_HEADER = ("predId", "predName", "preyId", "preyName", "preyPathIds", "preyPath")


def _plan(spark, base_dir, store: OutputStore) -> DietPlan:
    return DietPlan(Tables(spark, base_dir), stage_dir=store.stage_dir)


def prepare_edges_job(spark: SparkSession, base_dir: str, store: OutputStore) -> DietPlan:
    """Distinct interactions, label list, oriented edges, predator-resolved edges and those of fish predators."""
    plan = _plan(spark, base_dir, store)
    plan.interactions = plan.spark.read.parquet(store.write("interactions", plan.interactions))
    store.write_tsv("interaction_labels", plan.labels, order=["interaction_type"], single_file=True)
    plan.edges = plan.record_edges = plan.spark.read.parquet(store.write("oriented_edges", plan.edges))
    resolved = plan.spark.read.parquet(store.write("resolved_edges", plan.resolved_edges))
    of_fish = resolved.where(F.col("pred_id").startswith(plan.namespace))
    plan.namespace_edges = plan.pair_edges = plan.spark.read.parquet(store.write("namespace_edges", of_fish))
    return plan


def _stored_plan(spark, base_dir, store: OutputStore) -> DietPlan:
    """A plan that goes on from the edges this run has written, without reading the records again."""
    plan = _plan(spark, base_dir, store)
    plan.interactions = store.read("interactions", own=True)
    plan.edges = plan.record_edges = store.read("oriented_edges", own=True)
    plan.namespace_edges = plan.pair_edges = store.read("namespace_edges", own=True)
    return plan


def breadth_job(spark: SparkSession, base_dir: str, store: OutputStore, rank: str, plan: DietPlan | None = None):
    """Every output of one rank pass, from matched links to the breadth counts."""
    plan = plan or _plan(spark, base_dir, store)
    p = plan.rank_pass(rank)
    store.write(f"{rank}_matched_links", p.ranked_links)
    store.write(f"{rank}_prey_map", p.prey_map)
    store.write_tsv(f"{rank}_likely_homonyms", p.homonyms, order=list(p.homonyms.columns))
    store.write(f"{rank}_pred_prey", p.pred_prey)
    store.write_tsv(f"{rank}_prey_frequency", p.pair_frequency,
                    order=[F.col("n").desc(), F.col("prey_name").desc(), F.col("rank_name").desc()])
    store.write_tsv(f"{rank}_majority", p.majority, order=["rank_name"], single_file=True)
    store.write_tsv(f"{rank}_minority", p.minority, order=["rank_name"], single_file=True)
    p.predator_majority = plan.staged(p.predator_majority, f"predator_majority_{rank}")
    store.write_tsv(f"{rank}_predator_majority", p.predator_majority, order=["pred_id", "pred_name", "rank_name"])
    store.write_tsv(f"{rank}_breadth", p.breadth, order=["pred_id", "pred_name"])
    return p


def matrix_job(spark: SparkSession, base_dir: str, store: OutputStore, plan: DietPlan | None = None) -> DataFrame:
    """Lineage links (with a header), the unmatched report, and the matrix as one sorted file.

    The first two have a row for each edge, and repeat long lineages and names, so they are compressed.
    """
    plan = plan or _plan(spark, base_dir, store)
    links = plan.path_links.select(*[F.col(c).alias(h) for c, h in zip(plan.path_links.columns, PATH_HEADER)])
    store.write_tsv("path_links", links, header=True, compression="gzip")
    store.write_tsv("path_unmatched", plan.unmatched_prey, compression="gzip")
    store.write_tsv("diet_matrix", plan.category_matrix, header=True, order=["id", "name"], single_file=True)
    return plan.category_matrix


def matrix_from_text(spark: SparkSession, tables: TextTables) -> DataFrame:
    """The matrix job from tab-separated inputs, written into a fresh folder; returns the matrix, sorted."""
    store = OutputStore(spark, fresh_dir(spark, "matrix-from-text"))
    plan = DietPlan(tables, stage_dir=store.stage_dir)
    store.write_tsv("diet_matrix", plan.category_matrix, header=True, order=["id", "name"], single_file=True)
    return plan.category_matrix.orderBy("id", "name")


def quarantine_job(spark: SparkSession, base_dir: str, store: OutputStore) -> None:
    """Failing records and invalid species codes go to quarantine tables; passing records are kept as they are."""
    t = Tables(spark, base_dir)
    passing, failing = Q.split_valid(t.interaction_records, t.datasets)
    store.write("records_passing", passing)
    store.write("records_quarantine", failing)
    codes = L.predator_species_codes(t.taxon_cache)
    store.write("species_code_quarantine", codes.where(~F.col("valid")))


STEPS = ("prepare_edges", "breadth_order", "breadth_class", "category_matrix", "quarantine", "latest_records")


def run_diet_study(spark: SparkSession, base_dir: str, out_root: str, run_id: str | None = None) -> OutputStore:
    """Run the four jobs, the record checks and the latest deliveries into `out_root`; resume a stopped run by its id."""
    store = OutputStore(spark, out_root, run_id)
    if not store.committed("_step_prepare_edges"):
        prepare_edges_job(spark, base_dir, store)
        store.mark("_step_prepare_edges")
    plan = _stored_plan(spark, base_dir, store)
    for step in STEPS[1:]:
        if store.committed(f"_step_{step}"):
            continue
        if step == "breadth_order":
            breadth_job(spark, base_dir, store, "order", plan)
        elif step == "breadth_class":
            breadth_job(spark, base_dir, store, "class", plan)
        elif step == "category_matrix":
            matrix_job(spark, base_dir, store, plan)
        elif step == "quarantine":
            quarantine_job(spark, base_dir, store)
        else:
            store.write("latest_records", Q.latest_deliveries(plan.tables.interaction_records))
        store.mark(f"_step_{step}")
    return store


def full_diet_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All jobs run into a fresh folder; the result lists every output written."""
    return run_diet_study(spark, base_dir, fresh_dir(spark, "diet-run")).manifest()


def export_reports(spark: SparkSession, base_dir: str, store: OutputStore) -> OutputStore:
    """Lists, counts, frequency reports and the matrix as sorted tab-separated files."""
    plan = _plan(spark, base_dir, store)
    plan.interactions = plan.staged(plan.interactions, "interactions")
    plan.record_edges = plan.edges
    plan.namespace_edges = plan.pair_edges = plan.staged(plan.namespace_edges, "namespace_edges")
    store.write_tsv("interaction_labels", plan.labels, order=["interaction_type"], single_file=True)
    for rank in ("order", "class"):
        p = plan.rank_pass(rank)
        store.write_tsv(f"{rank}_majority", p.majority, order=["rank_name"], single_file=True)
        store.write_tsv(f"{rank}_minority", p.minority, order=["rank_name"], single_file=True)
        store.write_tsv(f"{rank}_breadth", p.breadth, order=["pred_id", "pred_name"])
        store.write_tsv(f"{rank}_prey_frequency", p.pair_frequency,
                        order=[F.col("n").desc(), F.col("prey_name").desc(), F.col("rank_name").desc()])
    store.write_tsv("diet_matrix", plan.category_matrix, header=True, order=["id", "name"], single_file=True)
    store.write_tsv("match_summary", plan.match_summary, order=["relation"], single_file=True)
    return store


def export_tsv_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report files into a fresh folder; the result lists them."""
    return export_reports(spark, base_dir, OutputStore(spark, fresh_dir(spark, "reports"))).manifest()

