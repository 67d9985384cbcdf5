"""Whole jobs: written files, their order, TSV round trips, reruns and resuming a stopped run."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import diff, spark_rows
from foodweb import rules
from foodweb.plans import jobs, study
from foodweb.session import fresh_dir
from foodweb.sources.outputs import OutputStore, write_tsv
from foodweb.sources.tables import read_export, read_tsv, read_tsv_header


def _same(got, want):
    only_got, only_want = diff(spark_rows(got), spark_rows(want))
    assert not only_got and not only_want, (only_got, only_want)


def test_tsv_round_trip_keeps_awkward_values(spark):
    # made-up values for the test: a leading quote, stray and no-break spaces, accents, a NULL
    rows = [('"quoted', " spaced  name ", "Bétula sp."), ("plain", None, "x|y")]
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    path = tempfile.mkdtemp(prefix="foodweb-tsv-") + "/out"
    write_tsv(frame, path, compression="gzip")
    _same(read_tsv(spark, path, ["a", "b", "c"]), frame)


def test_full_run_writes_every_output_and_resumes(spark, small_dir):
    root = tempfile.mkdtemp(prefix="foodweb-run-")
    first = OutputStore(spark, root, run_id="run-a")
    jobs.prepare_edges_job(spark, small_dir, first)
    first.mark("_step_prepare_edges")  # the run stops here
    resumed = jobs.run_diet_study(spark, small_dir, root, run_id="run-a")
    names = {r.name for r in resumed.manifest().collect()}
    assert {"interactions", "interaction_labels", "oriented_edges", "resolved_edges", "order_breadth",
            "class_breadth", "diet_matrix", "path_links", "order_prey_frequency", "path_unmatched", "records_quarantine"} <= names
    _same(resumed.read("latest_records"), study.latest_records(spark, small_dir))
    assert sum(r.name == "interactions" for r in resumed.manifest().collect()) == 1
    again = jobs.run_diet_study(spark, small_dir, root, run_id="run-a")
    assert again.manifest().count() == resumed.manifest().count()

    fish = resumed.read("resolved_edges").where(F.col("pred_id").startswith(rules.FISH_NAMESPACE))
    _same(resumed.read("namespace_edges"), fish)
    _same(resumed.read("namespace_edges").select(*study.namespace_edges(spark, small_dir).columns), study.namespace_edges(spark, small_dir))
    links = read_tsv_header(spark, resumed.path("path_links"), list(jobs.PATH_HEADER))
    assert all(".gz" in file for file in links.inputFiles()) and links.count() == study.path_links(spark, small_dir).count()

    matrix = read_tsv_header(spark, resumed.path("diet_matrix"), ["id", "name", "Categories_matched"])
    want = study.category_matrix(spark, small_dir).select(
        F.col("id").cast("string"), "name", F.col("Categories_matched").cast("string"))
    _same(matrix, want)
    assert [r.id for r in matrix.collect()] == [str(r.id) for r in study.category_matrix(spark, small_dir).collect()]

    freq = read_tsv(spark, resumed.path("order_prey_frequency"), ["n", "prey_name", "rank_name"]).collect()
    counts = [int(r.n) for r in freq]
    assert counts == sorted(counts, reverse=True)
    majority = [r.rank_name for r in read_tsv(spark, resumed.path("order_majority"), ["rank_name"]).collect()]
    assert majority == sorted(majority)

    rerun = jobs.run_diet_study(spark, small_dir, root, run_id="run-b")
    assert rerun.path("diet_matrix") != resumed.path("diet_matrix")


def test_quarantine_splits_records(spark, odd_dir):
    store = OutputStore(spark, tempfile.mkdtemp(prefix="foodweb-q-"))
    jobs.quarantine_job(spark, odd_dir, store)
    passing = store.read("records_passing")
    failing = store.read("records_quarantine")
    total = spark.read.parquet(f"{odd_dir}/interaction_records.parquet").count()
    assert passing.count() + failing.count() == total
    assert failing.where(F.size("reasons") == 0).count() == 0
    assert store.read("species_code_quarantine").where(F.col("valid")).count() == 0


def test_report_export_writes_sorted_files(spark, small_dir):
    store = jobs.export_reports(spark, small_dir, OutputStore(spark, tempfile.mkdtemp(prefix="foodweb-reports-")))
    names = {r.name for r in store.manifest().collect()}
    assert {"interaction_labels", "order_majority", "class_minority", "diet_matrix", "match_summary"} <= names
    labels = [r.label for r in read_tsv(spark, store.path("interaction_labels"), ["label", "n"]).collect()]
    assert labels == sorted(labels, key=lambda v: (v is not None, v or ""))
    breadth = read_tsv(spark, store.path("class_breadth"), ["pred_id", "pred_name", "n_ranks", "n_ranks_total"])
    _same(breadth, study.breadth_by_class(spark, small_dir).select(
        "pred_id", "pred_name", F.col("n_ranks").cast("string"), F.col("n_ranks_total").cast("string")))


def test_export_fields_by_position(spark):
    path = fresh_dir(spark, "export")
    values = ['"Gadus" m.', " a\\b ", "eats", "", "Calanus sp."]  # made up for the test
    line = ["x"] * 18
    for at, value in zip((2, 3, 13, 15, 16), values):
        line[at - 1] = value
    spark.createDataFrame([("\t".join(line),)], "value string").write.option("compression", "gzip").text(path)
    (row,) = read_export(spark, path).collect()
    assert tuple(row) == (values[0], values[1], "eats", None, values[4])
