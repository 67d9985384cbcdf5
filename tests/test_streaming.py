"""Streaming jobs: the final state equals the batch result, however the records are split, ordered and
restarted."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from foodweb.plans import study
from foodweb.sources.tables import Tables
from foodweb.streaming import streams


@pytest.fixture(scope="module")
def split_source(spark, small_dir):
    """The small records table shuffled into eight files, written into two folders (first half, rest)."""
    root = tempfile.mkdtemp(prefix="foodweb-stream-src-")
    records = spark.read.parquet(f"{small_dir}/interaction_records.parquet")
    shuffled = records.withColumn("_part", (F.xxhash64("record_id", "last_seen_at", "dataset_id") % 8 + 8) % 8)
    for part in range(8):
        folder = "first" if part < 4 else "rest"
        shuffled.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{root}/{folder}/part{part}")
    return root


def _sources(root):
    return f"{root}/first/*", f"{root}/*/*"


def _same(got, want):
    only_got, only_want = diff(spark_rows(got), spark_rows(want))
    assert not only_got and not only_want, (only_got, only_want)


def test_edge_intake_resumes_without_loss_or_duplicates(spark, split_source, small_dir):
    work = tempfile.mkdtemp(prefix="foodweb-stream-work-")
    first, everything = _sources(split_source)
    streams.run_edge_intake(spark, first, work, files_per_trigger=1)
    out = streams.run_edge_intake(spark, everything, work, files_per_trigger=1)
    _same(spark.read.parquet(out), study.oriented_edges(spark, small_dir))


def test_daily_counts_resume_and_update_earlier_days(spark, split_source, small_dir):
    work = tempfile.mkdtemp(prefix="foodweb-stream-work-")
    first, everything = _sources(split_source)
    streams.run_daily_feeding_counts(spark, first, work, files_per_trigger=2)
    got = streams.run_daily_feeding_counts(spark, everything, work, files_per_trigger=2)
    records = spark.read.parquet(f"{small_dir}/interaction_records.parquet")
    feeding = F.col("interaction_type").isin("eats", "preysOn", "eatenBy", "preyedUponBy")
    want = records.groupBy(F.to_date("last_seen_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(feeding.cast("long")).alias("n_feeding"),
        F.countDistinct("record_id").alias("n_records"),
    )
    _same(got, want)


def test_breadth_stream_matches_batch_breadth(spark, split_source, small_dir):
    work = tempfile.mkdtemp(prefix="foodweb-stream-work-")
    first, everything = _sources(split_source)
    tables = Tables(spark, small_dir)
    streams.run_breadth_by_order(spark, first, tables, work, files_per_trigger=2)
    got = streams.run_breadth_by_order(spark, everything, tables, work, files_per_trigger=2)
    _same(got, study.breadth_by_order(spark, small_dir))


def test_dataset_activity_matches_batch(spark, split_source, small_dir):
    work = tempfile.mkdtemp(prefix="foodweb-stream-work-")
    first, everything = _sources(split_source)
    streams.run_dataset_activity(spark, first, work, files_per_trigger=3)
    got = streams.run_dataset_activity(spark, everything, work, files_per_trigger=3)
    records = spark.read.parquet(f"{small_dir}/interaction_records.parquet")
    month = F.trunc("last_seen_at", "month")
    rows = records.groupBy("dataset_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n_rows"))
    firsts = records.groupBy("record_id").agg(F.min("last_seen_at").alias("last_seen_at"))
    new = records.join(firsts, ["record_id", "last_seen_at"]).groupBy("dataset_id", month.alias("month")).agg(
        F.countDistinct("record_id").alias("n_new_records"))
    want = rows.join(new, ["dataset_id", "month"], "left").select(
        "dataset_id", "month", "n_rows", F.coalesce("n_new_records", F.lit(0)).alias("n_new_records"))
    _same(got, want)


def test_replayed_batch_is_ignored(spark):
    from foodweb.streaming.sinks import BatchTable

    table = BatchTable(spark, tempfile.mkdtemp(prefix="foodweb-batch-table-"))
    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    table.write(rows, 0)
    table.write(rows, 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    assert table.read().count() == 2
    assert [r.v for r in table.latest(["k"]).collect()] == [2]
