"""Batch-by-batch stores: independent of batching and order, idempotent, and resumable."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import diff, spark_rows
from foodweb.plans import incremental as I
from foodweb.plans import study
from foodweb.plans.diet import DietPlan
from foodweb.sources.tables import Tables


def _same(got, want):
    only_got, only_want = diff(spark_rows(got), spark_rows(want))
    assert not only_got and not only_want, (only_got, only_want)


def _direct_upsert(records):
    per = records.groupBy("source_id", "source_name", "interaction_type", "target_id", "target_name")
    return per.agg(F.min("last_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
                   F.countDistinct("record_id").alias("n_records"))


def test_upsert_does_not_depend_on_batching_and_ignores_reapplied_batches(spark, odd_dir):
    records = Tables(spark, odd_dir).interaction_records
    store = I.interaction_store(spark, tempfile.mkdtemp(prefix="foodweb-upsert-"))
    by_hash = (F.xxhash64("record_id", "dataset_id") % 5 + 5) % 5
    for batch in [3, 1, 4, 0, 2, 1, 3]:  # out of order, with batches applied twice
        I.upsert_interactions(store, records.where(by_hash == batch), batch)
    _same(I.interaction_table(store), _direct_upsert(records))


def test_upsert_picks_up_rows_of_a_year_that_was_merged_before(spark, small_dir):
    records = Tables(spark, small_dir).interaction_records
    root = tempfile.mkdtemp(prefix="foodweb-upsert-")
    I.run_interaction_upsert(spark, records.where(F.col("last_seen_at") < "2021-06-15"), root)
    _same(I.run_interaction_upsert(spark, records, root), _direct_upsert(records))


def test_small_batch_rewrites_only_its_part(spark, small_dir):
    records = Tables(spark, small_dir).interaction_records
    root = tempfile.mkdtemp(prefix="foodweb-upsert-")
    store = I.interaction_store(spark, root)
    I.upsert_interactions(store, records, 1)
    before = store.part_paths()
    one = records.where(F.col("record_id") == records.agg(F.min("record_id")).first()[0]).limit(1)
    I.upsert_interactions(store, one, 2)
    after = store.part_paths()
    assert len(before) == store.parts and sum(before[part] != after[part] for part in before) == 1
    again = I.interaction_store(spark, root)  # as a later run finds it
    I.upsert_interactions(again, one, 2)
    assert again.part_paths() == after
    _same(I.interaction_table(again), _direct_upsert(records))


def test_latest_delivery_merge_matches_direct_query(spark, odd_dir):
    records = Tables(spark, odd_dir).interaction_records
    store = I.delivery_store(spark, tempfile.mkdtemp(prefix="foodweb-latest-"))
    by_hash = (F.xxhash64("record_id", "last_seen_at") % 4 + 4) % 4
    for batch in [2, 0, 3, 1, 0]:
        I.merge_deliveries(store, records.where(by_hash == batch), batch)
    _same(I.latest_table(store), study.latest_records(spark, odd_dir))


def test_incremental_matrix_resumes_and_matches_the_whole_matrix(spark, small_dir):
    tables = Tables(spark, small_dir)
    year = tables.interaction_records.where(F.year("last_seen_at") == 2019)
    root = tempfile.mkdtemp(prefix="foodweb-matrix-")
    # February comes late, and June in two parts.
    first_half = year.where((F.month("last_seen_at") != 2) & (F.col("last_seen_at") < "2019-06-10"))
    I.run_incremental_matrix(spark, tables, root, records=first_half)
    again = I.run_incremental_matrix(spark, tables, root, records=first_half)  # rerunning changes nothing
    got = I.run_incremental_matrix(spark, tables, root, records=year)
    want = DietPlan(tables, records=year).category_matrix
    _same(again, DietPlan(tables, records=first_half).category_matrix)
    _same(got, want)


def test_months_that_wait_together_share_one_pass_and_keep_the_matrix_after_each(spark, small_dir):
    tables = Tables(spark, small_dir)
    records = tables.interaction_records.where(F.year("last_seen_at") == 2019)
    builder = I.MatrixBuilder(spark, tables, tempfile.mkdtemp(prefix="foodweb-matrix-"))
    months = I.batch_contents(records)
    builder.apply(records, months)
    assert builder.months() == [month for month, _ in months]
    assert len(builder._paths("changes")) == 1
    _same(builder.current(turns=5), DietPlan(tables, records=records.where(F.month("last_seen_at") <= 5)).category_matrix)
