"""Structured Streaming jobs over the interaction records.

Each `run_*` function starts (or resumes, given the same folders) one or more streaming queries from a
Parquet source folder, processes everything available (trigger availableNow) and stops. Progress lives in
the checkpoint folders, so a stopped run resumes where it left off without loss or double counting.
The `streaming_*` query functions run a job into a fresh folder under the session's checkpoint root and
return the resulting table as a batch DataFrame.

Exact distinct counts and deduplication keep their keys in the streaming state store; on a cluster the
RocksDB state store provider keeps that state on local disk instead of the executor heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C
from foodweb.operators import edges as E
from foodweb.operators import resolve as R
from foodweb.operators.quality import is_feeding
from foodweb.plans.diet import DietPlan
from foodweb.schemas import INTERACTION_FIELDS, INTERACTION_RECORDS
from foodweb.session import fresh_dir
from foodweb.sources.tables import Tables
from foodweb.streaming.sinks import BatchTable


def records_source(base_dir: str) -> str:
    """The path pattern of the records table for a file stream (a file or a folder of files)."""
    return f"{base_dir.rstrip('/')}/interaction_records.parque[t]"


def record_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INTERACTION_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, name: str, checkpoint: str):
    query = writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---- edge intake ---------------------------------------------------------------------------
def run_edge_intake(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None) -> str:
    """Append oriented edges of first-seen feeding interactions to a Parquet table; returns its path.

    Non-feeding rows are dropped before deduplication so that the state only holds feeding tuples.
    """
    stream = record_stream(spark, source, files_per_trigger)
    feeding = stream.where(is_feeding()).select(*INTERACTION_FIELDS).dropDuplicates(list(INTERACTION_FIELDS))
    edges = E.orient(feeding)
    out = f"{work}/edges"
    _run(edges.writeStream.format("parquet").option("path", out).outputMode("append"), "edges", work)
    return out


def streaming_edge_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oriented edges of the records read as a stream, each distinct interaction once."""
    out = run_edge_intake(spark, records_source(base_dir), fresh_dir(spark, "edge-intake"))
    return spark.read.parquet(out)


# ---- daily feeding counts -------------------------------------------------------------------
def _day(column="last_seen_at"):
    return C.utc_date(column)


def run_daily_feeding_counts(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None):
    """Per UTC day: rows and feeding rows (state per day, update mode) and distinct record ids."""
    stream = record_stream(spark, source, files_per_trigger).withColumn("day", _day())
    counts = stream.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(is_feeding().cast("long")).alias("n_feeding")
    )
    table = BatchTable(spark, f"{work}/day_counts")
    _run(counts.writeStream.outputMode("update").foreachBatch(lambda df, i: table.write(df, i)), "day_counts", work)
    ids = stream.select("day", "record_id").dropDuplicates(["day", "record_id"])
    _run(ids.writeStream.format("parquet").option("path", f"{work}/day_records").outputMode("append"),
         "day_records", work)
    return daily_feeding_counts_result(spark, work)


def daily_feeding_counts_result(spark: SparkSession, work: str) -> DataFrame:
    counts = BatchTable(spark, f"{work}/day_counts").latest(["day"])
    records = spark.read.parquet(f"{work}/day_records").groupBy("day").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(records, "day").select("day", "n_rows", "n_feeding", "n_records")


def streaming_daily_feeding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows, feeding rows and distinct records per harvest day, late rows in their own day."""
    return run_daily_feeding_counts(spark, records_source(base_dir), fresh_dir(spark, "daily-feeding"))


# ---- unmatched prey per day -----------------------------------------------------------------
def prey_term(frame: DataFrame) -> DataFrame:
    forward = F.col("interaction_type").isin(*rules.FORWARD_LABELS)
    return frame.select(
        "*",
        F.when(forward, F.col("target_id")).otherwise(F.col("source_id")).alias("_prey_id"),
        F.when(forward, F.col("target_name")).otherwise(F.col("source_name")).alias("_prey_name"),
    )


def with_resolvable_flag(frame: DataFrame, links: DataFrame, cache: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Adds `_resolves`: whether the (id, name) term has any dictionary entry.

    A term resolves when its id has valid links, or else when its name has; so it resolves exactly when
    its id or its name appears among valid links. Both lookups are static tables joined to the stream.
    """
    good = R.valid_links(links, cache)
    ids = good.where(F.col("provided_id").isNotNull()).select(F.col("provided_id").alias(id_col)).distinct() \
        .withColumn("_by_id", F.lit(True))
    names = good.select(F.col("provided_name").alias(name_col)).distinct().withColumn("_by_name", F.lit(True))
    joined = frame.join(ids, id_col, "left").join(names, name_col, "left")
    return joined.withColumn("_resolves", F.coalesce("_by_id", "_by_name", F.lit(False))).drop("_by_id", "_by_name")


def run_unmatched_prey_counts(spark: SparkSession, source: str, tables: Tables, work: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Count feeding rows per day and prey term in each micro-batch, then look the terms up: a prey on very many
    records reaches the lookup as one row per day. Counts of the batches add up."""
    stream = prey_term(record_stream(spark, source, files_per_trigger).where(is_feeding()))
    table = BatchTable(spark, f"{work}/unmatched", "day date, n_feeding long, n_unresolved long")

    def add(batch: DataFrame, batch_id: int) -> None:
        terms = batch.groupBy("day", "_prey_id", "_prey_name").agg(F.count(F.lit(1)).alias("n"))
        flagged = with_resolvable_flag(terms, tables.taxon_links, tables.taxon_cache, "_prey_id", "_prey_name")
        table.write(flagged.groupBy("day").agg(
            F.sum("n").alias("n_feeding"), F.sum(F.when(F.col("_resolves"), 0).otherwise(F.col("n"))).alias("n_unresolved")), batch_id)

    _run(stream.select(_day().alias("day"), "_prey_id", "_prey_name").writeStream.foreachBatch(add), "unmatched", work)
    return table.read().groupBy("day").agg(F.sum("n_feeding").alias("n_feeding"), F.sum("n_unresolved").alias("n_unresolved"))


def streaming_unmatched_prey_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeding rows per harvest day, and those whose prey term resolves to no dictionary entry."""
    return run_unmatched_prey_counts(spark, records_source(base_dir), Tables(spark, base_dir),
                                     fresh_dir(spark, "unmatched-daily"))


# ---- dataset activity -----------------------------------------------------------------------
def run_dataset_activity(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows per (dataset, month) and, per record, its earliest harvest time per dataset (both in state)."""
    stream = record_stream(spark, source, files_per_trigger)
    month = C.utc_month("last_seen_at").alias("month")
    rows = stream.groupBy("dataset_id", month).agg(F.count(F.lit(1)).alias("n_rows"))
    rows_table = BatchTable(spark, f"{work}/rows")
    _run(rows.writeStream.outputMode("update").foreachBatch(lambda df, i: rows_table.write(df, i)), "rows", work)
    firsts = stream.groupBy("record_id", "dataset_id").agg(F.min("last_seen_at").alias("first_seen"))
    firsts_table = BatchTable(spark, f"{work}/firsts")
    _run(firsts.writeStream.outputMode("update").foreachBatch(lambda df, i: firsts_table.write(df, i)), "firsts", work)
    return dataset_activity_result(spark, work)


def dataset_activity_result(spark: SparkSession, work: str) -> DataFrame:
    rows = BatchTable(spark, f"{work}/rows").latest(["dataset_id", "month"])
    firsts = BatchTable(spark, f"{work}/firsts").latest(["record_id", "dataset_id"])
    earliest = firsts.groupBy("record_id").agg(F.min("first_seen").alias("first_seen"))
    new = firsts.join(earliest, ["record_id", "first_seen"]).select(
        "dataset_id", C.utc_month("first_seen").alias("month"), "record_id"
    ).distinct().groupBy("dataset_id", "month").agg(F.count(F.lit(1)).alias("n_new_records"))
    return rows.join(new, ["dataset_id", "month"], "left").select(
        "dataset_id", "month", "n_rows", F.coalesce("n_new_records", F.lit(0)).cast("long").alias("n_new_records")
    )


def streaming_dataset_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows and first-seen records per dataset and harvest month."""
    return run_dataset_activity(spark, records_source(base_dir), fresh_dir(spark, "dataset-activity"))


# ---- breadth kept current -------------------------------------------------------------------
BREADTH_SCHEMA = "pred_id string, pred_name string, n_ranks long, n_ranks_total long"


def run_breadth_by_order(spark: SparkSession, source: str, tables: Tables, work: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep order breadth current from what each batch adds: rank names of predators, and winners of prey terms.

    The stream deduplicates provided (predator, prey) terms of feeding interactions in its state. All predators of a
    prey term bring the same votes, so the dictionary alone decides which name wins: a batch settles the vote of the
    terms in it, and no later batch can change that. Earlier pairs are never read again. The breadth table is
    written anew from the distinct rank names of each predator, which stop growing with the records.
    """
    stream = record_stream(spark, source, files_per_trigger)
    feeding = stream.where(is_feeding()).select(*INTERACTION_FIELDS)
    pairs = E.orient(feeding).dropDuplicates(["pred_id", "pred_name", "prey_id", "prey_name"])
    eaten = BatchTable(spark, f"{work}/eaten", "pred_id string, pred_name string, rank_name string")
    winners = BatchTable(spark, f"{work}/winners", "rank_name string")
    breadth_table = BatchTable(spark, f"{work}/breadth", BREADTH_SCHEMA)
    dictionary = DietPlan(tables, stage_dir=f"{work}/stages/dictionary-{uuid.uuid4().hex[:12]}")
    maps = tuple(dictionary.staged(links, f"links_{at}") for at, links in enumerate(dictionary.link_maps))

    def update(batch: DataFrame, batch_id: int) -> None:
        if breadth_table.committed(batch_id):
            return
        # A stopped attempt leaves its folder behind.
        plan = DietPlan(tables, stage_dir=f"{work}/stages/{batch_id}-{uuid.uuid4().hex[:12]}", link_maps=maps)
        plan.edges = plan.record_edges = batch
        ranks = plan.rank_pass("order")
        known = eaten.read().select("pred_id", "pred_name", "rank_name")
        eaten.write(ranks.votable.select(*known.columns).distinct().join(known, known.columns, "left_anti"), batch_id)
        known = winners.read().select("rank_name")
        winners.write(ranks.majority.join(known, "rank_name", "left_anti"), batch_id)
        names = winners.read().select("rank_name").distinct()
        counts = eaten.read().join(names, "rank_name", "left_semi").groupBy("pred_id", "pred_name").agg(F.countDistinct("rank_name").alias("n_ranks"))
        breadth_table.write(counts.withColumn("n_ranks_total", names.select(F.count(F.lit(1))).scalar()), batch_id)

    _run(pairs.writeStream.outputMode("append").foreachBatch(update), "breadth", work)
    return breadth_snapshot(spark, work)


def breadth_snapshot(spark: SparkSession, work: str) -> DataFrame:
    table = BatchTable(spark, f"{work}/breadth", BREADTH_SCHEMA)
    paths = table.paths()
    if not paths:
        return spark.createDataFrame([], BREADTH_SCHEMA)
    return spark.read.parquet(paths[-1])


def streaming_breadth_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order diet breadth of fish predators, kept current as records stream in."""
    return run_breadth_by_order(spark, records_source(base_dir), Tables(spark, base_dir), fresh_dir(spark, "breadth-stream"))
