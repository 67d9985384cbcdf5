"""Tables maintained batch by batch: the distinct-interactions table, latest deliveries, the diet matrix.

Every store commits its batches by id (see `foodweb.streaming.sinks`): applying a batch that is already
committed does nothing, and a stopped run resumes with the first batch not yet committed. A batch rewrites only
those parts of the interaction and delivery tables that its keys fall in. How they merge (min, max, distinct,
max of a struct) does not depend on how rows are split into batches or ordered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from foodweb import rules
from foodweb.functions import columns as C
from foodweb.operators import edges as E
from foodweb.operators import quality as Q
from foodweb.operators import resolve as R
from foodweb.plans.diet import PRED, PREY, TERM, DietPlan
from foodweb.schemas import INTERACTION_FIELDS
from foodweb.session import fresh_dir
from foodweb.sources.tables import Tables
from foodweb.streaming.sinks import MergedTable


def month_index(column="last_seen_at"):
    """Batch id of a row: its UTC harvest month as year * 100 + month."""
    day = C.utc_date(column)
    return (F.year(day) * 100 + F.month(day)).cast("long")


def year_index(column="last_seen_at"):
    """Batch id of a row: its UTC harvest year."""
    return F.year(C.utc_date(column)).cast("long")


def batch_contents(records: DataFrame, index=None) -> list[tuple[int, int]]:
    """The batches in the records, in order (a few dozen), each with a hash of its rows.

    The hash changes when rows arrive for a period that was applied before, so such a batch is applied again.
    """
    index = month_index() if index is None else index
    rows = F.sum(F.xxhash64("record_id", "last_seen_at", *INTERACTION_FIELDS).cast("decimal(38,0)"))
    found = records.groupBy(index.alias("batch")).agg(F.count(F.lit(1)).alias("n"), rows.alias("rows"))
    return [tuple(r) for r in found.select("batch", F.xxhash64("batch", "n", "rows")).orderBy("batch").collect()]


# ---- distinct interactions ------------------------------------------------------------------
def _seen(rows: DataFrame, part: str) -> DataFrame:
    return rows.groupBy(part, *INTERACTION_FIELDS, "record_id").agg(F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))


def interaction_store(spark: SparkSession, root: str) -> MergedTable:
    """Harvest times of each record of each distinct interaction; all records of an interaction are in one part."""
    return MergedTable(spark, root, INTERACTION_FIELDS, _seen)


def upsert_interactions(store: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of records into the distinct-interactions store."""
    store.write(batch.select(*INTERACTION_FIELDS, "record_id", F.col("last_seen_at").alias("first_seen_at"), "last_seen_at"), batch_id)


def interaction_table(store: MergedTable) -> DataFrame:
    """The distinct-interactions table as of the committed batches."""
    return store.read().groupBy(*INTERACTION_FIELDS).agg(
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_records"),
    )


def run_interaction_upsert(spark: SparkSession, records: DataFrame, root: str, index=None) -> DataFrame:
    """Merge the records batch by batch (harvest year by default), skipping batches whose rows are all merged already.

    A batch that has gained rows is merged again as a whole, which changes nothing for the rows merged before.
    """
    store = interaction_store(spark, root)
    index = year_index() if index is None else index
    for batch, content in batch_contents(records, index):
        if not store.committed(content):
            upsert_interactions(store, records.where(index.eqNullSafe(F.lit(batch))), content)
    return interaction_table(store)


def interaction_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct interactions with first and last harvest time and record count, merged year by year."""
    records = Tables(spark, base_dir).interaction_records
    return run_interaction_upsert(spark, records, fresh_dir(spark, "interaction-upsert"))


# ---- latest deliveries ----------------------------------------------------------------------
def delivery_store(spark: SparkSession, root: str) -> MergedTable:
    """The latest delivery of each record and the number of its deliveries."""
    newest = lambda rows, part: rows.groupBy(part, "record_id").agg(F.max("latest").alias("latest"), F.sum("n_deliveries").alias("n_deliveries"))
    return MergedTable(spark, root, ("record_id",), newest)


def merge_deliveries(store: MergedTable, batch: DataFrame, batch_id: int) -> None:
    store.write(batch.select("record_id", F.struct("last_seen_at", *Q.LATEST_FIELDS).alias("latest"), F.lit(1).cast("long").alias("n_deliveries")), batch_id)


def latest_table(store: MergedTable) -> DataFrame:
    return store.read().select("record_id", *[F.col(f"latest.{c}").alias(c) for c in Q.LATEST_FIELDS],
                               F.col("latest.last_seen_at").alias("last_seen_at"), "n_deliveries")


# ---- diet matrix, month by month ------------------------------------------------------------
LINK = ("id", "name", "resolved_id")
LINK_SCHEMA = "id int, name string, resolved_id string, turn int"


class MatrixBuilder:
    """Keeps the diet matrix current as monthly batches of records arrive.

    Each month has a turn, and is stored as the changes that it brings to its predators: by how many the prey entries in
    each category grow or shrink. They shrink when an entry becomes ambiguous, because a month reaches a namesake in the same
    scheme. The matrix after any month is the sum of the changes up to it, so no month reads or rewrites predators it doesn't
    touch. Months that wait together share one pass over their records and links, and are committed by one row of the log each.
    """

    LOG_SCHEMA = "turn int, month long, content long, path string"

    def __init__(self, spark: SparkSession, tables: Tables, root: str):
        self.spark, self.tables, self.root = spark, tables, root
        try:
            self._log = [tuple(row) for row in spark.read.schema(self.LOG_SCHEMA).json(f"{root}/_months").orderBy("turn").collect()]
        except AnalysisException:
            self._log = []

    def months(self) -> list[int]:
        """The months applied so far, in order of their turns; one that gained rows later is listed again."""
        return [month for _, month, _, _ in self._log]

    def _paths(self, kind: str) -> list[str]:
        return [f"{path}/{kind}" for path in dict.fromkeys(path for *_, path in self._log)]

    def _links(self, plan: DietPlan, records: DataFrame) -> DataFrame:
        """Prey entries of each predator, with the first turn that reaches them."""
        edges = plan.record_edges = E.orient(records, keep=["turn"])
        preds = plan.fish_links.select(*TERM, C.strip_code_prefix("resolved_id").alias("id"), F.col("resolved_name").alias("name"))
        pairs = R.join_on_terms(edges, preds, PRED, TERM).groupBy("id", "name", *PREY).agg(F.min("turn").alias("turn"))
        pairs = plan.staged(pairs, "pairs")
        plan.prey_terms = pairs.select(F.col("prey_id").alias("term_id"), F.col("prey_name").alias("term_name")).distinct()
        return R.join_on_terms(pairs, plan.prey_links, PREY, TERM).groupBy(*LINK).agg(F.min("turn").alias("turn"))

    def _changes(self, links: DataFrame, entries: DataFrame) -> DataFrame:
        """What each turn adds to the prey entries of a predator, in all and by category."""
        group = ("resolved_name", "scheme")
        reached = links.groupBy("resolved_id").agg(F.min("turn").alias("turn")).join(entries.select("resolved_id", "resolved_name"), "resolved_id")
        reached = reached.withColumn("scheme", C.id_scheme("resolved_id"))
        order = Window.partitionBy(*group).orderBy("turn", "resolved_id")
        second = reached.withColumn("_rn", F.row_number().over(order)).where("_rn = 2").select(*group, F.col("turn").alias("until"))
        until = R.join_on_terms(reached.select("resolved_id", *group), second, group).select("resolved_id", "until")
        counted = links.where("id IS NOT NULL").join(until, "resolved_id", "left").where("until IS NULL OR turn < until")
        step = lambda turn, sign: F.struct(F.col(turn).alias("turn"), F.lit(sign).alias("sign"))
        steps = F.explode(F.array(step("turn", 1), step("until", -1))).alias("step")
        rows = counted.select(*LINK, steps).select(*LINK, "step.*").where(F.col("turn") >= len(self._log))
        sums = [F.sum(F.col("sign") * F.col(n)).cast("int").alias(n) for n in rules.CATEGORY_NAMES]
        return rows.join(entries, "resolved_id").groupBy("turn", "id", "name").agg(F.sum("sign").cast("int").alias("n_entries"), *sums)

    def apply(self, records: DataFrame, batches: list[tuple[int, int]]) -> None:
        """Add months of records, given with a hash of their rows; those whose rows are all in already change nothing."""
        known = {(month, content) for _, month, content, _ in self._log}
        waiting = [batch for batch in batches if batch not in known]
        if not waiting:
            return
        first = len(self._log)
        path = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        plan = DietPlan(self.tables, stage_dir=f"{path}/stages")
        plan.link_maps = tuple(plan.staged(links, f"links_{i}") for i, links in enumerate(plan.link_maps))
        entries = plan.staged(plan.entry_flags.join(plan.entries.select("resolved_id", "resolved_name"), "resolved_id"), "entries")
        turns = F.create_map(*(F.lit(value) for turn, (month, _) in enumerate(waiting, first) for value in (month, turn)))
        months = [month for month, _ in waiting]
        rows = records.where(month_range(min(months), max(months))).withColumn("turn", turns[month_index()]).where("turn IS NOT NULL")
        links, stored = self._links(plan, rows), self._paths("links")
        if stored:
            links = R.join_on_terms(links, self.spark.read.schema(LINK_SCHEMA).parquet(*stored), LINK, how="left_anti")
        links.write.parquet(f"{path}/links")
        links = self.spark.read.schema(LINK_SCHEMA).parquet(*stored, f"{path}/links")
        self._changes(links, entries).write.parquet(f"{path}/changes")
        commits = [(turn, month, content, path) for turn, (month, content) in enumerate(waiting, first)]
        self.spark.createDataFrame(commits, self.LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_months")
        self._log += commits

    def current(self, turns: int | None = None) -> DataFrame:
        """The matrix after all months applied so far, or after the first `turns` of them."""
        names = list(rules.CATEGORY_NAMES)
        changes = self.spark.read.parquet(*self._paths("changes"))
        if turns is not None:
            changes = changes.where(F.col("turn") < turns)
        sums = changes.groupBy("id", "name").agg(F.sum("n_entries").alias("n_entries"), *(F.sum(n).alias(n) for n in names)).where("n_entries > 0")
        flags = sums.select("id", "name", *((F.col(n) > 0).cast("int").alias(n) for n in names))
        return flags.select("*", F.lit(len(names)).alias("Categories_total"), sum((F.col(n) for n in names), F.lit(0)).cast("int").alias("Categories_matched"))


def month_range(first: int, last: int):
    """Rows of the harvest months from `first` to `last`, as a range on last_seen_at so that the scan can skip row groups."""
    year, month = divmod(int(last), 100)
    start = f"{first // 100:04d}-{first % 100:02d}-01 00:00:00"
    end = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01 00:00:00"
    seen = F.col("last_seen_at")
    return (seen >= C.utc_instant(start)) & (seen < C.utc_instant(end))


def run_incremental_matrix(spark: SparkSession, tables: Tables, root: str, records: DataFrame | None = None) -> DataFrame:
    """Apply every month with rows that are not yet in the store under `root`; returns the stored matrix."""
    records = tables.interaction_records if records is None else records
    builder = MatrixBuilder(spark, tables, root)
    builder.apply(records, batch_contents(records))
    return builder.current()


def incremental_category_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The diet matrix rebuilt month by month of harvest time, touching only affected predators."""
    tables = Tables(spark, base_dir)
    return run_incremental_matrix(spark, tables, fresh_dir(spark, "incremental-matrix")).orderBy("id", "name")
