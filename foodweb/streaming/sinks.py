"""An idempotent table of micro-batch outputs, for `foreachBatch` sinks.

Spark may hand the same batch id to `foreachBatch` again after a failure. Each call writes its rows into
a fresh attempt folder and then appends one commit row (batch id, path) to a log; a batch id already in
the log is skipped. Readers only see committed attempts, so a half-written attempt is never read and
nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch_id long, path string"


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: dict[int, str] | None = None

    def _commit_map(self) -> dict[int, str]:
        """Committed batch ids and paths, read from the log once and then kept up to date by `write`."""
        if self._known is None:
            rows = self.commits().groupBy("batch_id").agg(F.min("path").alias("path")).collect()
            self._known = {int(r.batch_id): r.path for r in rows}
        return self._known

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._log)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self, batch_id: int) -> bool:
        return int(batch_id) in self._commit_map()

    def write(self, frame: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        path = f"{self.root}/data/batch_id={batch_id}/attempt-{uuid.uuid4().hex[:12]}"
        frame.write.parquet(path)
        self.commit(batch_id, path)

    def commit(self, batch_id: int, path: str) -> None:
        """Record a folder written by the caller as the output of `batch_id`."""
        if self.committed(batch_id):
            return
        self.spark.createDataFrame([(int(batch_id), path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log)
        self._commit_map()[int(batch_id)] = path

    def paths(self) -> list[str]:
        """One committed path per batch id (the first commit wins), in batch order."""
        known = self._commit_map()
        return [known[b] for b in sorted(known)]

    def read(self) -> DataFrame:
        """All committed rows, with the batch id they came from."""
        paths = self.paths()
        if not paths:
            if self.schema is None:
                raise ValueError(f"no committed batches under {self.root}")
            return self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(None).cast("long"))
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths).drop("attempt")

    def latest(self, key) -> DataFrame:
        """Per key, the row of the highest batch id (the state after the last update of that key)."""
        rows = self.read()
        best = rows.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(best, [*key, "batch_id"]).drop("batch_id")


class MergedTable:
    """A table with one row per key that batches are merged into, in parts by the hash of the key.

    A batch reads and rewrites only the parts that its keys fall in. The new parts are then committed as one row of a
    log, which tells readers where the newest version of each part lies; a batch id that is in the log changes nothing.
    `merge` reduces rows, old and new together, to those of the table. It must also group by the column it is given, the part:
    rows are dealt by part already, so that they are shuffled once. One batch may be merged at a time.
    """

    LOG_SCHEMA = "version long, batch_id long, path string, parts array<int>"

    def __init__(self, spark: SparkSession, root: str, key: tuple[str, ...], merge: Callable[[DataFrame, str], DataFrame], parts: int = 32):
        self.spark, self.root, self.key, self.merge, self.parts = spark, root.rstrip("/"), key, merge, parts
        try:
            self._log = [tuple(row) for row in spark.read.schema(self.LOG_SCHEMA).json(f"{self.root}/_merged").orderBy("version").collect()]
        except AnalysisException:
            self._log = []

    def committed(self, batch_id: int) -> bool:
        return any(known == batch_id for _, known, _, _ in self._log)

    def part_paths(self) -> dict[int, str]:
        """Where the newest version of each part lies."""
        return {part: f"{path}/_part={part}" for _, _, path, parts in self._log for part in parts}

    @property
    def _part(self):
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int").alias("_part")

    def merged(self, rows: DataFrame) -> DataFrame:
        """The rows of the table that `rows` give, with their part in `_part`."""
        return self.merge(rows.select("*", self._part).repartition("_part"), "_part")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Merge `rows`, which have the columns of the table and may repeat keys, as batch `batch_id`."""
        if self.committed(batch_id):
            return
        touched = [row[0] for row in rows.select(self._part).distinct().collect()]  # no more than there are parts
        stored = [path for at, path in self.part_paths().items() if at in touched]
        if stored:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(*stored))
        path = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        self.merged(rows).write.partitionBy("_part").parquet(path)
        commit = (len(self._log), batch_id, path, touched)
        self.spark.createDataFrame([commit], self.LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_merged")
        self._log.append(commit)

    def read(self) -> DataFrame:
        paths = self.part_paths().values()
        if not paths:
            raise ValueError(f"nothing was merged under {self.root}")
        return self.spark.read.parquet(*paths)
