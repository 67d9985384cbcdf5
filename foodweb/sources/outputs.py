"""Job outputs: Parquet tables and tab-separated reports under one root folder.

Every write goes to a new folder and is then committed as one row of an append-only log (JSON files under
`<root>/_log`). Readers resolve a name to its latest commit, so a rerun replaces what readers see while
the earlier files stay untouched; a write that stopped halfway is never committed and never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "run_id string, name string, format string, path string, committed_at timestamp"


def write_tsv(frame: DataFrame, path: str, header: bool = False, order=None, single_file: bool = False,
              compression: str | None = None) -> None:
    """Tab-separated text without quoting: empty strings and NULLs both become empty fields.

    With `order`, rows are sorted across all part files: reading these by name gives the rows in order, however many
    there are. With `single_file`, the sorted rows go to one file (only for short lists that don't grow with the records).
    """
    if single_file:
        out = frame.repartition(1)
        out = out.sortWithinPartitions(*order) if order else out
    else:
        out = frame.orderBy(*order) if order else frame
    writer = (
        out.write.option("sep", "\t").option("header", str(header).lower()).option("quote", "")
        .option("escape", "").option("emptyValue", "").option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


class OutputStore:
    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
        self._log_rows = None

    @property
    def stage_dir(self) -> str:
        return f"{self.root}/_stages/{self.run_id}-{uuid.uuid4().hex[:8]}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _rows(self):
        if self._log_rows is None:
            self._log_rows = [r.asDict() for r in self.log().collect()]
        return self._log_rows

    def _commit(self, name: str, fmt: str, path: str) -> None:
        row = {"run_id": self.run_id, "name": name, "format": fmt, "path": path,
               "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")
        self._rows().append(row)

    def committed(self, name: str) -> bool:
        """Whether this run has committed `name`."""
        return any(r["name"] == name and r["run_id"] == self.run_id for r in self._rows())

    def path(self, name: str, own: bool = False) -> str | None:
        """Where `name` was written last, by any run or by this one."""
        rows = [r for r in self._rows() if r["name"] == name and (not own or r["run_id"] == self.run_id)]
        return max(rows, key=lambda r: r["committed_at"])["path"] if rows else None

    def _new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.run_id}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, frame: DataFrame) -> str:
        path = self._new_path(name)
        frame.write.parquet(path)
        self._commit(name, "parquet", path)
        return path

    def write_tsv(self, name: str, frame: DataFrame, **options) -> str:
        path = self._new_path(name)
        write_tsv(frame, path, **options)
        self._commit(name, "tsv", path)
        return path

    def mark(self, name: str) -> None:
        """Commit a step marker that carries no data."""
        self._commit(name, "marker", "")

    def read(self, name: str, own: bool = False) -> DataFrame:
        return self.spark.read.parquet(self.path(name, own))

    def manifest(self) -> DataFrame:
        """The outputs of this run, one row per name."""
        rows = [r for r in self._rows() if r["run_id"] == self.run_id]
        return self.spark.createDataFrame(rows, LOG_SCHEMA) if rows else self.spark.createDataFrame([], LOG_SCHEMA)
