"""Intermediate tables in the shared checkpoint folder: written once, then read by every later step."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodweb.session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet into a new shared folder and return it as read from there.

    This cuts the lineage, fixes values that depend on the partition a row was in, and leaves nothing to
    recompute when an executor is lost. The folder belongs to the checkpoint folder's clean-up.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Add a key that is each row's own and stays the same however often the rows are read: its file and its place there.

    A table that isn't read from files is written first.
    """
    def keyed(table: DataFrame) -> DataFrame:
        place = table.metadataColumn("_metadata")
        return table.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")))

    try:
        return keyed(df)
    except AnalysisException:
        return keyed(staged(df, "rows"))
