"""Readers for the study's tables and for tab-separated exports.

Parquet tables are read with their declared schema so that column pruning and filter pushdown reach the
scan. TSV files are read without quote handling: a leading double quote is data, not a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodweb import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the study's tables under `base_dir`, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_tsv(spark: SparkSession, path: str, columns, header: bool = False) -> DataFrame:
    """Headerless (or headed) tab-separated text, gzipped or not; every column a nullable string.

    An empty field is NULL. Files are bound by position to `columns`.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", str(header).lower())
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_tsv_header(spark: SparkSession, path: str, columns) -> DataFrame:
    """Tab-separated text with a header row, columns picked by header name."""
    frame = (
        spark.read.option("sep", "\t").option("header", "true").option("quote", "").option("escape", "")
        .option("inferSchema", "false").csv(path)
    )
    return frame.select(*columns)


class Tables:
    """The input tables of one study folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


#: Where a wide interaction export has the fields of an interaction, counted from 1.
EXPORT_POSITIONS = {"source_id": 2, "source_name": 3, "interaction_type": 13, "target_id": 15, "target_name": 16}


def read_export(spark: SparkSession, path: str, positions: dict[str, int] | None = None) -> DataFrame:
    """Fields of a headerless tab-separated export, picked by position; fields after the last one are not parsed."""
    positions = positions or EXPORT_POSITIONS
    wide = read_tsv(spark, path, [f"field_{i}" for i in range(1, max(positions.values()) + 1)])
    return wide.select(*[F.col(f"field_{at}").alias(name) for name, at in positions.items()])


class TextTables:
    """The inputs of a study as headerless tab-separated text, gzipped or not; an empty field is NULL.

    The dictionaries have the fields of `taxon_links` and `taxon_cache` in their declared order. Gzipped files
    can't be split, so a large export should come as a folder of many files.
    """

    def __init__(self, spark: SparkSession, interactions: str, links: str, cache: str, positions: dict[str, int] | None = None):
        self.spark = spark
        self.interaction_records = read_export(spark, interactions, positions)
        self.taxon_links = read_tsv(spark, links, schemas.TAXON_LINKS.names)
        self.taxon_cache = read_tsv(spark, cache, schemas.TAXON_CACHE.names)
