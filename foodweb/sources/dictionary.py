"""The lookup dictionary, prepared once and stored in buckets by term, so that later runs resolve terms without shuffling it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.operators import resolve as R
from foodweb.session import fresh_dir
from foodweb.sources.tables import Tables

SCHEMA = ("lookup_by string, term string, resolved_id string, resolved_name string, resolved_rank string, "
          "path_ids string, path_names string, path_ranks string")


def lookup_rows(links: DataFrame, cache: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> DataFrame:
    """Every provided id and every provided name with the entries that it stands for, at most `cap` each."""
    by_id, by_name = R.link_maps(links, cache, cap)
    rows = by_id.select(F.lit("id").alias("lookup_by"), F.col("term_id").alias("term"), "resolved_id").unionByName(
        by_name.where(F.col("term_name").isNotNull()).select(F.lit("name").alias("lookup_by"), F.col("term_name").alias("term"), "resolved_id"))
    return rows.join(R.cache_entries(cache), "resolved_id").select(*(field.split()[0] for field in SCHEMA.split(", ")))


class StoredDictionary:
    """A lookup table in a shared folder. Its path, which also tells the number of buckets, is all that a later run needs."""

    def __init__(self, spark: SparkSession, path: str):
        """Open the table that `write` has stored under `path`."""
        self.path, name = path, f"lookup_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet CLUSTERED BY (term) SORTED BY (term) INTO {int(path.rsplit('-', 1)[1])} BUCKETS "
                  "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'")
        self.rows = spark.table(name)

    @classmethod
    def write(cls, spark: SparkSession, rows: DataFrame, root: str, buckets: int = 32) -> "StoredDictionary":
        """Store `rows` in a new folder below `root`. Each bucket is one file, written by one task."""
        path, name = f"{root}/{uuid.uuid4().hex[:12]}-{buckets}", f"lookup_{uuid.uuid4().hex[:12]}"
        rows.repartition(buckets, "term").write.format("parquet").bucketBy(buckets, "term").sortBy("term").option("path", path).saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")  # only the session's name for it: the files stay, as the table's folder was given
        return cls(spark, path)

    @property
    def link_maps(self) -> tuple[DataFrame, DataFrame]:
        """The two maps that a diet plan looks terms up in: by provided id and by provided name."""
        return tuple(self.rows.where(F.col("lookup_by") == kind).select(F.col("term").alias(f"term_{kind}"), "resolved_id") for kind in ("id", "name"))


def lookup_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the lookup table of the whole term map and term cache, and read it back."""
    tables = Tables(spark, base_dir)
    return StoredDictionary.write(spark, lookup_rows(tables.taxon_links, tables.taxon_cache), fresh_dir(spark, "dictionary")).rows
