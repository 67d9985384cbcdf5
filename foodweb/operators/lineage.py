"""Work on the term cache: split lineages, species codes, category flags and lineage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C

LINEAGE_COLUMNS = ("id", "name", "rank", "path_ids", "path_names", "path_ranks")


def distinct_entries(cache: DataFrame) -> DataFrame:
    """One cache row per id (rows with equal id are copies), only the lineage columns."""
    return cache.select(*LINEAGE_COLUMNS).dropDuplicates(["id"])


def term_cache_lineages(cache: DataFrame) -> DataFrame:
    """The three pipe-delimited lineages as arrays, with the number of levels."""
    split = distinct_entries(cache).select(
        "id", "name", "rank",
        C.split_path("path_ids").alias("path_ids"),
        C.split_path("path_names").alias("path_names"),
        C.split_path("path_ranks").alias("path_ranks"),
    )
    return split.withColumn("n_levels", F.size("path_names").cast("int"))


def predator_species_codes(cache: DataFrame, prefix: str = rules.SPECIES_CODE_PREFIX) -> DataFrame:
    """Species codes of fish-namespace ids; `valid` is false when the code is not a 32-bit integer."""
    ids = cache.select("id").where(F.col("id").startswith(prefix)).distinct()
    return ids.select("id", C.species_code("id", prefix).alias("species_code")).withColumn(
        "valid", F.col("species_code").isNotNull()
    )


def prey_category_flags(cache: DataFrame, categories=rules.DIET_CATEGORIES) -> DataFrame:
    """The 0/1 diet-category flags of every dictionary entry."""
    entries = distinct_entries(cache).select("id", C.split_path("path_names").alias("_names"))
    return entries.select("id", *C.category_flags("_names", categories))


DEFECTS = ("length_mismatch", "order_without_id", "order_without_name", "tail_mismatch")


def cache_lineage_defects(cache: DataFrame, rank: str = "order") -> DataFrame:
    """Entries whose three lineages disagree in length, do not end in the entry, or lack an order id or name."""
    split = distinct_entries(cache).select(
        "id", "name",
        C.split_path("path_ids").alias("ids"),
        C.split_path("path_names").alias("names"),
        C.split_path("path_ranks").alias("ranks"),
    )
    zipped = F.arrays_zip("ranks", "ids", "names")

    def blank(value):
        return value.isNull() | (value == "")

    conditions = {
        "length_mismatch": (F.size("ids") != F.size("names")) | (F.size("names") != F.size("ranks")),
        "order_without_id": F.exists(zipped, lambda z: (z["ranks"] == rank) & blank(z["ids"])),
        "order_without_name": F.exists(zipped, lambda z: (z["ranks"] == rank) & blank(z["names"])),
        "tail_mismatch": ~F.element_at("names", -1).eqNullSafe(F.col("name"))
        | ~F.element_at("ids", -1).eqNullSafe(F.col("id")),
    }
    defects = F.array_compact(F.array(*[F.when(conditions[d], F.lit(d)) for d in DEFECTS]))
    return split.select("id", defects.alias("defects")).where(F.size("defects") > 0)
