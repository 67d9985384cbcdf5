"""Name cleaning: correction table, stop words, white space, and what cleaning would gain."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C
from foodweb.operators import resolve as R

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[^{_SPACE}]+")
_YEAR = re.compile(r"[0-9]{4}[)\]]?")


def correct_names(terms: DataFrame, corrections: DataFrame) -> DataFrame:
    """Terms whose name equals a correction-table name exactly, with the corrected name."""
    table = corrections.select(F.col("name").alias("term_name"), "corrected_name").dropDuplicates(["term_name"])
    return terms.join(table, "term_name").select("term_id", "term_name", "corrected_name")


def drop_stopwords(names: DataFrame, stopwords: DataFrame, column: str = "name", out: str = "stripped_name") -> DataFrame:
    """Remove tokens (split on every U+0020) that equal a stop word; rejoin with single spaces.

    Each distinct name is exploded into positioned tokens, stop words are removed by an anti-join, and
    the kept tokens are put back in order per name. A name whose tokens are all stop words becomes ''.
    """
    distinct = names.select(column).where(F.col(column).isNotNull()).distinct()
    tokens = distinct.select(column, F.posexplode(F.split(F.col(column), " ", -1)).alias("_pos", "_tok"))
    words = stopwords.select(F.col("word").alias("_tok")).distinct()
    kept = tokens.join(words, "_tok", "left_anti")
    rebuilt = kept.groupBy(column).agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_parts"))
    rebuilt = rebuilt.select(column, F.array_join(F.transform("_parts", lambda p: p["_tok"]), " ").alias(out))
    return distinct.join(rebuilt, column, "left").select(column, F.coalesce(out, F.lit("")).alias(out))


def strip_stopwords(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Provided names that change when stop words are removed, with the stripped name."""
    names = records.select(F.col("source_name").alias("name")).unionByName(
        records.select(F.col("target_name").alias("name"))
    )
    stripped = drop_stopwords(names, stopwords)
    return stripped.where(F.col("stripped_name") != F.col("name"))


def clean_names(names: DataFrame, stopwords: DataFrame, corrections: DataFrame, column: str = "prey_name") -> DataFrame:
    """`column` plus `clean_name`: white space squashed, stop words dropped, then the correction applied."""
    squashed = names.select(column).distinct().withColumn("_squashed", C.squash_whitespace(column))
    stripped = drop_stopwords(squashed, stopwords, column="_squashed", out="_stripped")
    fixes = corrections.select(F.col("name").alias("_stripped"), "corrected_name").dropDuplicates(["_stripped"])
    cleaned = stripped.join(fixes, "_stripped", "left").select(
        "_squashed", F.coalesce("corrected_name", "_stripped").alias("clean_name")
    )
    return squashed.join(cleaned, "_squashed").select(column, "clean_name")


def name_cleanup_gain(unmatched_terms: DataFrame, links: DataFrame, cache: DataFrame, stopwords: DataFrame,
                      corrections: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> DataFrame:
    """Unmatched prey terms whose cleaned name reaches dictionary entries by name, with how many (capped)."""
    terms = unmatched_terms.select("prey_id", "prey_name").where(F.col("prey_name").isNotNull()).distinct()
    cleaned = clean_names(terms, stopwords, corrections)
    by_name = R.valid_links(links, cache).select(F.col("provided_name").alias("clean_name"), "resolved_id").distinct()
    counts = cleaned.select("clean_name").distinct().join(by_name, "clean_name").groupBy("clean_name").agg(
        F.least(F.count(F.lit(1)), F.lit(cap)).cast("long").alias("n_entries")
    )
    return terms.join(cleaned, "prey_name").join(counts, "clean_name").select(
        "prey_id", "prey_name", "clean_name", "n_entries"
    )


def without_authorship(name: str) -> str:
    """Drop the author and year that end a name: `Aus bus (Lee, 1900)` becomes `Aus bus`.

    Only a name whose last word is a year has authorship. It reaches back to the last word that starts with a
    lower-case letter, and never includes the first word.
    """
    words = list(_WORD.finditer(name))
    if not words or not _YEAR.fullmatch(words[-1][0]):
        return name
    kept = len(words)
    while kept > 1 and unicodedata.category(words[kept - 1][0][0]) != "Ll":
        kept -= 1
    return name if kept == len(words) else name[:words[kept - 1].end()] + name[words[-1].end():]


def plain_name(name: str) -> str:
    """The name without authorship, capitals and accents."""
    decomposed = unicodedata.normalize("NFD", without_authorship(name).lower())
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


def name_clusters(rows: DataFrame, column: str = "prey_name") -> DataFrame:
    """Names that differ only by case, accents or authorship from another one: cluster (its smallest name), n_names, n_rows.

    Rows are counted per name first, so that each distinct name is worked on once.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    names = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_plain", plain(column))
    clusters = names.groupBy("_plain").agg(F.min(column).alias("cluster"), F.count(F.lit(1)).alias("n_names")).where("n_names > 1")
    return names.join(clusters, "_plain").select(column, "cluster", "n_names", "n_rows")
