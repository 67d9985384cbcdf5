"""Dictionary lookup of provided terms against the term map (taxon_links) and term cache (taxon_cache).

A term (id, name) stands for the entries its links reach, counting only links whose target has a cache
row: the links of its id when there are any, else the links of its name. Matching is exact and a NULL
half never matches. Entries are distinct and capped at the smallest `cap` ids per term.

Only distinct terms are resolved; the edge tables join the result back on the term with NULL-safe keys,
so the work of the lookup grows with the dictionary and the number of distinct names, not with the
number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C


def cache_entries(cache: DataFrame) -> DataFrame:
    """One row per dictionary entry (rows with equal id are copies)."""
    return cache.select(
        F.col("id").alias("resolved_id"),
        F.col("name").alias("resolved_name"),
        F.col("rank").alias("resolved_rank"),
        "path_ids",
        "path_names",
        "path_ranks",
    ).dropDuplicates(["resolved_id"])


def valid_links(links: DataFrame, cache: DataFrame) -> DataFrame:
    """Term-map links whose target has a cache row."""
    ids = cache.select(F.col("id").alias("resolved_id"))
    return links.select("provided_id", "provided_name", "resolved_id").join(ids, "resolved_id", "left_semi")


def uncapped_term_links(terms: DataFrame, links: DataFrame, cache: DataFrame) -> DataFrame:
    """(term_id, term_name, resolved_id) for every distinct entry a term reaches, before the cap.

    `terms` must hold distinct (term_id, term_name) pairs.
    """
    good = valid_links(links, cache)
    by_id_map = (
        good.where(F.col("provided_id").isNotNull())
        .select(F.col("provided_id").alias("term_id"), "resolved_id")
        .distinct()
    )
    by_name_map = good.select(F.col("provided_name").alias("term_name"), "resolved_id").distinct()
    by_id = terms.join(by_id_map, "term_id")
    known_ids = by_id_map.select("term_id").distinct()
    by_name = terms.join(known_ids, "term_id", "left_anti").join(by_name_map, "term_name")
    return by_id.select("term_id", "term_name", "resolved_id").unionByName(
        by_name.select("term_id", "term_name", "resolved_id")
    )


def link_maps(links: DataFrame, cache: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> tuple[DataFrame, DataFrame]:
    """Capped lookup maps of the dictionary: (provided id -> entries) and (provided name -> entries).

    A term uses its id's links when the id has any, else its name's, and keeps the `cap` smallest entries
    of that one set; so capping each map on its own key gives the same entries as capping per term. The
    maps depend only on the dictionary, so they are built once and shared by every lookup.
    """
    good = valid_links(links, cache)
    by_id = good.where(F.col("provided_id").isNotNull()).select(
        F.col("provided_id").alias("term_id"), "resolved_id").distinct()
    by_name = good.select(F.col("provided_name").alias("term_name"), "resolved_id").distinct()
    return _cap_by(by_id, "term_id", cap), _cap_by(by_name, "term_name", cap)


def _cap_by(pairs: DataFrame, key: str, cap: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy("resolved_id")
    return pairs.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= cap).drop("_rn")


def lookup(terms: DataFrame, by_id: DataFrame, by_name: DataFrame) -> DataFrame:
    """(term_id, term_name, resolved_id) of distinct terms, from the capped maps: two equi-joins."""
    by_id_hits = terms.join(by_id, "term_id")
    known_ids = by_id.select("term_id").distinct()
    by_name_hits = terms.join(known_ids, "term_id", "left_anti").join(by_name, "term_name")
    return by_id_hits.select("term_id", "term_name", "resolved_id").unionByName(
        by_name_hits.select("term_id", "term_name", "resolved_id"))


def capped(term_links: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> DataFrame:
    """Keep the `cap` smallest resolved ids per term (binary order).

    A row_number filter is planned as a group limit that runs before the shuffle as well as after it,
    so a broad term sends at most `cap` rows per partition.
    """
    order = Window.partitionBy("term_id", "term_name").orderBy("resolved_id")
    return term_links.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= cap).drop("_rn")


def term_links(terms: DataFrame, links: DataFrame, cache: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> DataFrame:
    """Capped (term_id, term_name, resolved_id) links of distinct terms."""
    return capped(uncapped_term_links(terms, links, cache), cap)


def term_entries(terms: DataFrame, links: DataFrame, cache: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM,
                 entries: DataFrame | None = None) -> DataFrame:
    """Capped links of distinct terms with the cache row of each entry attached."""
    entries = cache_entries(cache) if entries is None else entries
    return term_links(terms, links, cache, cap).join(entries, "resolved_id")


def resolve_terms(terms: DataFrame, links: DataFrame, cache: DataFrame, cap: int = rules.MAX_LINKS_PER_TERM) -> DataFrame:
    """One SAME_AS row per term and entry, or one NONE row with NULL resolved columns."""
    found = term_entries(terms, links, cache, cap).select(
        "term_id", "term_name", F.lit(rules.SAME_AS).alias("relation"), "resolved_id", "resolved_name", "resolved_rank"
    )
    missing = join_on_terms(terms, found.select("term_id", "term_name").distinct(),
                            ("term_id", "term_name"), how="left_anti")
    missing = missing.select(
        "term_id", "term_name", F.lit(rules.NONE).alias("relation"),
        F.lit(None).cast("string").alias("resolved_id"),
        F.lit(None).cast("string").alias("resolved_name"),
        F.lit(None).cast("string").alias("resolved_rank"),
    )
    return found.unionByName(missing)


def link_counts(terms: DataFrame, links: DataFrame, cache: DataFrame) -> DataFrame:
    """Number of distinct entries each term reaches before the cap."""
    return uncapped_term_links(terms, links, cache).groupBy("term_id", "term_name").agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def dangling_links(links: DataFrame, cache: DataFrame) -> DataFrame:
    """Link targets without a cache row, with their link rows and distinct provided terms."""
    ids = cache.select(F.col("id").alias("resolved_id"))
    dangling = links.join(ids, "resolved_id", "left_anti")
    per_term = dangling.groupBy("resolved_id", "provided_id", "provided_name").agg(F.count(F.lit(1)).alias("n"))
    return per_term.groupBy("resolved_id").agg(F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_terms"))


def join_on_terms(left: DataFrame, right: DataFrame, keys, right_keys=None, how: str = "inner") -> DataFrame:
    """Join on term columns where NULL equals NULL.

    The right side's key columns are renamed first, so a table can be joined to its own derivative.
    Spark plans NULL-safe equality as an ordinary hash or sort-merge key.
    """
    keys = list(keys)
    right_keys = list(right_keys or keys)
    tmp = [f"_k{i}" for i in range(len(keys))]
    others = [c for c in right.columns if c not in right_keys]
    renamed = right.select(*[F.col(rk).alias(t) for rk, t in zip(right_keys, tmp)], *others)
    cond = C.null_safe_equal([left[k] for k in keys], [renamed[t] for t in tmp])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*tmp)
