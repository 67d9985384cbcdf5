"""The diet study as one lazy plan: edges, predator and prey resolution, rank passes and the matrix.

Each attribute is a DataFrame built from the ones before it; nothing runs until a caller acts on one.
The plan follows three rules that keep it proportional to the data at any scale:

* distinct terms are resolved once and joined back, never the dictionary against raw records;
* edges are reduced to distinct (predator, prey) pairs before any join whose output is deduplicated,
  so a hot prey term is collapsed by partial aggregation before it is shuffled;
* work on the dictionary (splitting lineages, rank parts, category flags) is done per entry, once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodweb import rules
from foodweb.functions import columns as C
from foodweb.session import fresh_dir
from foodweb.operators import edges as E
from foodweb.operators import names as N
from foodweb.operators import resolve as R
from foodweb.schemas import PAIR_RANK_FIELDS
from foodweb.sources.tables import Tables

TERM = ("term_id", "term_name")
PREY = ("prey_id", "prey_name")
PRED = ("pred_id", "pred_name")


def _lineage_parts() -> list[Column]:
    return [C.split_path(f"path_{part}s").alias(f"{part}_parts") for part in ("id", "name", "rank")]


class DietPlan:
    """All stages of the study over one set of tables.

    `records` replaces the interaction_records table (for example, rows before a cutoff).
    With `clean_names`, provided names lose their stop words and are corrected before they are looked up.
    With `stage=True` the intermediates that several outputs share are written once as Parquet under the
    session's checkpoint folder and read back: this cuts the lineage, lets later stages reuse them instead
    of recomputing their whole subtree, and keeps finished work when an executor is lost.
    """

    def __init__(self, tables: Tables, records: DataFrame | None = None, namespace: str = rules.FISH_NAMESPACE,
                 cap: int = rules.MAX_LINKS_PER_TERM, categories=rules.DIET_CATEGORIES,
                 code_prefix: str = rules.SPECIES_CODE_PREFIX, stage: bool = True, stage_dir: str | None = None,
                 link_maps: tuple[DataFrame, DataFrame] | None = None, clean_names: bool = False):
        self.tables = tables
        self.clean_names = clean_names
        if link_maps is not None:
            self.link_maps = link_maps
        self.stage_enabled = stage
        self._stage_dir = stage_dir
        self.spark = tables.spark
        self._records = records
        self.namespace = namespace
        self.cap = cap
        self.categories = categories
        self.code_prefix = code_prefix
        self._passes = {}

    def staged(self, frame: DataFrame, label: str) -> DataFrame:
        """Reuse `frame` across the plan: persisted (stage="memory") or written once as Parquet and read back.

        A persisted frame keeps its lineage, so lost blocks are recomputed; a written one cuts the lineage.
        """
        if not self.stage_enabled:
            return frame
        if self.stage_enabled == "memory":
            return frame.persist(StorageLevel.MEMORY_AND_DISK)
        if self._stage_dir is None:
            self._stage_dir = fresh_dir(self.spark, "diet-stages")
        path = f"{self._stage_dir}/{label}"
        frame.write.parquet(path)
        return self.spark.read.parquet(path)

    # ---- inputs ---------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return self._records if self._records is not None else self.tables.interaction_records

    @cached_property
    def links(self) -> DataFrame:
        return self.tables.taxon_links

    @cached_property
    def cache(self) -> DataFrame:
        return self.tables.taxon_cache

    @cached_property
    def entries(self) -> DataFrame:
        """One row per dictionary entry with its lineage split into arrays."""
        return R.cache_entries(self.cache).select("*", *_lineage_parts())

    @cached_property
    def link_maps(self) -> tuple[DataFrame, DataFrame]:
        return R.link_maps(self.links, self.cache, self.cap)

    def links_of(self, terms: DataFrame) -> DataFrame:
        """Capped (term_id, term_name, resolved_id) links of distinct terms."""
        if not self.clean_names:
            return R.lookup(terms, *self.link_maps)
        named = terms.where(F.col("term_name").isNotNull())
        cleaned = N.clean_names(named, self.tables.name_stopwords, self.tables.name_corrections, column="term_name")
        # A name of which nothing is left matches no name of the dictionary.
        terms = terms.join(cleaned.withColumn("clean_name", F.nullif("clean_name", F.lit(""))), "term_name", "left")
        found = R.lookup(terms.select("term_id", F.col("clean_name").alias("term_name")).distinct(), *self.link_maps)
        return R.join_on_terms(terms, found, ("term_id", "clean_name"), TERM).select(*TERM, "resolved_id")

    # ---- first job: edges with resolved predators ---------------------------------------
    @cached_property
    def interactions(self) -> DataFrame:
        return E.distinct_interactions(self.records)

    @cached_property
    def labels(self) -> DataFrame:
        return E.interaction_labels(self.interactions)

    @cached_property
    def edges(self) -> DataFrame:
        return E.orient(self.interactions)

    @cached_property
    def record_edges(self) -> DataFrame:
        """The edge of each feeding record, for steps that drop repeated rows themselves later on."""
        return E.orient(self.records)

    @cached_property
    def predator_terms(self) -> DataFrame:
        return self.record_edges.select(F.col("pred_id").alias("term_id"), F.col("pred_name").alias("term_name")).distinct()

    @cached_property
    def predator_links(self) -> DataFrame:
        """Capped entries of each predator term, with the entry's cache name."""
        names = self.entries.select("resolved_id", "resolved_name")
        return self.links_of(self.predator_terms).join(names, "resolved_id")

    def _edges_with_predators(self, predator_links: DataFrame, edges: DataFrame | None = None) -> DataFrame:
        joined = R.join_on_terms(self.edges if edges is None else edges, predator_links, PRED, TERM)
        return joined.select("prey_id", "prey_name", F.col("resolved_id").alias("pred_id"),
                             F.col("resolved_name").alias("pred_name"))

    @cached_property
    def resolved_edges(self) -> DataFrame:
        """Each edge once per entry of its predator; edges of unresolved predators are dropped."""
        return self._edges_with_predators(self.predator_links)

    @cached_property
    def fish_links(self) -> DataFrame:
        """Links of predator terms to entries of the fish namespace."""
        return self.predator_links.where(F.col("resolved_id").startswith(self.namespace))

    @cached_property
    def namespace_edges(self) -> DataFrame:
        """Resolved edges whose predator entry lies in the fish namespace (filtered on the small side)."""
        return self._edges_with_predators(self.fish_links)

    @cached_property
    def pair_edges(self) -> DataFrame:
        """Namespace edges, once for each record: their pairs are made distinct anyway, so the interactions needn't be before."""
        return self._edges_with_predators(self.fish_links, self.record_edges)

    @cached_property
    def namespace_pairs(self) -> DataFrame:
        return self.staged(self.pair_edges.select(*PRED, *PREY).distinct(), "namespace_pairs")

    # ---- prey resolution ------------------------------------------------------------------
    @cached_property
    def prey_terms(self) -> DataFrame:
        return self.namespace_pairs.select(F.col("prey_id").alias("term_id"), F.col("prey_name").alias("term_name")).distinct()

    @cached_property
    def prey_links(self) -> DataFrame:
        return self.staged(self.links_of(self.prey_terms), "prey_links")

    @cached_property
    def prey_entries(self) -> DataFrame:
        """The entries of each prey term. They are stored with their lineages as text, so that the dictionary is joined once."""
        found = self.staged(self.prey_links.join(R.cache_entries(self.cache), "resolved_id"), "prey_entries")
        return found.select("*", *_lineage_parts())

    @cached_property
    def matched_prey_terms(self) -> DataFrame:
        return self.prey_links.select(*TERM).distinct()

    @cached_property
    def unmatched_prey(self) -> DataFrame:
        """Namespace edges whose prey term has no entry, duplicates kept."""
        missing = R.join_on_terms(self.namespace_edges, self.matched_prey_terms, PREY, TERM, how="left_anti")
        return missing.select(*PREY, *PRED, F.lit(rules.NONE).alias("relation"))

    @cached_property
    def unmatched_prey_terms(self) -> DataFrame:
        """Distinct prey terms of namespace edges that have no entry."""
        missing = R.join_on_terms(self.prey_terms, self.matched_prey_terms, TERM, how="left_anti")
        return missing.select(F.col("term_id").alias("prey_id"), F.col("term_name").alias("prey_name"))

    @cached_property
    def match_summary(self) -> DataFrame:
        per_term = self.namespace_edges.groupBy(*PREY).agg(F.count(F.lit(1)).alias("n"))
        flagged = R.join_on_terms(per_term, self.matched_prey_terms.withColumn("_hit", F.lit(True)), PREY, TERM,
                                  how="left")
        relation = F.when(F.col("_hit"), F.lit(rules.SAME_AS)).otherwise(F.lit(rules.NONE))
        return flagged.groupBy(relation.alias("relation")).agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_terms")
        )

    @cached_property
    def path_links(self) -> DataFrame:
        """One row per namespace edge and entry of its prey, with the entry's stored lineage."""
        entries = self.prey_entries.select(*TERM, "resolved_id", "resolved_name", "path_ids", "path_names")
        joined = R.join_on_terms(self.namespace_edges, entries, PREY, TERM)
        return joined.select(*PRED, "resolved_id", "resolved_name", "path_ids", "path_names")

    # ---- matrix job -----------------------------------------------------------------------
    @cached_property
    def ambiguous_ids(self) -> DataFrame:
        """Prey entries whose name is shared by another reached entry of the same scheme."""
        reached = self.prey_entries.select("resolved_name", "resolved_id").distinct()
        reached = reached.withColumn("scheme", C.id_scheme("resolved_id"))
        group = Window.partitionBy("resolved_name", "scheme")
        return (
            reached.withColumn("_n", F.count(F.lit(1)).over(group))
            .where(F.col("_n") >= 2)
            .select("resolved_id", "resolved_name", "scheme")
        )

    @cached_property
    def entry_flags(self) -> DataFrame:
        """The 29 category flags of every dictionary entry, from its lineage names."""
        return self.entries.select("resolved_id", *C.category_flags("name_parts", self.categories))

    @cached_property
    def _matrix_pairs(self) -> DataFrame:
        """Prey terms of the predators with an integer species code."""
        return self.namespace_pairs.select(
            C.strip_code_prefix("pred_id", self.code_prefix).alias("id"), F.col("pred_name").alias("name"), *PREY
        ).where(F.col("id").isNotNull()).distinct()

    @cached_property
    def category_matrix(self) -> DataFrame:
        kept = self.prey_links.join(self.ambiguous_ids.select("resolved_id"), "resolved_id", "left_anti")
        links = R.join_on_terms(self._matrix_pairs, kept, PREY, TERM).select("id", "name", "resolved_id").distinct()
        return self._matrix_of(links.join(self.entry_flags, "resolved_id"))

    def _matrix_of(self, flagged: DataFrame) -> DataFrame:
        """One row per predator with a flag for each category that any of its rows has."""
        names = [name for name, _, _ in self.categories]
        matrix = flagged.groupBy("id", "name").agg(*[F.max(n).alias(n) for n in names])
        return matrix.select(
            "id", "name", *names,
            F.lit(len(names)).alias("Categories_total"),
            sum((F.col(n) for n in names), F.lit(0)).cast("int").alias("Categories_matched"),
        )

    @cached_property
    def category_matrix_after_vote(self) -> DataFrame:
        """The matrix without the flags of entries whose class lost the vote on their prey term, and with present class names.

        A prey term may stand for entries of several naming schemes that disagree on its class, or use an old name for it.
        """
        renamed = lambda name: C.rename_exact(name, rules.SYNONYMS["class"])
        entries = self.entries.select("resolved_id", renamed(C.part_at_rank("name_parts", "rank_parts", "class")).alias("class_name"),
                                      F.transform("name_parts", renamed).alias("parts"))
        entries = entries.select("resolved_id", "class_name", *C.category_flags("parts", self.categories))
        votes = self.rank_pass("class").winners.select(*PREY, F.col("rank_name").alias("winner"))
        kept = self.prey_links.join(self.ambiguous_ids.select("resolved_id"), "resolved_id", "left_anti")
        kept = R.join_on_terms(kept, votes, TERM, PREY, how="left").select(*TERM, "resolved_id", "winner")
        rows = R.join_on_terms(self._matrix_pairs, kept, PREY, TERM).select("id", "name", "resolved_id", "winner").distinct().join(entries, "resolved_id")
        outvoted = F.coalesce(F.col("class_name") != F.col("winner"), F.lit(False))
        return self._matrix_of(rows.select("id", "name", *(F.when(outvoted, 0).otherwise(F.col(name)).alias(name) for name, _, _ in self.categories)))

    def rank_pass(self, rank: str, synonyms=None) -> "RankPass":
        key = (rank, tuple(synonyms) if synonyms is not None else None)
        if key not in self._passes:
            rule_list = rules.SYNONYMS.get(rank, ()) if synonyms is None else synonyms
            self._passes[key] = RankPass(self, rank, rule_list)
        return self._passes[key]


class RankPass:
    """Diet breadth at one rank: prey ancestors, homonym removal, renaming, majority vote, counts."""

    def __init__(self, plan: DietPlan, rank: str, synonyms):
        self.plan = plan
        self.rank = rank
        self.synonyms = tuple(synonyms)

    @cached_property
    def ranked_entries(self) -> DataFrame:
        """Prey term entries with their ancestor at the rank; entries without a rank name are dropped."""
        entries = self.plan.prey_entries.select(
            *TERM, "resolved_id", "resolved_name", "resolved_rank",
            C.part_at_rank("id_parts", "rank_parts", self.rank).alias("rank_id"),
            C.part_at_rank("name_parts", "rank_parts", self.rank).alias("rank_name"),
        )
        return entries.where(F.col("rank_name").isNotNull())

    @cached_property
    def ranked_links(self) -> DataFrame:
        joined = R.join_on_terms(self.plan.namespace_edges, self.ranked_entries, PREY, TERM)
        return joined.select(*PREY, *PRED, "resolved_id", "resolved_name", "resolved_rank", "rank_id", "rank_name")

    @cached_property
    def prey_map(self) -> DataFrame:
        return self.ranked_entries.select(
            F.col("term_id").alias("prey_id"), F.col("term_name").alias("prey_name"), "resolved_id", "resolved_name"
        ).distinct()

    @cached_property
    def homonyms(self) -> DataFrame:
        """Prey terms with two or more entries of one scheme: all their rows in that scheme."""
        group = Window.partitionBy("prey_id", "prey_name", "scheme")
        return (
            self.prey_map.where(F.col("resolved_id").isNotNull())
            .withColumn("scheme", C.id_scheme("resolved_id"))
            .withColumn("_n", F.count(F.lit(1)).over(group))
            .where(F.col("_n") >= 2)
            .select("prey_id", "prey_name", "resolved_id", "resolved_name")
        )

    @cached_property
    def clean_entries(self) -> DataFrame:
        """Ranked entries minus homonym links, as (prey term, resolved entry, rank id, rank name)."""
        entries = self.ranked_entries.select(
            F.col("term_id").alias("prey_id"), F.col("term_name").alias("prey_name"),
            "resolved_id", "resolved_name", "rank_id", "rank_name",
        )
        keys = ("prey_id", "prey_name", "resolved_id", "resolved_name")
        return R.join_on_terms(entries, self.homonyms, keys, how="left_anti")

    def _pairs_with(self, ranks: DataFrame) -> DataFrame:
        """Distinct rows of a predator, a provided prey and one of its ranks; as pairs and ranks are distinct, so are their joined rows."""
        return R.join_on_terms(self.plan.namespace_pairs, ranks.distinct(), PREY).select(*PAIR_RANK_FIELDS)

    @cached_property
    def unrenamed(self) -> DataFrame:
        """Distinct (predator, provided prey, rank id, rank name) rows after homonym removal."""
        return self._pairs_with(self.clean_entries.select(*PREY, "rank_id", "rank_name"))

    @cached_property
    def pred_prey(self) -> DataFrame:
        renamed = self.clean_entries.select(*PREY, "rank_id", C.rename_exact("rank_name", self.synonyms).alias("rank_name"))
        return self.plan.staged(self._pairs_with(renamed), f"pred_prey_{self.rank}")

    @cached_property
    def substring_renamed(self) -> DataFrame:
        """Every column rewritten by the rules as substrings, as a text tool run over whole lines would."""
        return self.unrenamed.select(
            *[C.rename_substrings(c, self.synonyms).alias(c) for c in PAIR_RANK_FIELDS]
        ).distinct()

    @cached_property
    def one_per_link(self) -> DataFrame:
        """Only the smallest (predator, rank) per prey-entry link survives, then renaming as usual."""
        keys = ("prey_id", "prey_name", "resolved_id", "resolved_name")
        pairs = R.join_on_terms(self.plan.namespace_pairs, self.clean_entries, PREY)
        chosen = pairs.groupBy(*keys).agg(F.min(F.struct(*PRED, "rank_id", "rank_name")).alias("_c"))
        rows = chosen.select("_c.pred_id", "_c.pred_name", *PREY, "_c.rank_id", "_c.rank_name").distinct()
        return rows.withColumn("rank_name", C.rename_exact("rank_name", self.synonyms)).select(*PAIR_RANK_FIELDS).distinct()

    @cached_property
    def pair_frequency(self) -> DataFrame:
        return self.pred_prey.groupBy("prey_name", "rank_name").agg(F.count(F.lit(1)).alias("n")).select(
            "n", "prey_name", "rank_name"
        )

    @cached_property
    def votable(self) -> DataFrame:
        return self.pred_prey.where(F.col("rank_id").isNotNull())

    @cached_property
    def votes(self) -> DataFrame:
        return self.votable.groupBy(*PREY, "rank_name").agg(F.count(F.lit(1)).alias("votes"))

    @cached_property
    def winners(self) -> DataFrame:
        """Per prey term the name with most votes; ties go to the smallest name (binary order).

        A min over (-votes, name) is an ordinary aggregate with a partial step before the shuffle.
        """
        best = self.votes.groupBy(*PREY).agg(F.min(F.struct((-F.col("votes")).alias("neg"), "rank_name")).alias("_b"))
        best = best.select(*PREY, F.col("_b.rank_name").alias("rank_name"), (-F.col("_b.neg")).alias("votes"))
        return self.plan.staged(best, f"winners_{self.rank}")

    @cached_property
    def majority(self) -> DataFrame:
        return self.winners.select("rank_name").distinct()

    @cached_property
    def minority(self) -> DataFrame:
        return self.votable.select("rank_name").distinct().join(self.majority, "rank_name", "left_anti")

    @cached_property
    def predator_majority(self) -> DataFrame:
        return self.votable.join(self.majority, "rank_name", "left_semi").select(*PRED, "rank_name").distinct()

    def _with_total(self, counts: DataFrame) -> DataFrame:
        total = self.majority.select(F.count(F.lit(1))).scalar()
        return counts.select(*PRED, "n_ranks", total.alias("n_ranks_total"))

    @cached_property
    def breadth(self) -> DataFrame:
        counts = self.predator_majority.groupBy(*PRED).agg(F.count(F.lit(1)).alias("n_ranks"))
        return self._with_total(counts)

    @cached_property
    def per_prey_breadth(self) -> DataFrame:
        won = R.join_on_terms(self.votable, self.winners.select(*PREY, "rank_name"), (*PREY, "rank_name"),
                              how="left_semi")
        counts = won.select(*PRED, "rank_name").distinct().groupBy(*PRED).agg(F.count(F.lit(1)).alias("n_ranks"))
        return self._with_total(counts)

    @cached_property
    def disputed(self) -> DataFrame:
        per_term = self.votes.groupBy(*PREY).agg(
            F.count(F.lit(1)).alias("n_names"),
            F.min(F.struct((-F.col("votes")).alias("neg"), "rank_name")).alias("_b"),
            F.sort_array(F.collect_list("votes"), asc=False).alias("_v"),
        )
        return per_term.where(F.col("n_names") >= 2).select(
            *PREY, "n_names",
            F.col("_b.rank_name").alias("winner"),
            (-F.col("_b.neg")).alias("winner_votes"),
            F.get("_v", 1).alias("runner_up_votes"),
            (F.get("_v", 1) == -F.col("_b.neg")).alias("tied"),
        )

    @cached_property
    def synonym_hits(self) -> DataFrame:
        mapping = rules.composed_synonyms(self.synonyms)
        rule_rows = self.plan.spark.createDataFrame(
            [(self.rank, variant, canonical) for variant, canonical in mapping.items()],
            "rank string, variant string, canonical string",
        )
        counts = self.unrenamed.where(F.col("rank_name").isin(*mapping)).groupBy(
            F.col("rank_name").alias("variant")
        ).agg(F.count(F.lit(1)).alias("n_rows"))
        return rule_rows.join(counts, "variant", "left").select(
            "rank", "variant", "canonical", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
        )
