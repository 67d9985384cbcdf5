"""Hand-worked cases on small tables built here; all names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from foodweb.functions import columns as C
from foodweb.operators import edges as E
from foodweb.plans.diet import DietPlan
from foodweb.schemas import INTERACTION_RECORDS, TAXON_CACHE, TAXON_LINKS

FIVE = "source_id string, source_name string, interaction_type string, target_id string, target_name string"


class BuiltTables:
    """Tables given as DataFrames, in place of a folder of Parquet files."""

    def __init__(self, spark, records, links, cache):
        self.spark = spark
        self.interaction_records = records
        self.taxon_links = links
        self.taxon_cache = cache


def records_of(spark, five_tuples):
    rows = [(i, "ds-1", *t, "2020-01-01 00:00:00") for i, t in enumerate(five_tuples)]
    base = spark.createDataFrame(rows, "record_id long, dataset_id string, " + FIVE + ", seen string")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in INTERACTION_RECORDS.fields}
    cols.update({c: F.col(c) for c in ["record_id", "dataset_id", "source_id", "source_name", "interaction_type",
                                         "target_id", "target_name"]})
    cols["last_seen_at"] = F.to_timestamp("seen")
    return base.select(*[cols[f.name].alias(f.name) for f in INTERACTION_RECORDS.fields])


def test_orientation(spark):
    rows = [
        ("P1", "cod", "eats", "Y1", "krill"),
        ("P1", "cod", "eats", "Y1", "krill"),
        ("Y1", "krill", "eatenBy", "P1", "cod"),
        (None, "worm", "preyedUponBy", "P2", "ray"),
        ("P2", "ray", "preysOn", "Y3", "crab"),
        ("Y4", "louse", "parasiteOf", "P1", "cod"),
        ("P1", "cod", "Eats", "Y5", "squid"),
        ("P1", "cod", "eats ", "Y5", "squid"),
    ]
    records = spark.createDataFrame(rows, FIVE)
    edges = sorted(E.oriented_edges(records).collect(), key=str)
    assert sorted(map(tuple, edges), key=str) == sorted([
        ("P1", "cod", "Y1", "krill"), ("P1", "cod", "Y1", "krill"),
        ("P2", "ray", None, "worm"), ("P2", "ray", "Y3", "crab"),
    ], key=str)
    labels = {r.interaction_type: r.n_interactions for r in E.interaction_labels(E.distinct_interactions(records)).collect()}
    assert labels == {"eats": 1, "eatenBy": 1, "preyedUponBy": 1, "preysOn": 1, "parasiteOf": 1, "Eats": 1, "eats ": 1}
    pairs = {tuple(r) for r in E.reciprocal_pairs(records).collect()}
    assert pairs == {("P1", "cod", "Y1", "krill")}


def _entry(id_, name, lineage):
    names = [n for _, n, _ in lineage]
    ids = [i for i, _, _ in lineage]
    ranks = [r for _, _, r in lineage]
    return (id_, name, ranks[-1], " | ".join(ids), " | ".join(names), " | ".join(ranks), None, None)


def ambiguity_tables(spark):
    records = records_of(spark, [
        ("P1", "cod", "eats", None, "Morus"),
        ("P1", "cod", "eats", "Y2", "krill"),
        ("P2", "ray", "eats", "Y2", "krill"),
    ])
    links = spark.createDataFrame([
        ("P1", "cod", "FBC:FB:SpecCode:1", "curated", None),
        ("P2", "ray", "FBC:FB:SpecCode:2", "curated", None),
        (None, "Morus", "GBIF:1", "name", None),
        (None, "Morus", "GBIF:2", "name", None),
        (None, "Morus", "ITIS:9", "name", None),
        ("Y2", "krill", "GBIF:3", "id", None),
        ("Y2", "krill", "GBIF:404", "id", None),  # a target with no cache entry
    ], TAXON_LINKS)
    animal = [("GBIF:10", "Animalia", "kingdom"), ("GBIF:11", "Chordata", "phylum"), ("GBIF:12", "Aves", "class"),
              ("GBIF:13", "Suliformes", "order")]
    cache = spark.createDataFrame([
        _entry("FBC:FB:SpecCode:1", "Gadus morhua", [("FBC:FB:SpecCode:1", "Gadus morhua", "species")]),
        _entry("FBC:FB:SpecCode:2", "Raja clavata", [("FBC:FB:SpecCode:2", "Raja clavata", "species")]),
        _entry("GBIF:1", "Morus", animal + [("GBIF:1", "Morus", "genus")]),
        _entry("GBIF:2", "Morus", animal[:2] + [("GBIF:22", "Magnoliopsida", "class"), ("GBIF:23", "Rosales", "order"),
                                               ("GBIF:2", "Morus", "genus")]),
        _entry("ITIS:9", "Morus", [("ITIS:1", "Animalia", "kingdom"), ("ITIS:8", "Suliformes", "order"),
                                   ("ITIS:9", "Morus", "genus")]),
        _entry("GBIF:3", "Euphausia", [("GBIF:10", "Animalia", "kingdom"), ("GBIF:30", "Arthropoda", "phylum"),
                                       ("GBIF:31", "Malacostraca", "class"), ("GBIF:32", "Euphausiacea", "order"),
                                       ("GBIF:3", "Euphausia", "genus")]),
    ], TAXON_CACHE)
    return BuiltTables(spark, records, links, cache)


def test_homonyms_and_ambiguous_ids(spark):
    plan = DietPlan(ambiguity_tables(spark), stage=False)
    homonyms = {tuple(r) for r in plan.rank_pass("order").homonyms.collect()}
    assert homonyms == {(None, "Morus", "GBIF:1", "Morus"), (None, "Morus", "GBIF:2", "Morus")}
    ambiguous = {r.resolved_id for r in plan.ambiguous_ids.collect()}
    assert ambiguous == {"GBIF:1", "GBIF:2"}
    kept = {(r.pred_id, r.prey_name, r.rank_name) for r in plan.rank_pass("order").pred_prey.collect()}
    assert kept == {("FBC:FB:SpecCode:1", "Morus", "Suliformes"), ("FBC:FB:SpecCode:1", "krill", "Euphausiacea"),
                    ("FBC:FB:SpecCode:2", "krill", "Euphausiacea")}
    one = plan.rank_pass("order").one_per_link.collect()
    assert {(r.pred_id, r.prey_name) for r in one} == {("FBC:FB:SpecCode:1", "Morus"), ("FBC:FB:SpecCode:1", "krill")}
    matrix = {r.id: r for r in plan.category_matrix.collect()}
    assert set(matrix) == {1, 2}
    assert matrix[1].Malacostraca == 1 and matrix[1].Aves == 0 and matrix[1].Animalia_other == 1
    assert matrix[1].Categories_matched == 2
    assert matrix[2].Categories_matched == 1


def test_cleaned_names_reach_entries(spark):
    tables = ambiguity_tables(spark)
    tables.interaction_records = records_of(spark, [
        ("P1", "cod", "eats", None, "unidentified  Moruss"),  # a stop word, stray space and a misspelling
        ("P1", "cod", "eats", "Y2", None),
        ("P2", "ray", "eats", None, "nothing known"),
    ])
    tables.name_stopwords = spark.createDataFrame([("unidentified",)], "word string")
    tables.name_corrections = spark.createDataFrame([("Moruss", "Morus")], "name string, corrected_name string")
    reached = {(r.term_id, r.term_name, r.resolved_id) for r in DietPlan(tables, stage=False, clean_names=True).prey_links.collect()}
    by_id = (("Y2", None, "GBIF:3"),)
    assert reached == {*((None, "unidentified  Moruss", x) for x in ("GBIF:1", "GBIF:2", "ITIS:9")), *by_id}
    assert {tuple(r) for r in DietPlan(tables, stage=False).prey_links.collect()} == set(by_id)


def test_vote_tie_and_scopes(spark):
    plan = DietPlan(ambiguity_tables(spark), stage=False)
    p = plan.rank_pass("order")
    p.pred_prey = spark.createDataFrame([
        ("P1", "p1", "X", "x", "G:1", "A"), ("P1", "p1", "X", "x", "I:1", "B"),
        ("P2", "p2", "Y", "y", "G:2", "B"), ("P2", "p2", "Y", "y", "I:2", "B"), ("P2", "p2", "Y", "y", "N:2", "C"),
        ("P3", "p3", "Z", "z", None, "D"),
    ], "pred_id string, pred_name string, prey_id string, prey_name string, rank_id string, rank_name string")
    winners = {r.prey_id: (r.rank_name, r.votes) for r in p.winners.collect()}
    assert winners == {"X": ("A", 1), "Y": ("B", 2)}
    assert {r.rank_name for r in p.majority.collect()} == {"A", "B"}
    assert {r.rank_name for r in p.minority.collect()} == {"C"}
    assert {r.pred_id: (r.n_ranks, r.n_ranks_total) for r in p.breadth.collect()} == {"P1": (2, 2), "P2": (1, 2)}
    assert {r.pred_id: r.n_ranks for r in p.per_prey_breadth.collect()} == {"P1": 1, "P2": 1}
    disputed = {r.prey_id: (r.winner, r.winner_votes, r.runner_up_votes, r.tied) for r in p.disputed.collect()}
    assert disputed == {"X": ("A", 1, 1, True), "Y": ("B", 2, 1, False)}


def test_synonym_modes(spark):
    from foodweb import rules

    frame = spark.createDataFrame([("clam", "Nuculanida"), ("Veneridae", "Venerida"), (None, None)], "prey string, rank string")
    exact = [tuple(r) for r in frame.select("prey", C.rename_exact("rank", rules.ORDER_SYNONYMS)).collect()]
    assert exact == [("clam", "Nuculoida"), ("Veneridae", "Veneroida"), (None, None)]
    sub = [tuple(r) for r in frame.select(C.rename_substrings("prey", rules.ORDER_SYNONYMS),
                                          C.rename_substrings("rank", rules.ORDER_SYNONYMS)).collect()]
    assert sub == [("clam", "Nuculoida"), ("Veneroidae", "Veneroida"), (None, None)]


def test_category_flags(spark):
    from foodweb import rules

    cases = {
        "Animalia | Cnidaria | Anthozoa": {"Anthozoa"},
        "Animalia | Cnidaria | Hydrozoa": {"Cnidaria_other"},
        "Animalia | Mollusca | Polyplacophora": {"Polyplacophora", "Mollusca_other"},
        "Animalia | Arthropoda | Branchiopoda": {"Arthropoda_other"},
        "Animalia | Brachiopoda": {"Brachiopoda", "Animalia_other"},
        "Animalia | Chordata | Actinopteri": {"Chordata_other"},
        "Plantae": {"Plantae"},
        "Chromista | Ochrophyta": set(),
        "animalia|  Cnidaria  |Anthozoa ": {"Anthozoa"},
        "": set(),
    }
    frame = spark.createDataFrame([(k,) for k in cases], "path string")
    flagged = frame.select("path", *C.category_flags(C.split_path("path"))).collect()
    for row in flagged:
        got = {name for name in rules.CATEGORY_NAMES if row[name] == 1}
        assert got == cases[row.path], row.path


def test_rank_parts_and_codes(spark):
    frame = spark.createDataFrame([
        ("A | B |  | D", "kingdom | phylum | order | species", "FBC:FB:SpecCode:12"),
        ("A | B", "kingdom | class", "FBC:FB:SpecCode:x1"),
        ("A", "kingdom", "FBC:FB:SpecCode:-2147483648"),
        ("A", "order", "FBC:FB:SpecCode:2147483648"),
    ], "names string, ranks string, id string")
    got = frame.select(
        C.part_at_rank(C.split_path("names"), C.split_path("ranks"), "order").alias("o"),
        C.species_code("id").alias("code"),
    ).collect()
    assert [(r.o, r.code) for r in got] == [(None, 12), (None, None), (None, -2147483648), ("A", None)]


def test_species_code_with_a_line_feed_is_invalid(spark):
    frame = spark.createDataFrame([("FBC:FB:SpecCode:12",), ("FBC:FB:SpecCode:12\n",)], "id string")
    assert [r[0] for r in frame.select(C.species_code("id")).collect()] == [12, None]


def test_long_chains_are_one_component(spark):
    from foodweb.operators.graph import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "u long, v long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
