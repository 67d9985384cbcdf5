"""Names and lineages, against SQL that forms all pairs and against a plain edit distance."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

import pytest

from compare import diff, duckdb_over, spark_rows, sql_rows
from foodweb.operators.spelling import names_within_two_edits
from foodweb.plans import expected_sql as X
from foodweb.plans import study, taxonomy
from foodweb.plans.diet import DietPlan


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, left[j] + 1, left[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("name", ["order_name_crosswalk", "breadth_by_predator_lineage", "diet_taxonomic_spread"])
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_matches_sql(spark, data_root, name, tables):
    got = spark_rows(getattr(taxonomy, name)(spark, f"{data_root}/{tables}"))
    assert got and diff(got, sql_rows(duckdb_over(f"{data_root}/{tables}"), getattr(X, name.upper()))) == ([], [])


def test_names_near_each_other(spark):
    """Made-up names: empty and short ones, accents, characters beyond 16 bits, repeated letters, case, and a very long name."""
    names = ["", "a", "ab", "ba", "abc", "aaaa", "aaaaaa", "Gadus", "gadus", "Gadus ", "Gdaus", "Gádus", "Gadus 🐟", "Gadus 🐠🐠", "adu", "Sagdus", "x" * 300, "x" * 298 + "y"]
    table = lambda column: spark.createDataFrame([(n,) for n in names], f"{column} string")
    want = {(a, b, edits(a, b)) for a, b in product(names, names) if 0 < edits(a, b) <= 2}
    found = names_within_two_edits(table("name"), table("candidate")).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_shortened_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("Gadus morhua",)], "name string")
    candidates = spark.createDataFrame([("Gadus morrhua",)], "candidate string")
    found = names_within_two_edits(names, candidates)
    assert found.collect() == [("Gadus morhua", "Gadus morrhua", 1)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_corrections_of_unmatched_prey(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb_over(folder)
    rows = [r.prey_name for r in study.unmatched_prey(spark, folder).select("prey_name").collect() if r.prey_name is not None]
    known = [n for (n,) in sql_rows(con, "SELECT DISTINCT provided_name FROM taxon_links WHERE resolved_id IN (SELECT id FROM taxon_cache)")]
    by_length, want = {}, set()
    for name in known:
        by_length.setdefault(len(name), []).append((name, set(name)))
    for name in set(rows):
        letters = set(name)
        near = [(other, edits(name, other)) for n in range(len(name) - 2, len(name) + 3) for other, own in by_length.get(n, ())
                if len(letters - own) <= 2 and len(own - letters) <= 2]
        least = min((n for _, n in near), default=0)
        want |= {(name, other, n, n == least, rows.count(name)) for other, n in near if n <= 2}
    found = taxonomy.name_correction_candidates(spark, folder).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want


def test_mean_distance_of_a_large_diet(spark):
    """Invented lineages with an empty part, which ends what two entries share, and one entry of another scheme."""
    paths = {"W:1": "A | B | C", "W:2": "A | B | D", "W:3": "A |  | C", "W:4": "A |  | C", "W:5": "", "N:6": "A | B"}
    entries = [(i, i, "species", path, "", "") for i, path in paths.items()] + [("FBC:FB:SpecCode:1", "fish", "species", "", "", "")]
    cache = spark.createDataFrame(entries, "id string, name string, rank string, path_ids string, path_names string, path_ranks string")
    links = spark.createDataFrame([(i, i, i) for i in paths] + [("f", "fish", "FBC:FB:SpecCode:1")], "provided_id string, provided_name string, resolved_id string")
    records = spark.createDataFrame([("eats", "f", "fish", i, i) for i in [*paths, "W:1"]],
                                    "interaction_type string, source_id string, source_name string, target_id string, target_name string")
    plan = DietPlan(SimpleNamespace(spark=spark, taxon_links=links, taxon_cache=cache), records=records)
    # 1-2: 2, 1-3, 1-4, 2-3, 2-4 and 3-4: 4, and 4 from each of them to the empty lineage
    assert spark_rows(taxonomy.taxonomic_spread(plan)) == [("FBC:FB:SpecCode:1", "fish", "W", 5, 3.8)]
