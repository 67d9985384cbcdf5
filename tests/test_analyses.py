"""Similarity joins, graph iterations, approximations and learned views, against brute-force versions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from foodweb.operators import graph as G
from foodweb.operators import similarity as S
from foodweb.plans import approx, graphs, study


def _brute_pairs(sets, threshold):
    out = {}
    for (ka, a), (kb, b) in itertools.combinations(sorted(sets.items()), 2):
        j = len(a & b) / len(a | b)
        if j >= threshold - 1e-12:
            out[(ka, kb)] = j
    return out


@pytest.fixture(scope="module")
def planted_sets(spark):
    rng = random.Random(7)
    vocab = [f"Order{i:03d}" for i in range(60)]
    rows = []
    sets = {}
    for p in range(120):
        base = rng.sample(vocab, rng.randint(3, 14))
        if p % 10 == 0 and p > 0:
            # a near copy of an earlier predator's set, so that similar pairs exist
            donor = sets[(f"FBC:FB:SpecCode:{p - 10}", f"pred {p - 10}")] if (f"FBC:FB:SpecCode:{p - 10}", f"pred {p - 10}") in sets else set(base)
            base = list(donor)[:-1] if len(donor) > 6 else list(donor)
        key = (f"FBC:FB:SpecCode:{p}", f"pred {p}")
        sets[key] = set(base)
        rows += [(key[0], key[1], t) for t in base]
        rows.append((key[0], key[1], base[0]))  # repeated row
    rows.append(("FBC:FB:SpecCode:999", "tiny", "Order001"))  # below the minimum size
    df = spark.createDataFrame(rows, "pred_id string, pred_name string, rank_name string")
    return df, {k: v for k, v in sets.items() if len(v) >= 5}


def test_exact_pairs_match_brute_force(planted_sets):
    df, sets = planted_sets
    got = {(r.pred_id_a, r.pred_name_a, r.pred_id_b, r.pred_name_b): r.jaccard
           for r in S.exact_pairs(S.diet_sets(df), 0.8).collect()}
    want = {(a[0], a[1], b[0], b[1]): j for (a, b), j in _brute_pairs(sets, 0.8).items()}
    assert want, "the planted sets should contain similar pairs"
    assert set(got) == set(want)
    for key, j in want.items():
        assert got[key] == pytest.approx(j)


def test_minhash_pairs_recall_and_precision(planted_sets):
    df, sets = planted_sets
    got = S.minhash_pairs(S.diet_sets(df), 0.8).collect()
    keys = [(r.pred_id_a, r.pred_name_a, r.pred_id_b, r.pred_name_b) for r in got]
    assert len(keys) == len(set(keys))
    want = {(a[0], a[1], b[0], b[1]): j for (a, b), j in _brute_pairs(sets, 0.8).items()}
    truth = {(a[0], a[1], b[0], b[1]): j for (a, b), j in _brute_pairs(sets, 0.0).items()}
    assert len(set(keys) & set(want)) >= 0.9 * len(want)
    for r, key in zip(got, keys):
        assert truth[key] >= 0.6
        assert abs(r.est_jaccard - truth[key]) <= 0.1


@pytest.fixture(scope="module")
def crowded_sets(spark):
    """Many sets over few tokens, and three owners of one more set (made up for the test)."""
    rng = random.Random(3)
    sets = {(f"P:{i}", "x"): set(rng.sample(range(60), rng.randint(8, 20))) for i in range(1500)}
    sets |= {(f"Q:{i}", "x"): set(range(12)) for i in range(3)}
    sets[("R:0", "x")] = set(range(1, 12))
    rows = [(*key, f"Order{token:02d}") for key, tokens in sets.items() for token in tokens]
    return S.diet_sets(spark.createDataFrame(rows, "pred_id string, pred_name string, rank_name string")).localCheckpoint(), sets


def test_unrelated_sets_over_few_tokens_are_no_candidates(crowded_sets):
    df, sets = crowded_sets
    assert S.part_candidates(df, 0.8).count() < len(sets)
    got = {(r.pred_id_a, r.pred_id_b) for r in S.exact_pairs(df, 0.8).collect()}
    assert got == {(a[0], b[0]) for a, b in _brute_pairs(sets, 0.8)}
    assert {("Q:0", "Q:1"), ("Q:0", "Q:2"), ("Q:1", "Q:2"), ("Q:2", "R:0")} <= got


def test_bits_dismiss_unlike_sets_of_one_band(crowded_sets):
    df, sets = crowded_sets
    assert S.band_candidates(df, 0.8, bands=20, rows_per_band=1).count() < len(sets)


def _brute_levels(links, rounds):
    links = {(c, r) for c, r in links if c != r}
    nodes = {n for pair in links for n in pair}
    res = {}
    for c, r in links:
        res.setdefault(c, set()).add(r)
    level = {n: 1.0 for n in nodes}
    for _ in range(rounds):
        level = {n: (1.0 + sum(level[r] for r in res[n]) / len(res[n])) if n in res else 1.0 for n in nodes}
    return level, {n: len(res.get(n, ())) for n in nodes}


def test_trophic_levels_match_brute_force(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "c"), ("e", "e"), ("e", "a"), ("a", "b"),
             ("f", "g")]
    df = spark.createDataFrame(links, "consumer string, resource string")
    got = {r.node_id: (r.trophic_level, r.n_resources) for r in G.trophic_levels(df, rounds=50).collect()}
    level, n_res = _brute_levels(links, 50)
    assert set(got) == set(level)
    for node in level:
        assert got[node][0] == pytest.approx(level[node], rel=1e-9)
        assert got[node][1] == n_res[node]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv, key=repr)] = min(ru, rv, key=repr)
    return {n: find(n) for n in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randint(0, 300):03d}", f"n{rng.randint(0, 300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    want = _union_find(edges)
    assert got == {n: c for n, c in want.items()}


def test_name_link_components_are_consistent(spark, small_dir):
    rows = graphs.name_link_components(spark, small_dir).collect()
    by_component = {}
    for r in rows:
        by_component.setdefault(r.component, []).append(r)
    for component, members in by_component.items():
        assert min(m.resolved_id for m in members) == component
        assert all(m.n_ids == len(members) for m in members)
        assert all(m.n_terms >= 1 for m in members)


def test_approx_prey_richness_within_error(spark, odd_dir):
    est = {(r.pred_id, r.pred_name): r.est_prey_terms for r in approx.approx_prey_richness(spark, odd_dir).collect()}
    edges = study.namespace_edges(spark, odd_dir)
    exact = {(r.pred_id, r.pred_name): r.n for r in
             edges.select("pred_id", "pred_name", "prey_id", "prey_name").distinct()
             .groupBy("pred_id", "pred_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.999 * len(errors)


def test_approx_top_prey_bounds(spark, odd_dir):
    edges = study.namespace_edges(spark, odd_dir)
    total = edges.count()
    exact = {r.prey_name: r.n for r in edges.where(F.col("prey_name").isNotNull()).groupBy("prey_name")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.prey_name: r.est_n for r in approx.approx_top_prey(spark, odd_dir).collect()}
    for name, n in exact.items():
        if n >= 0.005 * total:
            assert name in got
        if n < 0.0025 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.0005 * total


def test_approx_breadth_quantiles_ranks(spark, odd_dir):
    values = sorted(r.n_ranks for r in study.breadth_by_order(spark, odd_dir).collect())
    n = len(values)
    for r in approx.approx_breadth_quantiles(spark, odd_dir).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions, r
        assert any(abs(p - r.q * n) <= 0.01 * n + 1 for p in positions)


def test_name_link_components_match_union_find(spark, small_dir):
    links = spark.read.parquet(f"{small_dir}/taxon_links.parquet")
    cache_ids = {r.id for r in spark.read.parquet(f"{small_dir}/taxon_cache.parquet").select("id").collect()}
    edges = [(("T", r.provided_id, r.provided_name), ("R", r.resolved_id))
             for r in links.collect() if r.resolved_id in cache_ids]
    comp = _union_find(edges)
    members = {}
    for node, root in comp.items():
        members.setdefault(root, []).append(node)
    want = {}
    for nodes in members.values():
        ids = sorted(n[1] for n in nodes if n[0] == "R")
        terms = [n for n in nodes if n[0] == "T"]
        for i in ids:
            want[i] = (ids[0], len(ids), len(terms))
    got = {r.resolved_id: (r.component, r.n_ids, r.n_terms) for r in graphs.name_link_components(spark, small_dir).collect()}
    assert got == want
