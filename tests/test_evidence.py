"""Results traced back to records, against SQL that follows the definitions row by row and against full reruns."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import comb
from types import SimpleNamespace

import numpy as np
import pytest

from compare import diff, duckdb_over, spark_rows, sql_rows
from foodweb.plans import evidence
from foodweb.plans import expected_sql as X
from foodweb.plans.diet import DietPlan


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", ["diet_evidence_by_order", "breadth_by_latitude_band", "predator_environment", "study_sources"])
def test_counts_match_sql(spark, odd_dir, con, name):
    got = spark_rows(getattr(evidence, name)(spark, odd_dir))
    assert got and diff(got, sql_rows(con, getattr(X, name.upper()))) == ([], [])


def test_leaving_out_a_dataset_equals_a_full_rerun(spark, small_dir):
    con = duckdb_over(small_dir)
    breadth = lambda sql: {(row[0], row[1]): row[2] for row in sql_rows(con, sql)}
    whole, want = breadth(X._with("SELECT * FROM breadth", X._rank_ctes("order"))), set()
    for (dataset,) in sql_rows(con, "SELECT DISTINCT dataset_id FROM interaction_records"):
        without = breadth(X.breadth_without(dataset))
        want |= {(dataset, *key, whole.get(key, 0), without.get(key, 0)) for key in whole.keys() | without.keys() if whole.get(key, 0) != without.get(key, 0)}
    assert want and set(spark_rows(evidence.breadth_leave_one_dataset_out(spark, small_dir))) == want


@pytest.mark.parametrize("k", [1, 20])
def test_equal_effort_equals_exact_fractions(spark, odd_dir, con, k):
    seen = defaultdict(list)
    for pred_id, pred_name, _, n in sql_rows(con, X.OBSERVED_ORDERS):
        seen[pred_id, pred_name].append(n)
    found = {(row.pred_id, row.pred_name): row for row in evidence.breadth_at_equal_effort(spark, odd_dir, k).collect()}
    assert found.keys() == seen.keys()
    for key, counts in seen.items():
        total, row = sum(counts), found[key]
        assert (row.n_observations, row.n_orders) == (total, len(counts))
        if total < k:
            assert row.expected_orders is None
        else:
            want = sum(1 - Fraction(comb(total - n, k), comb(total, k)) for n in counts)
            assert row.expected_orders == pytest.approx(float(want), rel=1e-12) and 1 <= row.expected_orders <= len(counts)


def test_drivers_are_the_least_squares_solution(spark, small_dir):
    rows = [row for row in evidence.predator_environment(spark, small_dir).collect() if None not in tuple(row)]
    x = np.array([[1, row.mean_abs_latitude, row.mean_depth_m, np.log(row.n_records)] for row in rows])
    y = np.array([row.n_ranks for row in rows], float)
    estimates, residual = np.linalg.lstsq(x, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / (len(y) - 4))
    found = evidence.breadth_drivers(spark, small_dir).collect()
    assert [row.term for row in found] == ["intercept", "abs_latitude", "depth_m", "ln_records"]
    assert np.allclose([row.estimate for row in found], estimates) and np.allclose([row.std_error for row in found], errors)
    assert {round(row.r_squared, 9) for row in found} == {round(1 - residual[0] / ((y - y.mean()) ** 2).sum(), 9)} and {row.n_predators for row in found} == {len(y)}


def test_dependent_terms_have_no_estimates(spark):
    table = spark.createDataFrame([(float(i * i), float(i), 2.0 * i + 1) for i in range(9)], "y double, a double, b double")
    assert all(row.estimate is None and row.n == 9 for row in evidence.least_squares(table, "y", {"a": "a", "b": "b"}).collect())
    assert all(row.estimate is None for row in evidence.least_squares(table.limit(2), "y", {"a": "a"}).collect())


def test_edges_of_bands(spark):
    """Invented places: the poles, the equator from the south, and values that are no latitude."""
    places = [(-0.5, -10), (0.0, 0), (90.0, 80), (-90.0, -90), (89.9, 80), (None, None), (float("nan"), None), (999.0, None), (-90.1, None)]
    records = spark.createDataFrame([("eats", "a", "fish", "b", "prey", latitude) for latitude, _ in places],
                                    "interaction_type string, source_id string, source_name string, target_id string, target_name string, latitude double")
    links = spark.createDataFrame([("a", "fish", "FBC:FB:SpecCode:1"), ("b", "prey", "W:2")], "provided_id string, provided_name string, resolved_id string")
    cache = spark.createDataFrame([("FBC:FB:SpecCode:1", "fish", "species", "", "", ""), ("W:2", "prey", "species", "W:1 | W:2", "Calanoida | prey", "order | species")],
                                  "id string, name string, rank string, path_ids string, path_names string, path_ranks string")
    tables = SimpleNamespace(spark=spark, taxon_links=links, taxon_cache=cache)
    found = evidence.Evidence(DietPlan(tables, records=records)).by_latitude.collect()
    assert {row.band_south for row in found} == {band for _, band in places if band is not None}
    assert all((row.n_predators, row.n_orders, row.mean_breadth) == (1, 1, 1.0) for row in found)
