"""Clusters of names that differ only by case, accents or authorship."""

from __future__ import annotations

import pytest

from foodweb.operators.names import name_clusters, plain_name, without_authorship
from foodweb.plans import study


@pytest.mark.parametrize("name, rest", [
    ("Aus bus (Lee, 1900)", "Aus bus"), ("Aus bus Lee & Ray, 1900", "Aus bus"), ("Aus Lee 1900", "Aus"),
    ("Aus bus de Lee 1900", "Aus bus de"), ("1900", "1900"), ("Aus bus Lee", "Aus bus Lee"), ("Aus bus 19000", "Aus bus 19000"), ("", ""),
])
def test_authorship(name, rest):
    assert without_authorship(name) == rest


def test_names_that_belong_together(spark):
    # made up for the test
    names = ["Aus bus", "aus bus (Lee, 1900)", "Aus bus", "Áus bus", "Aus  bus", None, "Cus dus"]
    found = name_clusters(spark.createDataFrame([(n,) for n in names], "prey_name string")).collect()
    assert sorted(map(tuple, found)) == [("Aus bus", "Aus bus", 3, 2), ("aus bus (Lee, 1900)", "Aus bus", 3, 1), ("Áus bus", "Aus bus", 3, 1)]


def test_clusters_of_unmatched_prey(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [r.prey_name for r in study.unmatched_prey(spark, folder).select("prey_name").collect() if r.prey_name is not None]
    groups = {}
    for name in set(rows):
        groups.setdefault(plain_name(name), []).append(name)
    want = {(name, min(own, key=str.encode), len(own), rows.count(name)) for own in groups.values() if len(own) > 1 for name in own}
    found = study.unmatched_name_clusters(spark, folder).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want
