"""The stored lookup table: its content, and a later run that resolves its terms from it."""

from __future__ import annotations

from compare import diff, duckdb_over, spark_rows, sql_rows
from foodweb.operators import resolve as R
from foodweb.plans import expected_sql as X
from foodweb.plans import study
from foodweb.plans.diet import DietPlan
from foodweb.session import fresh_dir
from foodweb.sources.dictionary import StoredDictionary, lookup_dictionary, lookup_rows
from foodweb.sources.tables import Tables


def test_content_matches_sql(spark, odd_dir):
    got = spark_rows(lookup_dictionary(spark, odd_dir))
    assert got and diff(got, sql_rows(duckdb_over(odd_dir), X.LOOKUP_DICTIONARY)) == ([], [])


def test_later_run_looks_up_without_shuffling_the_dictionary(spark, small_dir):
    tables = Tables(spark, small_dir)
    path = StoredDictionary.write(spark, lookup_rows(tables.taxon_links, tables.taxon_cache), fresh_dir(spark, "it's shared"), buckets=4).path
    later = StoredDictionary(spark, path)
    breadth = DietPlan(tables, link_maps=later.link_maps).rank_pass("order").breadth
    assert diff(spark_rows(breadth), spark_rows(study.breadth_by_order(spark, small_dir))) == ([], [])

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        terms = spark.range(9).selectExpr("string(id) AS term_id", "string(id) AS term_name")
        plan = R.lookup(terms, *later.link_maps)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [at for at, line in enumerate(plan) if "FileScan parquet" in line]
    assert len(scans) == 3
    for at in scans:
        inner = depth(plan[at])
        for line in reversed(plan[:at]):  # from the scan up to the join that it feeds
            if depth(line) < inner:
                inner = depth(line)
                if "Join" in line:
                    break
                assert "Exchange" not in line
