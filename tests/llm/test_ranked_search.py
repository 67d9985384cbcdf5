"""The best documents of each query, against scores of all of them."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from foodweb.llm import queries, ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERMS.findall(text or ""))


@pytest.fixture(scope="module")
def expected(corpus_rows):
    docs = {doc["doc_id"]: found for doc in corpus_rows[0] if (found := terms(doc["text"]))}
    n, total = len(docs), sum(map(Counter.total, docs.values()))
    frequency = Counter(term for doc in docs.values() for term in doc)
    want = set()
    for item in corpus_rows[1]:
        scores = Counter()
        for doc_id, doc in docs.items():
            m = 100 - 75 + 75 * doc.total() * n // total
            for term, repeats in terms(item["text"]).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[term] + 1)))
                scores[doc_id] += repeats * weight * (1_000_000_000 * doc[term] // (1000 * doc[term] + 8 * m))
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:10]
        want |= {(item["item_id"], rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return want


def test_the_best_documents_are_exact(spark, corpus_dir, expected):
    assert {tuple(row) for row in queries.ranked_documents(spark, corpus_dir).collect()} == expected


def test_queries_can_take_several_passes_and_documents_several_shards(spark, corpus_dir, expected, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert {tuple(row) for row in queries.ranked_documents(spark, corpus_dir).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_rows_rank_side_by_side(spark, empty_dir):
    docs = spark.createDataFrame([(None, "red fish"), (3, "red fish"), (3, "red fish"), (2, "blue"), (1, None)], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "Red"), ("a", "green"), (None, "red red")], "item_id string, text string")
    found = [tuple(row)[:3] for row in ranked_search.search(docs, asked).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 3), (None, 2, 3), (None, 3, None), ("a", 1, 3), ("a", 2, 3), ("a", 3, None)]
    assert queries.ranked_documents(spark, empty_dir).collect() == []
