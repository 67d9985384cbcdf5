"""Benchmark passages in documents, against a plain search for each of them."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from foodweb.llm import decontamination, queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


@pytest.fixture(scope="module")
def expected(corpus_rows):
    docs, items = corpus_rows
    passages = defaultdict(set)
    for item in items:
        own = words(item["text"])
        for i in range(max(1, len(own) - 9) if own else 0):
            passages[tuple(own[i:i + 10])].add(item["item_id"])
    want = set()
    for doc in docs:
        own, hit, found = words(doc["text"]), set(), set()
        for length in {len(passage) for passage in passages}:
            for i in range(len(own) - length + 1):
                if ids := passages.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    found |= ids
        names = ",".join(sorted(map(str, found)))
        want.add((doc["doc_id"], len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return want


def test_every_passage_is_found(spark, corpus_dir, expected):
    assert {tuple(row) for row in queries.benchmark_passages(spark, corpus_dir).collect()} == expected
    assert sum(row[-1] for row in expected) > 15


def test_items_can_take_several_passes(spark, corpus_dir, expected, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 400)
    assert {tuple(row) for row in queries.benchmark_passages(spark, corpus_dir).collect()} == expected


def test_no_documents_and_no_items(spark, empty_dir, corpus_dir):
    assert queries.benchmark_passages(spark, empty_dir).collect() == []
    docs, items = (spark.read.parquet(f"{corpus_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = decontamination.find_passages(docs, items.limit(0), keep=("doc_id", "spans"))
    assert found.columns == ["doc_id", "spans", "n_words", "spans", "item_ids"] and found.count() == docs.count()
    assert all(not row[3] and row[2] == len(words(text)) for row, text in zip(found.orderBy("doc_id").collect(), [r["text"] for r in docs.orderBy("doc_id").collect()], strict=True))


def test_spans_are_joined():
    assert decontamination.merged([(5, 9), (0, 3), (3, 4), (6, 7)]) == [(0, 4), (5, 9)]
