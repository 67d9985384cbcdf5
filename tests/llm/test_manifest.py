"""The Merkle tree of a dataset, against one that is built level by level."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from foodweb.llm import manifest, queries


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in tree[:-1]:
        first = i // 8 * 8
        out.append((level[first:i], level[i + 1:first + 8]))
        i //= 8
    return out


def lower(text: str | None) -> str | None:
    return text and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def leaf(doc: dict, text: str | None) -> str:
    values = (doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text)
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def expected(docs: list[dict]) -> set[tuple]:
    by_lang = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        by_lang[doc["lang"]].append(doc)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [levels([leaf(doc, doc["text"]) for doc in by_lang[lang]]) for lang in langs]
    top = levels([tree[-1][0] for tree in trees])
    want = set()
    for at, (lang, tree) in enumerate(zip(langs, trees, strict=True)):
        for i, doc in enumerate(by_lang[lang]):
            proof = siblings(tree, i) + siblings(top, at)
            node = leaf(doc, lower(doc["text"]) if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 0 else doc["text"])
            for before, after in proof:
                node = digest("".join([*before, node, *after]))
            hashed = digest("".join(other for before, after in proof for other in before + after))
            want.add((doc["doc_id"], tree[0][i], tree[-1][0], top[-1][0], hashed, node, node == top[-1][0]))
    return want


@pytest.mark.parametrize("height", [1, 3])  # with one level to a block, the trees have several tiers of blocks
def test_proofs_match_a_plain_tree(spark, corpus_dir, corpus_rows, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** height)
    found = {tuple(row) for row in queries.proven_documents(spark, corpus_dir).collect()}
    assert found == expected(corpus_rows[0])
    assert {row[-1] for row in found} == {True, False}


def test_log_positions_follow_from_level_and_index():
    for size in [1, 2, 8, 9, 63, 64, 65, 300, 512]:
        nodes = [str(random.Random(i).random()) for i in range(size)]
        tree, height = levels(nodes), manifest.levels_above(size)
        log = manifest.build_log(nodes, height)
        assert len(tree) == height + 1 and len(log) == sum(map(len, tree))
        for level, own in enumerate(tree):
            assert [log[manifest.log_position(level, i, size)] for i in range(len(own))] == own


def test_repeated_rows_and_missing_keys_have_proofs_of_their_own(spark, empty_dir):
    rows = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "y"), (1, None, "y")], "id long, kind string, text string")
    from pyspark.sql import functions as F

    proven = manifest.prove_rows(rows, manifest.row_digest("id", "text"), tree="kind", key="id", keep={"text": F.col("text")})
    proven = proven.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(proven) == 5 and len({row.root for row in proven}) == 1 and all(row.folded == row.root for row in proven)
    assert queries.proven_documents(spark, empty_dir).collect() == []
