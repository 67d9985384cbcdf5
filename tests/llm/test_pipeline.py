"""All stages of the corpus pipeline on a few documents."""

from __future__ import annotations

import corpus_pipeline
from foodweb.session import fresh_dir


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    # The credential is made up for the test.
    base = "the quick brown fox jumps over the lazy dog while seven other foxes look on from the far side of the old wall"
    texts = [base, base, base + " today", "12 34 !!", None, "une autre phrase tout à fait différente avec password = x7y8z9w0q1 au milieu du texte"]
    docs = spark.createDataFrame([(i, t, "fr" if i == 5 else "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = fresh_dir(spark, "test-corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [0, 5] and found[0].text == base
    assert "x7y8z9w0q1" not in found[5].text and found[5].n_chars == len(found[5].text)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {0, 5} and len({r.sequence_id for r in packed}) == 1


def test_without_labels_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !!", None), (3, None, "en"), (4, "漢字", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_one_row_of_each_group_stays(spark):
    one, other, third = (" ".join(f"{word}{i}" for i in range(30)) for word in ("one", "other", "third"))
    rows = [(5, one), (5, one), (3, one), (3, other), (None, other), (None, third), (None, third), (None, "alone"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (3, other), (None, third), (None, "alone"), (7, None)], key=str)


def test_columns_of_any_name_keep_their_values(spark):
    names = ("score", "rejected", "lang_pred", "_row", "key", "document", "size", "node")
    folder = fresh_dir(spark, "test-columns")
    docs = spark.createDataFrame([(i, f"the quick brown fox number {i} jumps over {i} dogs and {i} cats", "en", *(name + str(i) for name in names)) for i in range(3)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"`{name}` string" for name in names))
    docs.write.parquet(folder)
    kept = docs = spark.read.parquet(folder)
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
    assert sorted(kept.collect()) == sorted(docs.collect())
