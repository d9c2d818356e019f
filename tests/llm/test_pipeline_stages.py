"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_a_short_text_is_not_dropped_for_its_language(spark):
    said = {"en": "the quick brown fox is with that house", "fr": "le renard brun est dans la maison du village"}
    rows = [(i, f"{text} {i}", lang) for i in range(20) for lang, text in said.items()]
    rows += [(100, "Avec.", "fr"), (101, "Oui", "fr"), (102, "12 #", "fr"), (103, None, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(20), 100, 101}


def test_one_of_each_group_of_copies_stays_whatever_the_ids(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, words("a")), (None, words("b")), (None, words("b")), (7, words("c")), (7, words("c")), (7, words("d"))]
    rows += [(None, words("e")), (9, words("e")), (8, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    key = lambda row: (row[1], row[0] or 0)
    assert sorted(map(tuple, kept), key=key) == [
        (None, words("a")), (None, words("b")), (7, words("c")), (7, words("d")), (8, words("e")),
    ]


def test_filtering_stages_return_whole_documents_whatever_their_columns(spark):
    folder = str(data_root() / "sf0.001")
    extra = {c: F.col("doc_id") for c in ("score", "secrets", "predicted", "lang_pred", "doc", "whole_text")}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(extra)
    given = {row.doc_id: row for row in docs.collect()}
    # A key made up for the test.
    key = "AKIA" + "Q7" * 10
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "secrets":
            docs = docs.withColumn("text", F.concat(F.lit(f"{key} "), F.coalesce("text", F.lit(""))))
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert 0 < len(rows) <= len(given)
        assert all(row[c] == row.doc_id for row in rows for c in extra)
        if name == "secrets":
            assert all(row.text.startswith("[secret] ") and row.n_chars == len(row.text) for row in rows)
        else:
            assert all(row.text == given[row.doc_id].text for row in rows)
            docs = spark.createDataFrame(rows, kept.schema)
