"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def test_repeated_rows_and_rows_without_an_id_are_reduced_to_one(spark):
    rows = [(1, "one text", "a")] * 3 + [(2, "another", "a"), (3, "Another", "b"), (None, "no id", "a"), (None, "no id", "a"),
                                        (None, "another", "a"), (4, "alone", "b"), (3, "other text of this id", "b")]
    got = corpus_pipeline.one_of_each_text(spark, table(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(1, "one text"), (3, "Another"), (None, "no id"), (4, "alone"), (3, "other text of this id")])


def test_near_copies_without_an_id_go(spark):
    words = [f"w{i}" for i in range(200)]
    near = " ".join([*words[:100], "changed", *words[101:]])
    rows = [(None, near, "a"), (8, " ".join(words), "a"), (None, "something else", "a")]
    got = corpus_pipeline.one_of_each_class(spark, table(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in got} == {(8, " ".join(words)), (None, "something else")}


def test_mix_takes_each_row_as_often_as_planned(spark):
    rows = [(1, "two words", "a")] * 4 + [(None, "no id here", "b"), (None, "nor one here now", "b")] + [(i, "w " * 30, "c") for i in range(5, 9)]
    docs = table(spark, rows).coalesce(1)
    planned = Counter()
    for row in mix_sources(docs, carried=("text",)).collect():
        planned[row.doc_id, row.text] += row.copies
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert got == +planned and got[1, "two words"] > 4 and got[None, "no id here"] > 0


def test_texts_stay_when_no_language_is_named(spark):
    rows = [(1, "clean text", "a"), (2, "é", "a"), (3, "12 %%", "a"), (4, None, "a"), (5, "", "a")]
    docs = table(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.recognised_languages(spark, docs, "").collect()} == {1, 2}


def test_texts_that_share_an_id_stay_apart(spark, workdir):
    near = " ".join(f"w{i}" for i in range(100))
    rows = [(1, near, "a"), (3, near + " more", "a"), (3, "something else", "b"), (3, "a third text", "b"), (None, near, "b")]
    table(spark, rows).repartition(3).write.parquet(f"{workdir}/docs")
    docs = spark.read.parquet(f"{workdir}/docs")
    assert {(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_class(spark, docs, "").collect()} == {
        (1, near), (3, "something else"), (3, "a third text")}
    assert corpus_pipeline.one_of_each_text(spark, docs, "").count() == 4
