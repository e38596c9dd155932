"""Feature operators: hashing, document frequencies, L1 weights, vocabulary and TF-IDF."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF

from reviewlens.operators import features as V
from reviewlens.plans import queries


def test_hashing_buckets_match_published_examples(spark):
    df = spark.createDataFrame([(["a", "bad", "good", "movie", "a"],), ([],)], "t array<string>")
    rows = V.with_sparse_arrays(V.hashed_counts(df, "t"), "raw_features").collect()
    assert rows[0]["indices"] == [369251, 669668, 734511, 899864]
    assert rows[0]["values"] == [2.0, 1.0, 1.0, 1.0]
    assert rows[1]["indices"] == [] and rows[1]["values"] == []


def test_hashed_counts_sum_to_token_count(spark, sf001):
    tokens = queries.baseline_tokens(spark, sf001)
    out = V.with_sparse_arrays(V.hashed_counts(tokens, "tokens"), "raw_features")
    for r in out.collect():
        assert sum(r["values"]) == len(r["tokens"])
        assert r["indices"] == sorted(set(r["indices"]))
    tf = HashingTF(numFeatures=1 << 20)
    assert tf.indexOf("terrible") == V.with_sparse_arrays(
        V.hashed_counts(spark.createDataFrame([(["terrible"],)], "t array<string>"), "t"), "raw_features"
    ).first()["indices"][0]


def test_idf_weights_small(spark):
    df = spark.createDataFrame([(["x", "y"],), (["x"],), (["x", "x"],)], "t array<string>")
    got = {r["term"]: (r["df"], r["idf"]) for r in V.idf_weights(df, "t").collect()}
    assert got["x"] == (3, 0.0)
    assert got["y"][0] == 1 and got["y"][1] == pytest.approx(math.log(2))


def test_l1_weights(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b"]), (2, [])], "i int, t array<string>")
    rows = {r["i"]: r for r in V.l1_term_weights(df, "t").collect()}
    assert rows[1]["terms"] == ["a", "b"] and rows[1]["weights"] == pytest.approx([1 / 3, 2 / 3])
    assert rows[2]["terms"] == [] and rows[2]["weights"] == []


def test_top_vocabulary_ties_by_term(spark):
    df = spark.createDataFrame([(["b", "a", "c", "c"],), (["a", "b", "d"],)], "t array<string>")
    rows = V.top_vocabulary(df, "t", 3).orderBy("rank").collect()
    assert [(r["rank"], r["term"], r["count"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_top_vocabulary_independent_of_partitioning(spark, sf001):
    tokens = queries._vocabulary_tokens(queries._reviews(spark, sf001), queries.stop_words(spark, sf001))
    one = V.top_vocabulary(tokens.coalesce(1), "tokens", 500).collect()
    many = V.top_vocabulary(tokens.repartition(7), "tokens", 500).collect()
    assert one == many


def test_vocabulary_tfidf_rows_have_unit_norm(spark, sf001):
    out = queries.vocabulary_tfidf(spark, sf001).collect()
    for r in out:
        if r["weights"]:
            assert sum(w * w for w in r["weights"]) == pytest.approx(1.0)
            assert all(w > 0 for w in r["weights"])
            assert r["terms"] == sorted(r["terms"])


def test_vocabulary_tfidf_formula(spark):
    df = spark.createDataFrame([(1, ["x", "y", "x"]), (2, ["x"]), (3, ["z"])], "id int, tokens array<string>")
    model = V.VocabularyTfidf(inputCol="tokens", outputCol="features", vocabSize=2).fit(df)
    assert V.vocabulary_of(model) == ["x", "y"]
    rows = {r["id"]: r for r in V.with_term_weights(model.transform(df), "features", V.vocabulary_of(model)).collect()}
    wx = 2 * (math.log(4 / 3) + 1)
    wy = 1 * (math.log(4 / 2) + 1)
    norm = math.hypot(wx, wy)
    assert rows[1]["terms"] == ["x", "y"] and rows[1]["weights"] == pytest.approx([wx / norm, wy / norm])
    assert rows[3]["terms"] == [] and rows[3]["weights"] == []


def test_feature_outputs_have_laws(spark, sf001):
    for r in queries.sentiment_features(spark, sf001).collect():
        if r["values"]:
            assert sum(r["values"]) == pytest.approx(1.0)
    base = queries.baseline_tfidf_features(spark, sf001).collect()
    assert all(0.0 not in r["values"] for r in base)
    shape = queries.feature_matrix_shape(spark, sf001).first()
    assert shape["n_docs"] == spark.read.parquet(f"{sf001}/labeled_reviews.parquet").count()
    assert 0 < shape["n_features"] <= 5000
