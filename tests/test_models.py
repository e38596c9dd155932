"""Models, chains and tuning: learning works, folds refit every stage, models save and reload."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from reviewlens.operators.features import LiveTfidf
from reviewlens.operators.models import baseline_chain, forest_chain, in_small_parts, influential_terms, over_all_buckets, score, sentiment_chain
from reviewlens.operators.stages import PorterStemmer
from reviewlens.plans import jobs, queries

# Made-up reviews with an obvious signal.
GOOD = ["great film, loved it", "wonderful and fun <br />great cast", "I loved the story, great"]
BAD = ["awful film, hated it", "terrible and dull <br />awful cast", "I hated the story, awful"]


def corpus(spark, copies=20):
    rows = []
    for i in range(copies):
        for j, t in enumerate(GOOD):
            rows.append((f"{i}{j}_9", "1", t))
        for j, t in enumerate(BAD):
            rows.append((f"{i}{j}_2", "0", t))
    return spark.createDataFrame(rows, "id string, label string, review string")


def test_separable_reviews_are_learned(spark):
    train = jobs.training_rows(corpus(spark))
    model = sentiment_chain(["the", "and", "i"], tokenizers=("whitespace",)).fit(train)
    test = spark.createDataFrame([("a", "great fun, loved it"), ("b", "awful, hated it"), ("c", None)],
                                 "id string, review string")
    out = {r["id"]: r for r in score(model, test, ["id"]).collect()}
    assert out["a"]["prediction"] == 1.0 and out["b"]["prediction"] == 0.0
    assert 0.0 <= out["c"]["probability"] <= 1.0


def test_probability_is_sigmoid_of_margin(spark):
    train = jobs.training_rows(corpus(spark))
    model = baseline_chain(reg_params=(0.01,)).fit(train)
    scored = model.transform(train).select("rawPrediction", "probability").collect()
    import math
    for r in scored[:10]:
        margin = r["rawPrediction"][1]
        assert r["probability"][1] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-9)


def test_vocabulary_is_fitted_on_training_rows_only(spark):
    train = jobs.training_rows(corpus(spark))
    held_out_word = "zzyzx"
    model = forest_chain(["the"], num_trees=5, max_depth=3).fit(train)
    vocab = model.stages[-2].stages[0].vocabulary if hasattr(model.stages[-2], "stages") else None
    vocab = vocab or [s for s in model.stages if hasattr(s, "vocabulary")][0].vocabulary
    assert held_out_word not in vocab and "great" in vocab


def test_term_weights_follow_the_class_and_change_sign_with_it(spark):
    # Made-up tokens: one term for each class, one for both, and a row without tokens.
    rows = [(1.0, ["great", "film"])] * 30 + [(0.0, ["awful", "film", "film"])] * 20 + [(0.0, None), (1.0, [])]
    df = spark.createDataFrame(rows, "label double, tokens array<string>")
    found = {r["term"]: r for r in influential_terms(df).collect()}
    swapped = {r["term"]: r for r in influential_terms(df.selectExpr("1 - label AS label", "tokens")).collect()}
    assert found.keys() == {"great", "awful", "film"}
    assert found["great"]["weight"] > 0 > found["awful"]["weight"]
    assert (found["film"]["n_positive"], found["film"]["n_negative"]) == (30, 20)
    for term, row in found.items():
        assert swapped[term]["weight"] == pytest.approx(-row["weight"], abs=1e-4)
    assert influential_terms(df.limit(0)).count() == 0


def test_saved_model_reloads_with_equal_output(spark, workdir):
    train = jobs.training_rows(corpus(spark))
    model = sentiment_chain(["the"], tokenizers=("social",)).fit(train)
    path = os.path.join(workdir, "model")
    model.save(path)
    again = PipelineModel.load(path)
    a = score(model, train, ["id"]).orderBy("id").collect()
    b = score(again, train, ["id"]).orderBy("id").collect()
    assert [(r["id"], r["prediction"]) for r in a] == [(r["id"], r["prediction"]) for r in b]


def test_mlp_predicts_every_row(spark, sf0001):
    out = queries.mlp_classifier(spark, sf0001)
    rows = out.collect()
    embeddings = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    assert len(rows) == embeddings.count()
    assert {r["prediction"] for r in rows} <= {0.0, 1.0, None}


def test_unknown_algorithm_fails_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.train_and_predict_files(spark, "/nonexistent/a", "/nonexistent/b", "/x", "/y", algorithm="forest")


def test_training_rows_keep_only_zero_and_one(spark):
    df = spark.createDataFrame([("a", "1"), ("b", " 0"), ("c", "8"), ("d", "pos"), ("e", None), ("f", "1.0")],
                               "id string, label string")
    assert sorted(r["id"] for r in jobs.training_rows(df).collect()) == ["a", "b", "f"]


def test_kept_buckets_are_those_that_tell_rows_apart(spark):
    rows = [(Vectors.sparse(8, {0: 1.0, 2: 2.0, 5: 1.0}),), (Vectors.sparse(8, {0: 3.0, 5: 1.0}),), (Vectors.sparse(8, {0: 1.0}),)]
    df = spark.createDataFrame(rows, ["raw_features"])
    found = [r[0].toArray().tolist() for r in LiveTfidf().fit(df).transform(df).select("features").collect()]
    assert found == [pytest.approx([2 * math.log(4 / 2), math.log(4 / 3)]), pytest.approx([0, math.log(4 / 3)]), [0, 0]]
    assert LiveTfidf().fit(df.limit(1)).transform(df).first()["features"].size == 0


def test_stages_that_learn_nothing_run_ahead_of_the_fits(spark):
    chain = sentiment_chain([], tokenizers=("social", "whitespace"), ns=(1, 2), reg_params=(0.1, 0.01))
    groups = chain.ahead()
    assert [places for places, _ in groups] == [[0, 1], [2, 3], [4, 5], [6, 7]]
    for places, ahead in groups:
        assert all(isinstance(stage, Estimator) for stage in ahead.tail.getStages())
        assert ahead.labels == [chain.labels[place] for place in places]
        assert (ahead.prep[-2].getInputCol(), ahead.prep[-2].getN()) == (f"stemmed_{ahead.labels[0]['tokenizer']}", ahead.labels[0]["n"])


def test_forests_read_rows_in_parts_of_bounded_size(spark):
    parts = in_small_parts(spark.range(1000).coalesce(1), 100).rdd.glom().map(len).collect()
    assert len(parts) == 10 and max(parts) <= 110
    assert in_small_parts(spark.range(100).coalesce(1), 100).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("stem", [
    lambda df: PorterStemmer(inputCol="tokens", outputCol="stems").transform(df),
    lambda df: queries._sentiment_tokens(df, []),
])
def test_stemming_hands_over_few_texts_at_once(spark, stem):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 10_000)
        stem(spark.createDataFrame([("a", "good films", ["films"])], "id string, review string, tokens array<string>"))
        assert int(spark.conf.get(setting)) <= 500
    finally:
        spark.conf.set(setting, before)


def test_scoring_does_not_choose_live_buckets_again(spark):
    rows = spark.createDataFrame([(float(i % 2), ["good" if i % 3 else "bad", f"w{i % 7}"]) for i in range(40)], "label double, words array<string>")
    chain = baseline_chain(num_features=(64,), reg_params=(0.1,))
    hashing, tfidf, regression = chain.tail.getStages()
    hashed = hashing.transform(rows)
    choice = tfidf.fit(hashed)
    fitted = regression.fit(choice.transform(hashed))
    wanted = [r[0] for r in fitted.transform(choice.transform(hashed)).select("probability").collect()]
    whole = PipelineModel(stages=over_all_buckets(choice, fitted))
    assert [r[0] for r in whole.transform(hashed).select("probability").collect()] == wanted
    assert len(chain.fit_tail(rows).stages[-1].coefficients) == 64


def test_gradients_over_many_features_stay_off_the_driver(spark, monkeypatch):
    # Made-up rows: hardly any word is in two of them, so there are more live buckets than the driver takes gradients of.
    rows = spark.createDataFrame(
        [(float(i % 2), ["good" if i % 3 else "bad", *(f"w{i * 190 + j}" for j in range(200))]) for i in range(240)], "label double, stemmed_social array<string>")
    (_, chain), = sentiment_chain([]).ahead()
    counted = chain.prep[-1].transform(chain.prep[-2].transform(rows))
    tfidf, regression = chain.tail.getStages()
    features = tfidf.fit(counted).transform(counted)
    width = features.first()["live_features"].size
    assert width > 1 << 15
    sent, collect = [], RDD.collect

    def noted(rdd):
        found = collect(rdd)
        sent.append(sum(np.size(value) for row in found for value in (row if isinstance(row, tuple) else [row])))
        return found

    monkeypatch.setattr(RDD, "collect", noted)
    fitted = regression.fit(features)
    assert len(sent) > 3 and sum(sent) < 2 * width
    wanted = LogisticRegression(featuresCol="live_features", regParam=0.1).fit(features)
    a, b = ([row[0][1] for row in model.transform(features).select("probability").collect()] for model in (fitted, wanted))
    assert a == pytest.approx(b, abs=1e-4)
