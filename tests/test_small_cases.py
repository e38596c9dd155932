"""Labels, social tokens, large runs, thresholds and custom tokens on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.columns import parse_label
from reviewlens.operators import evaluation as E
from reviewlens.operators.models import baseline_chain
from reviewlens.plans import queries as Q


def test_labels_are_decimal_numbers_only(spark):
    cells = ["nan", "inf", "1d", "1f", "0x1p0", "pos", "", None, " 1", " 1.0\t", "0", "8", "-.5"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r[1] for r in sorted(rows.select("i", parse_label(F.col("c"))).collect())]
    assert got == [None] * 8 + [1.0, 1.0, 0.0, 8.0, -0.5]


@pytest.mark.parametrize("text, tokens", [
    ("see http://x.co/a, now", ["see", "http://x.co/a", ",", "now"]),
    ("8/10 at 8:30", ["8/10", "at", "8:30"]),
    ("note:Paul", ["note", ":", "Paul"]),
    ("call 555-123-4567 :) :D <3 -->", ["call", "555-123-4567", ":)", ":D", "<3", "-->"]),
])
def test_social_tokens(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "t string").select(T.tokenize_social(F.col("t"))).first()[0] == tokens


def test_areas_of_runs_with_billions_of_rows(spark, monkeypatch):
    counts = spark.createDataFrame([("r", 0.2, 5 * 10**9, 0), ("r", 0.8, 0, 5 * 10**9)], "run_id string, score double, n long, p long")
    monkeypatch.setattr(E, "score_counts", lambda *_: counts)
    assert [f(counts).first()["auc"] for f in (E.auc_from_scores, E.roc_area, E.auc_binned)] == [1.0] * 3


def test_threshold_with_the_best_f1(spark):
    rows = [("a", 1.0, 0.9), ("a", 0.0, 0.8), ("a", 1.0, 0.7), ("a", 0.0, 0.1), ("b", 0.0, 0.5), ("c", 1.0, 0.5), ("c", 0.0, 0.5)]
    got = {r.run_id: tuple(r)[1:] for r in E.choose_threshold(spark.createDataFrame(rows, "run_id string, label double, score double")).collect()}
    assert got["a"] == pytest.approx((0.7, 2 / 3, 1.0, 0.8, (1 + 2 / 3) / 2))
    assert got["b"] == (None,) * 5 and got["c"] == pytest.approx((0.5, 0.5, 1.0, 2 / 3, 0.5))


def test_worst_mistakes(spark, sf001):
    rows = Q.misclassified_reviews(spark, sf001).collect()
    assert rows and all(r.margin > 0 and 1 <= r["rank"] <= 50 for r in rows)
    by_run = sorted((r.run_id, r["rank"], -r.margin) for r in rows)
    assert all(a[2] <= b[2] for a, b in zip(by_run, by_run[1:]) if a[0] == b[0])


def test_custom_tokens(spark):
    pattern = Q.CUSTOM_TOKEN
    text = spark.createDataFrame([("It isn't well-made, (really)! OK",)], "t string")
    assert text.select(T.mark_negation(T.tokenize_pattern(F.col("t"), pattern))).first()[0] == ["It", "isn't", "well-made_NEG", "really_NEG", "!", "OK"]


def test_a_fit_uses_all_partitions(spark):
    rows = spark.range(2000).select((F.col("id") % 2).cast("double").alias("label"), F.when(F.col("id") % 2 == 0, "bad").otherwise("good").alias("review"))
    chain = baseline_chain(num_features=(64,), reg_params=(0.1,))
    assert chain.prepare(rows.repartition(8)).rdd.getNumPartitions() >= 8
    assert chain.fit(rows.repartition(8)).transform(rows).where("label != prediction").count() == 0
