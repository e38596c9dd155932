"""Evaluation aggregates: worked examples, laws, and agreement with brute force and Spark's evaluator."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E

SCHEMA = "run_id string, label double, score double, prediction double"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def counts_frame(spark, tp, fn, fp, tn, run="r"):
    rows = [(run, 1.0, 0.9, 1.0)] * tp + [(run, 1.0, 0.1, 0.0)] * fn + [(run, 0.0, 0.8, 1.0)] * fp + [(run, 0.0, 0.2, 0.0)] * tn
    return frame(spark, rows)


def by_run(df, col):
    return {r["run_id"]: r[col] for r in df.collect()}


def brute_auc(rows):
    pos = [s for _, l, s, _ in rows if l == 1.0]
    neg = [s for _, l, s, _ in rows if l == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_from_predictions_example(spark):
    df = counts_frame(spark, 3, 1, 2, 4)
    assert by_run(E.auc_from_predictions(df), "auc")["r"] == pytest.approx(17 / 24)


def test_classification_report_example(spark):
    rows = E.classification_report(counts_frame(spark, 3, 1, 2, 4)).collect()
    one = next(r for r in rows if r["label"] == 1.0)
    assert (one["precision"], one["recall"], one["support"]) == (pytest.approx(0.6), pytest.approx(0.75), 4)
    assert one["f1"] == pytest.approx(2 / 3)
    assert one["class_name"] == "negative"  # position 2 of [positive, negative]
    total = next(r for r in rows if r["class_name"] == "avg / total")
    assert total["label"] is None and total["support"] == 10


def test_confusion_matrix_keeps_empty_cells(spark):
    rows = [("m", 1.0, 1.0, 1.0), ("m", 0.0, 1.0, 1.0), ("m", None, 1.0, 1.0)]
    cells = {(r["label"], r["prediction"]): r["n"] for r in E.confusion_matrix(frame(spark, rows)).collect()}
    assert cells == {(0.0, 0.0): 0, (0.0, 1.0): 1, (1.0, 0.0): 0, (1.0, 1.0): 1}
    shares = {(r["label"], r["prediction"]): r["share"] for r in E.confusion_matrix_normalized(frame(spark, rows)).collect()}
    assert shares[(0.0, 1.0)] == 1.0 and shares[(1.0, 0.0)] == 0.0


def test_auc_laws_and_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for run in ("a", "b", "c"):
        for _ in range(300):
            label = rng.choice([0.0, 1.0, 1.0, None])
            score = round(rng.random() * (0.5 + (label or 0)), 2)
            rows.append((run, label, score, 1.0 if score > 0.5 else 0.0))
    rows += [("flat", 1.0, 0.3, 1.0), ("flat", 0.0, 0.3, 1.0), ("flat", 1.0, 0.3, 0.0)]
    rows += [("single", 1.0, 0.3, 1.0), ("single", 1.0, 0.5, 1.0)]
    df = frame(spark, rows)
    got = by_run(E.auc_from_scores(df), "auc")
    area = by_run(E.roc_area(df), "auc")
    binned = by_run(E.auc_binned(df), "auc")
    for run in ("a", "b", "c", "flat"):
        expected = brute_auc([r for r in rows if r[0] == run])
        assert got[run] == pytest.approx(expected, abs=1e-12)
        assert area[run] == pytest.approx(expected, abs=1e-12)
        assert binned[run] == pytest.approx(expected, abs=1e-9)
    assert got["flat"] == 0.5
    assert got["single"] is None and area["single"] is None
    reversed_df = df.withColumn("score", -F.col("score"))
    assert by_run(E.auc_from_scores(reversed_df), "auc")["a"] == pytest.approx(1 - got["a"])


def test_auc_matches_spark_evaluator(spark):
    rng = random.Random(5)
    rows = [("r", float(rng.random() < 0.4), round(rng.random(), 1), 0.0) for _ in range(500)]
    df = frame(spark, rows)
    ours = by_run(E.auc_from_scores(df), "auc")["r"]
    vec = spark.createDataFrame([(Vectors.dense([-s, s]), l) for _, l, s, _ in rows], ["rawPrediction", "label"])
    theirs = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_auc_binned_within_tolerance_when_merging(spark):
    rng = random.Random(9)
    rows = [("r", float(rng.random() < 0.5), rng.random(), 0.0) for _ in range(5000)]
    df = frame(spark, rows)
    exact = by_run(E.auc_from_scores(df), "auc")["r"]
    binned = by_run(E.auc_binned(df), "auc")["r"]
    negatives = sum(1 for r in rows if r[1] == 0.0)
    # Groups of 5 consecutive distinct scores: at most 5 negatives share a merged group.
    assert abs(binned - exact) <= 0.5 * 5 / negatives + 1e-12


def test_roc_curve_laws(spark):
    rng = random.Random(11)
    rows = [("r", float(rng.random() < 0.5), round(rng.random(), 1), 0.0) for _ in range(400)]
    rows += [("one", 1.0, 0.7, 1.0), ("one", 0.0, 0.2, 0.0)]
    pts = E.roc_curve(frame(spark, rows)).orderBy("run_id", "step").collect()
    for run in ("r", "one"):
        mine = [p for p in pts if p["run_id"] == run]
        assert [p["step"] for p in mine] == list(range(len(mine)))
        assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(mine, mine[1:]))
        assert (mine[-1]["fpr"], mine[-1]["tpr"]) == (1.0, 1.0)
    one = [(p["threshold"], p["fpr"], p["tpr"]) for p in pts if p["run_id"] == "one"]
    assert one == [(0.7, 0.0, 1.0), (0.2, 1.0, 1.0)]


def test_roc_curve_prepends_origin(spark):
    rows = [("r", 0.0, 0.9, 1.0), ("r", 1.0, 0.5, 1.0), ("r", 0.0, 0.1, 0.0)]
    pts = [(p["step"], p["threshold"], p["fpr"], p["tpr"]) for p in E.roc_curve(frame(spark, rows)).orderBy("step").collect()]
    assert pts == [(0, 1.9, 0.0, 0.0), (1, 0.9, 0.5, 0.0), (2, 0.5, 0.5, 1.0), (3, 0.1, 1.0, 1.0)]


def test_run_summary_single_class_run(spark):
    rows = [("maj", 1.0, 1.0, 1.0), ("maj", 0.0, 1.0, 1.0), ("maj", None, 1.0, 1.0), ("pos", 1.0, 0.2, 1.0)]
    summary = {r["run_id"]: r for r in E.run_metrics_summary(frame(spark, rows)).collect()}
    assert summary["maj"]["n_rows"] == 3 and summary["maj"]["n_labelled"] == 2
    assert summary["maj"]["auc_predictions"] == 0.5 and summary["maj"]["accuracy"] == 0.5
    assert summary["pos"]["auc_scores"] is None and summary["pos"]["auc_predictions"] is None


def test_metrics_rows_text(spark):
    rows = E.metrics_rows(counts_frame(spark, 3, 1, 2, 4)).collect()
    assert rows[0]["value"] == pytest.approx(17 / 24)
    assert rows[0]["line"] == f"Area under ROC: {rows[0]['value']!r}"
