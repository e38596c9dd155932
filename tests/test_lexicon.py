"""Lexicon polarity on hand-written cases and on the labelled corpus."""

from __future__ import annotations

import os

import pytest

from reviewlens.operators.lexicon import lexicon_polarity
from reviewlens.plans import queries

LEXICON = {"good": 2.0, "bad": -2.0, ":)": 1.5}


@pytest.mark.parametrize("text,expected", [
    ("good", 1.0), ("not good", 0.0), ("good bad", 0.0), ("bad but good", 1.0), ("", 0.0), (None, 0.0),
    ("nothing here", 0.0), ("GOOD! meh", 1.0), ("so good", 1.0), ("it isn't good", 0.0), ("fine :)", 1.0),
    ("good but bad", 0.0),
])
def test_polarity_cases(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "id int, review string")
    assert lexicon_polarity(df, LEXICON, clean_markup=False).first()["polarized"] == expected


def test_polarity_keeps_every_row_and_report_counts(spark, sf001):
    out = queries.lexicon_polarity(spark, sf001)
    assert out.count() == spark.read.parquet(os.path.join(sf001, "labeled_reviews.parquet")).count()
    assert set(r[0] for r in out.select("polarized").distinct().collect()) <= {0.0, 1.0}
    report = {r["class_name"]: r for r in queries.lexicon_polarity_report(spark, sf001).collect()}
    total = report["avg / total"]
    assert total["n_true"] == queries.training(spark, sf001).count()
    assert sum(r["n_correct"] for k, r in report.items() if k != "avg / total") == total["n_correct"]
