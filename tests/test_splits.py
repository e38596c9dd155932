"""Splits, samples and folds: exact counts, repeatability and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens.operators import splits as S


def test_exact_split_counts_with_copies(spark):
    # Made-up rows: 3,000 distinct rows plus one row copied 25,000 times.
    rows = [(f"{i}_1", "text %d" % (i % 97)) for i in range(3000)] + [("hot_9", "same text")] * 25000
    df = spark.createDataFrame(rows, "id string, review string")
    out = S.exact_split(df, 0.2, 42)
    n = len(rows)
    sides = {r["side"]: r["count"] for r in out.groupBy("side").count().collect()}
    assert sides["test"] == math.ceil(n / 5)
    assert sides["test"] + sides["train"] == n
    assert out.groupBy("id", "review").count().filter("id = 'hot_9'").first()["count"] == 25000


def test_exact_split_same_under_repartition(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    a = S.exact_split(df.coalesce(1), 0.2, 42).groupBy("id", "label", "review", "side").count().collect()
    b = S.exact_split(df.repartition(5), 0.2, 42).groupBy("id", "label", "review", "side").count().collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_holdout_split_is_repeatable_and_seeded(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    a = {(r["id"], r["side"]) for r in S.holdout_split(df.repartition(3)).collect()}
    b = {(r["id"], r["side"]) for r in S.holdout_split(df.coalesce(1)).collect()}
    c = {(r["id"], r["side"]) for r in S.holdout_split(df, seed=99).collect()}
    assert a == b and a != c
    n = df.count()
    share = sum(1 for _, s in a if s == "train") / len(a)
    assert abs(share - 0.6) <= 0.01 + 3 * math.sqrt(0.24 / n)


def test_sample_grows_with_fraction(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    small = {r["id"] for r in S.sample_by_id(df, 0.1).collect()}
    large = {r["id"] for r in S.sample_by_id(df, 0.3).collect()}
    assert small <= large and len(large) > len(small)


def test_folds_cover_rows(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labeled_reviews.parquet")
    folds = S.assign_folds(df, 3).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2]
    assert sum(r["count"] for r in folds) == df.count()
    assert S.assign_folds(df, 3).filter(F.col("fold").isNull()).count() == 0
