"""Studies, product counts, splits with frequent ids, and odd rows that evaluation meets. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.porter import stem_tokens
from reviewlens.operators import evaluation as E
from reviewlens.operators import splits as S
from reviewlens.operators.lexicon import lexicon_polarity, modifiers_from_table
from reviewlens.streaming import products

SCORED = "run_id string, id string, label double, score double, prediction double"


@pytest.fixture(scope="module")
def reviews(spark):
    """Labelled reviews whose class shows in one of their words; some repeat."""
    draw = random.Random(2)
    rows = []
    for i in range(160):
        label = i % 2
        words = draw.choices(["the", "film", "was", "plot", "long"], k=8) + [draw.choice(["good", "great"] if label else ["bad", "awful"])]
        rows.append((f"{i % 150}_{9 if label else 2}", float(label), " ".join(words)))
    return spark.createDataFrame(rows, "id string, label double, review string")


@pytest.mark.parametrize("weights", [(0.6, 0.4), (1, 1, 1)])
def test_parts_keep_their_weights_when_ids_are_frequent(spark, weights):
    ids = ["hot"] * 3000 + [None] * 900 + [f"w{i % 7}" for i in range(1400)] + [str(i) for i in range(3700)]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id string, n int")
    found = [S.assign_parts(df, weights, "x").collect() for df in (rows.repartition(5), rows.coalesce(1))]
    assert {(r.n, r.part) for r in found[0]} == {(r.n, r.part) for r in found[1]}
    sizes, parts = Counter(r.part for r in found[0]), defaultdict(set)
    for row in found[0]:
        parts[row.id].add(row.part)
    assert all(len(own) == 1 for own in parts.values())
    for part, weight in enumerate(weights):
        share = weight / sum(weights)
        assert abs(sizes[part] / len(ids) - share) <= 0.01 + 3 * math.sqrt(share * (1 - share) / len(ids))


def test_runs_without_labels_and_odd_labels(spark):
    rows = [("unlabelled", "a", None, 0.5, 1.0), ("two", "a", 1.0, 0.9, 1.0), ("two", "b", 0.0, 0.2, 0.0), ("two", "c", 7.0, 0.99, 1.0)]
    df = spark.createDataFrame(rows, SCORED)
    for areas in (E.auc_from_scores, E.auc_from_predictions, E.auc_binned, E.roc_area, E.metrics_rows):
        got = {r["run_id"]: r["value" if areas is E.metrics_rows else "auc"] for r in areas(df).collect()}
        assert got["unlabelled"] is None and set(got) == {"unlabelled", "two"}
    best = E.choose_threshold(df).collect()
    assert [(r.run_id, r.threshold, r.f1, r.average_precision) for r in best] == [("two", 0.9, 1.0, 1.0)]


def test_stems_of_words_with_very_many_y(spark):
    rows = spark.createDataFrame([(["y" * 5000 + "ing", "syzygies", "flying"],)], "tokens array<string>")
    assert rows.select(stem_tokens(F.col("tokens"))).first()[0][1:] == ["syzygi", "fly"]


def test_modifiers_come_from_the_table(spark):
    text = spark.createDataFrame([(1, "blorp good")], "id int, review string")
    for negates, label in ((True, 0.0), (False, 1.0)):
        table = spark.createDataFrame([("blorp", 0.0, negates)], "term string, degree double, negates boolean")
        assert lexicon_polarity(text, {"good": 2.0}, modifiers=modifiers_from_table(table)).first()["polarized"] == label


def product_rows():
    """Made-up product reviews: re-sent ones, a late one, and some without a product, date or label."""
    draw, rows = random.Random(6), []
    for i in range(120):
        day = f"2015-{draw.randint(1, 4):02d}-{draw.randint(1, 28):02d} 10:00:00"
        text = " ".join(draw.choices(["slow", "loud", "broke", "it's", "The", "blue"], k=draw.randint(0, 5)))
        rows.append((i, draw.choice(["p1", "p1", "p2", "p3", None]), draw.choice([day, day, None]), draw.choice([1.0, 0.0, 0.0, None]), text))
    return rows + draw.choices(rows, k=40)


def product_table(spark, rows):
    return spark.createDataFrame(rows, "id long, product_id string, posted string, label double, review string").select(
        "id", "product_id", F.to_timestamp("posted").alias("posted_at"), "label", "review")


def test_streamed_counts_equal_the_batch_in_any_order(spark, workdir):
    rows = product_rows()
    whole = {tuple(r) for r in products.with_share(products.monthly_counts(product_table(spark, rows))).collect()}
    schema = product_table(spark, rows[:1]).schema
    random.Random(8).shuffle(rows)
    for i in range(3):  # each turn starts the query again from its checkpoint
        product_table(spark, rows[i::3]).write.parquet(f"{workdir}/arrivals/wave{i}")
        products.start_counting(spark, f"{workdir}/arrivals/*", schema, f"{workdir}/counts", f"{workdir}/checkpoint", "parquet").awaitTermination()
    assert {tuple(r) for r in products.read_counts(spark, f"{workdir}/counts").collect()} == whole
