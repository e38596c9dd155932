"""End-to-end jobs on the small tables: outputs written, evaluation tables agree with their operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E
from reviewlens.plans import jobs, queries

from rowsets import as_multiset


def test_forest_workflow_writes_consistent_tables(spark, sf001, workdir):
    labeled = queries.labeled(spark, sf001)
    unlabeled = queries.unlabeled(spark, sf001)
    held_out = jobs.forest_workflow(spark, labeled, unlabeled, queries.stop_words(spark, sf001), workdir,
                                    num_trees=10, max_depth=5)
    n = jobs.training_rows(labeled).count()
    assert held_out.count() == -(-n // 5)
    judged = held_out.withColumn("run_id", F.lit("forest"))
    for name, fn in jobs.EVALUATION_TABLES.items():
        written = spark.read.parquet(os.path.join(workdir, name))
        expected = fn(judged)
        cols = expected.columns
        assert written.columns == cols
        assert as_multiset(written.collect(), cols) == as_multiset(expected.collect(), cols)
    curve = spark.read.parquet(os.path.join(workdir, "roc_curve")).orderBy("step").collect()
    area = spark.read.parquet(os.path.join(workdir, "roc_area")).first()["auc"]
    trapezoid = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert abs(area - trapezoid) < 1e-9
    predicted = spark.read.parquet(os.path.join(workdir, "unlabeled_predictions"))
    assert predicted.count() == unlabeled.count()


def test_union_corpora_keeps_every_row(spark, sf001):
    products = spark.read.parquet(os.path.join(sf001, "product_reviews.parquet"))
    out = queries.union_corpora(spark, sf001)
    expected = queries.labeled(spark, sf001).count() + products.filter(F.col("label").isin(0.0, 1.0)).count()
    assert out.count() == expected
    assert dict(out.dtypes) == {"id": "string", "label": "double", "review": "string"}


def test_evaluation_table_names_match_operators():
    assert set(jobs.EVALUATION_TABLES) == {
        "confusion_matrix", "confusion_matrix_normalized", "roc_curve", "roc_area", "classification_report"}
    assert E.TOTAL_ROW_NAME == "avg / total"


def _write_review_file(path, header, rows):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\t".join(header) + "\n")
        for row in rows:
            fh.write("\t".join('"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"' for v in row) + "\n")


def test_command_line_runs_fit_and_evaluate(spark, workdir, capsys):
    from reviewlens.__main__ import main

    # Made-up reviews with an obvious signal.
    good = ["great film, loved it", "wonderful and fun <br />great cast"]
    bad = ["awful film, hated it", "terrible and dull <br />awful cast"]
    labeled = [(f"{i}{j}_9", "1", t) for i in range(15) for j, t in enumerate(good)]
    labeled += [(f"{i}{j}_2", "0", t) for i in range(15) for j, t in enumerate(bad)]
    train, test = os.path.join(workdir, "train.tsv"), os.path.join(workdir, "test.tsv")
    _write_review_file(train, ["id", "label", "review"], labeled)
    _write_review_file(test, ["id", "review"], [("1_9", "loved it, great"), ("2_1", "hated it, awful")])
    main(["--algorithm", "baseline", "--train", train, "--test", test, "--output", os.path.join(workdir, "out")])
    main(["--evaluate", "--train", train, "--test", test, "--output", os.path.join(workdir, "eval")])
    printed = capsys.readouterr().out
    folders = [line.split(": ", 1)[1] for line in printed.splitlines() if line.startswith("submission lines")]
    assert len(folders) == 2
    for folder in folders:
        lines = sorted(r[0] for r in spark.read.text(folder).collect())
        assert lines == ['"1_9",1', '"2_1",0']
    assert any(line.startswith("metrics: ") for line in printed.splitlines())
