"""End-to-end jobs: train and predict, train and evaluate, the forest workflow, streaming.

Jobs take DataFrames or paths and write their outputs as new folders; each
returns a DataFrame read back from what it wrote, so callers see exactly the
persisted result and nothing is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlens.functions.columns import parse_label
from reviewlens.operators import evaluation as E
from reviewlens.operators.models import Chain, baseline_chain, forest_chain, score, sentiment_chain
from reviewlens.operators.splits import SIDE_TEST, SIDE_TRAIN, exact_split, split_parts
from reviewlens.operators.tuning import cross_validate
from reviewlens.session import epoch_seconds
from reviewlens.sources import readers, writers

ALGORITHMS = ("sentimental", "baseline")
HOLDOUT_WEIGHTS = (0.6, 0.4)
HOLDOUT_SEED = 1234


def with_double_label(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Cast a text label to double (bad values null); leave a numeric label as it is."""
    if isinstance(df.schema[label_col].dataType, StringType):
        return df.withColumn(label_col, parse_label(F.col(label_col)))
    return df.withColumn(label_col, F.col(label_col).cast("double"))


def training_rows(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows whose label reads as exactly 0 or 1."""
    return with_double_label(df, label_col).filter(F.col(label_col).isin(0.0, 1.0))


def choose_chain(algorithm: str, stop_words: list[str]) -> Chain:
    """The model chain by name: ``sentimental`` (default) or ``baseline``."""
    if algorithm == "sentimental":
        return sentiment_chain(stop_words)
    if algorithm == "baseline":
        return baseline_chain()
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def check_pattern(spark: SparkSession, pattern: str) -> str:
    """The pattern, if it is a valid regular expression; a job checks it before it reads anything."""
    spark.range(1).select(F.regexp_extract_all(F.lit("a"), F.lit(pattern), 0)).collect()
    return pattern


def union_corpora(train: DataFrame, *others: DataFrame) -> DataFrame:
    """Append further ``(id, label, review)`` corpora to a training corpus by column name, keeping duplicates."""
    out = with_double_label(train).select(F.col("id").cast("string"), "label", "review")
    for other in others:
        out = out.unionByName(
            with_double_label(other).select(F.col("id").cast("string").alias("id"), "label", "review")
        )
    return out


def split_by_label(corpus: DataFrame, label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """(negative, positive) parts of a labelled corpus; other labels belong to neither."""
    lab = F.col(label_col).cast("double")
    return corpus.filter(lab == 0.0), corpus.filter(lab == 1.0)


def _predict_and_persist(spark: SparkSession, model: PipelineModel, reviews: DataFrame, folder: str) -> DataFrame:
    """Score ``reviews`` once, store ``id, prediction`` as Parquet and return the stored table."""
    target = f"{folder.rstrip('/')}/predictions"
    score(model, reviews, ["id"]).select("id", "prediction").write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


@dataclass
class RunOutput:
    predictions: DataFrame
    submission_folder: str
    metrics_folder: str | None = None
    model: PipelineModel | None = None


def train_and_predict(
    spark: SparkSession,
    labeled: DataFrame,
    unlabeled: DataFrame,
    output_path: str,
    work_folder: str,
    algorithm: str = "sentimental",
    stop_words: list[str] | None = None,
    epoch: int | None = None,
    parallelism: int | None = None,
) -> RunOutput:
    """Tune the named model by 3-fold cross-validation on all training rows and score ``unlabeled``."""
    chain = choose_chain(algorithm, list(stop_words or []))
    epoch = epoch_seconds() if epoch is None else epoch
    outcome = cross_validate(training_rows(labeled), chain, parallelism=parallelism)
    predictions = _predict_and_persist(spark, outcome.model, unlabeled, work_folder)
    folder = writers.write_submission_text(predictions, output_path, epoch)
    return RunOutput(predictions, folder, model=outcome.model)


def train_and_predict_files(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_path: str,
    work_folder: str,
    algorithm: str = "sentimental",
    stop_words: list[str] | None = None,
    epoch: int | None = None,
    label_col: str = "label",
) -> RunOutput:
    """The default run from review files: the model name is checked before anything is read."""
    choose_chain(algorithm, list(stop_words or []))
    labeled = readers.read_labeled_tsv(spark, labeled_path, label_col=label_col)
    unlabeled = readers.read_unlabeled_tsv(spark, unlabeled_path)
    return train_and_predict(spark, labeled, unlabeled, output_path, work_folder, algorithm, stop_words, epoch)


def train_and_evaluate(
    spark: SparkSession,
    labeled: DataFrame,
    unlabeled: DataFrame,
    output_path: str,
    work_folder: str,
    algorithm: str = "sentimental",
    stop_words: list[str] | None = None,
    epoch: int | None = None,
    parallelism: int | None = None,
) -> RunOutput:
    """Tune on 60% of the training rows, judge on 40% by AUC from predictions, score ``unlabeled``.

    The metric line goes to ``<output_path>_metrics_<epoch>``, the submission to
    ``<output_path>_<epoch>``; the unlabelled rows are scored by the 60% model.
    """
    chain = choose_chain(algorithm, list(stop_words or []))
    epoch = epoch_seconds() if epoch is None else epoch
    train, held_out = split_parts(training_rows(labeled), HOLDOUT_WEIGHTS, HOLDOUT_SEED)
    outcome = cross_validate(train, chain, parallelism=parallelism)
    judged = score(outcome.model, held_out, ["label"]).withColumn("run_id", F.lit("evaluation"))
    metrics = E.metrics_rows(judged)
    base = work_folder.rstrip("/")
    metrics_folder = writers.write_metrics(metrics, f"{base}/metrics_table", f"{output_path}_metrics", epoch)
    predictions = _predict_and_persist(spark, outcome.model, unlabeled, work_folder)
    folder = writers.write_submission_text(predictions, output_path, epoch)
    summary = spark.read.parquet(f"{base}/metrics_table").select("metric", "value")
    return RunOutput(summary, folder, metrics_folder, outcome.model)


def train_and_evaluate_files(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_path: str,
    work_folder: str,
    algorithm: str = "sentimental",
    stop_words: list[str] | None = None,
    epoch: int | None = None,
    label_col: str = "label",
) -> RunOutput:
    choose_chain(algorithm, list(stop_words or []))
    labeled = readers.read_labeled_tsv(spark, labeled_path, label_col=label_col)
    unlabeled = readers.read_unlabeled_tsv(spark, unlabeled_path)
    return train_and_evaluate(spark, labeled, unlabeled, output_path, work_folder, algorithm, stop_words, epoch)


# Evaluation tables of held-out 0/1 predictions; the ROC tables use the prediction as the score.
EVALUATION_TABLES = {
    "confusion_matrix": E.confusion_matrix,
    "confusion_matrix_normalized": E.confusion_matrix_normalized,
    "roc_curve": lambda df: E.roc_curve(df, score_col="prediction"),
    "roc_area": lambda df: E.roc_area(df, score_col="prediction"),
    "classification_report": E.classification_report,
}


def forest_workflow(
    spark: SparkSession,
    labeled: DataFrame,
    unlabeled: DataFrame,
    stop_words: list[str],
    work_folder: str,
    num_trees: int = 100,
    max_depth: int = 10,
) -> DataFrame:
    """Exact 80/20 split, forest on vocabulary TF-IDF, held-out predictions and evaluation tables.

    The vocabulary and document frequencies are fitted on the training part only.
    Writes ``test_predictions``, the evaluation tables (ROC on the 0/1 predictions)
    and ``unlabeled_predictions`` from a second forest fitted on every training row.
    """
    base = work_folder.rstrip("/")
    rows = training_rows(labeled).select(F.col("id").cast("string").alias("id"), "label", "review")
    split = exact_split(rows, 0.2, 42)
    chain = forest_chain(stop_words, num_trees=num_trees, max_depth=max_depth)
    model = chain.fit(split.filter(F.col("side") == SIDE_TRAIN))
    test_path = f"{base}/test_predictions"
    score(model, split.filter(F.col("side") == SIDE_TEST), ["id", "label"]).select(
        "id", "label", "prediction"
    ).write.mode("errorifexists").parquet(test_path)
    held_out = spark.read.parquet(test_path)

    judged = held_out.withColumn("run_id", F.lit("forest"))
    for name, fn in EVALUATION_TABLES.items():
        fn(judged).write.mode("errorifexists").parquet(f"{base}/{name}")

    full_model = chain.fit(rows)
    score(full_model, unlabeled, ["id"]).select("id", "prediction").write.mode("errorifexists").parquet(
        f"{base}/unlabeled_predictions"
    )
    return held_out
