"""Named queries over a folder of review tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``labeled_reviews``, ``unlabeled_reviews``, ``product_reviews``,
``model_outputs``, ``lexicon_terms`` and ``stop_terms``, and returns a
DataFrame. Jobs that write files put them in a new folder under the session's
output folder (``spark.reviewlens.output.dir``, else the checkpoint folder).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.columns import parse_label, submission_line
from reviewlens.functions.porter import stem_tokens as stem
from reviewlens.operators import evaluation as E
from reviewlens.operators import features as V
from reviewlens.operators.bounded import word_list
from reviewlens.operators.lexicon import lexicon_from_table, modifiers_from_table
from reviewlens.operators.lexicon import lexicon_polarity as polarize
from reviewlens.operators.models import (
    baseline_chain,
    embedding_features,
    forest_chain,
    perceptron,
    predict_embeddings,
    score,
    sentiment_chain,
    vector_lr_chain,
)
from reviewlens.operators.models import influential_terms as term_influence
from reviewlens.operators.splits import exact_split as exact_split_rows
from reviewlens.operators.splits import holdout_split as holdout_rows
from reviewlens.operators.splits import sample_by_id
from reviewlens.plans import jobs
from reviewlens.session import epoch_seconds, hand_over_few_texts, new_output_path, output_root
from reviewlens.sources.readers import read_table

SUBMISSION_RUN = "sentiment-2016-03-02T11:40"
SAMPLE_FRACTION = 0.1
SAMPLE_SALT = "sample"


# ---------------------------------------------------------------- inputs

def labeled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_reviews")


def labeled_cast(spark: SparkSession, folder: str) -> DataFrame:
    return labeled(spark, folder).select("id", parse_label(F.col("label")).alias("label"), "review")


def unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unlabeled_reviews")


def model_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_outputs")


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return word_list(read_table(spark, folder, "stop_terms"), "term")


def training(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.training_rows(labeled(spark, folder))


# ---------------------------------------------------------------- evaluation of scored runs

def auc_from_scores(spark, folder):
    """Per run: area under ROC of the scores, ties counting one half, with class counts."""
    return E.auc_from_scores(model_outputs(spark, folder))


def choose_threshold(spark, folder):
    """Per run: the score with the best F1, with its precision and recall, and the average precision."""
    return E.choose_threshold(model_outputs(spark, folder))


def compare_runs(spark, folder):
    """Per pair of runs: on how many reviews each is right, and which is better beyond chance."""
    return E.compare_runs(model_outputs(spark, folder))


def misclassified_reviews(spark, folder):
    """Per run: the 50 reviews it got wrong with the most confidence, with their text."""
    return E.worst_mistakes(model_outputs(spark, folder), labeled(spark, folder), 50)


def auc_from_predictions(spark, folder):
    """Per run: area under ROC of the 0/1 predictions, (TP/P + TN/N) / 2."""
    return E.auc_from_predictions(model_outputs(spark, folder))


def confusion_matrix(spark, folder):
    """Per run: rows by true and predicted class over every pair of its classes."""
    return E.confusion_matrix(model_outputs(spark, folder))


def confusion_matrix_normalized(spark, folder):
    """Per run: each confusion cell divided by its true-class total."""
    return E.confusion_matrix_normalized(model_outputs(spark, folder))


def roc_curve(spark, folder):
    """Per run: ROC points at each distinct score, collinear points dropped."""
    return E.roc_curve(model_outputs(spark, folder))


def roc_area(spark, folder):
    """Per run: trapezoid area under the ROC points."""
    return E.roc_area(model_outputs(spark, folder))


def classification_report(spark, folder):
    """Per run: precision, recall, F1 and support per class plus a weighted total row."""
    return E.classification_report(model_outputs(spark, folder))


def auc_binned(spark, folder):
    """Per run: area under ROC with the curve merged into about 1,000 score groups."""
    return E.auc_binned(model_outputs(spark, folder))


def run_metrics_summary(spark, folder):
    """Per run: row counts, class balance, accuracy and both areas under ROC side by side."""
    return E.run_metrics_summary(model_outputs(spark, folder))


def format_submission(spark, folder):
    """Every scored row as a submission line: quoted id, comma, class."""
    mo = model_outputs(spark, folder)
    return mo.select("run_id", "id", submission_line(F.col("id"), F.col("prediction")).alias("line"))


# ---------------------------------------------------------------- corpus checks, labels, samples

def cast_label(spark, folder):
    """Labelled reviews with the text label read as a double; bad labels become null."""
    return labeled_cast(spark, folder)


def validate_labeled_reviews(spark, folder):
    """Classify rows as ok / bad_label / no_text, write clean and quarantine tables, return both."""
    rows = labeled_cast(spark, folder)
    status = (
        F.when(F.col("label").isNull() | ~F.col("label").isin(0.0, 1.0), F.lit("bad_label"))
        .when(F.col("review").isNull() | (F.regexp_replace(F.col("review"), "(?U)\\s", "") == ""), F.lit("no_text"))
        .otherwise(F.lit("ok"))
    )
    classified = rows.withColumn("status", status)
    base = new_output_path(spark, "validated")
    classified.filter(F.col("status") == "ok").write.parquet(f"{base}/clean")
    classified.filter(F.col("status") != "ok").write.parquet(f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    quarantine.unionByName(clean).groupBy("status").count().write.parquet(f"{base}/status_counts")
    return clean.unionByName(quarantine).select("id", "label", "review", "status")


def read_sample_corpus(spark, folder):
    """A repeatable 10% sample of the labelled reviews, chosen by a hash of the id."""
    return sample_by_id(labeled_cast(spark, folder), SAMPLE_FRACTION, SAMPLE_SALT)


def union_corpora(spark, folder):
    """Labelled reviews followed by the negative and positive product reviews, duplicates kept."""
    products = read_table(spark, folder, "product_reviews").select("id", "label", "review")
    negative, positive = jobs.split_by_label(products)
    return jobs.union_corpora(labeled(spark, folder), negative, positive)


def holdout_split(spark, folder):
    """Labelled reviews with a train (about 60%) or test side from a seeded id hash."""
    return holdout_rows(labeled_cast(spark, folder), (0.6, 0.4), 1234)


def exact_split(spark, folder):
    """Labelled reviews with exactly ceil(20%) of rows marked test, from a seeded shuffle."""
    return exact_split_rows(labeled_cast(spark, folder), 0.2, 42)


# ---------------------------------------------------------------- text stages

def _reviews(spark, folder):
    return labeled(spark, folder).select("id", "review")


def strip_html(spark, folder):
    """Each review without markup, character references decoded."""
    return _reviews(spark, folder).select("id", T.strip_html(F.col("review")).alias("parsed"))


def tokenize_basic(spark, folder):
    """Each review lower-cased and cut at every single white-space character."""
    return _reviews(spark, folder).select("id", T.tokenize_basic(F.col("review")).alias("tokens"))


def tokenize_whitespace(spark, folder):
    """Each review cut into maximal runs of non-white-space characters."""
    return _reviews(spark, folder).select("id", T.tokenize_whitespace(F.col("review")).alias("tokens"))


def tokenize_social(spark, folder):
    """Each review cut into social-media tokens (URLs, emoticons, handles, hashtags kept)."""
    return _reviews(spark, folder).select("id", T.tokenize_social(F.col("review")).alias("tokens"))


CUSTOM_TOKEN = r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*|[.:;!?]"


def tokenize_custom(spark, folder, pattern=CUSTOM_TOKEN):
    """Tokens by a regular expression that the user supplies, with negation marked."""
    jobs.check_pattern(spark, pattern)
    return _reviews(spark, folder).select("id", T.mark_negation(T.tokenize_pattern(F.col("review"), pattern)).alias("tokens"))


def tokenize_words(spark, folder):
    """Each review cut into Treebank-style word tokens."""
    return _reviews(spark, folder).select("id", T.tokenize_words(F.col("review")).alias("tokens"))


def mark_negation(spark, folder):
    """White-space tokens of each review with negated clauses marked _NEG."""
    return _reviews(spark, folder).select(
        "id", T.mark_negation(T.tokenize_whitespace(F.col("review"))).alias("tokens"))


def remove_stopwords(spark, folder):
    """Basic tokens of each review without stop words (case ignored)."""
    words = stop_words(spark, folder)
    return _reviews(spark, folder).select(
        "id", T.remove_stopwords(T.tokenize_basic(F.col("review")), words).alias("tokens"))


def stem_tokens(spark, folder):
    """Basic tokens of each review reduced to Porter stems."""
    return _reviews(spark, folder).select("id", stem(T.tokenize_basic(F.col("review"))).alias("tokens"))


def ngrams(spark, folder):
    """Pairs of consecutive white-space tokens of each review."""
    return _reviews(spark, folder).select(
        "id", T.ngrams(T.tokenize_whitespace(F.col("review")), 2).alias("ngrams"))


def _baseline_tokens(df: DataFrame) -> DataFrame:
    return df.select("id", T.tokenize_basic(T.strip_html(F.col("review"))).alias("tokens"))


def baseline_tokens(spark, folder):
    """The baseline chain's tokens: markup removed, then basic tokens."""
    return _baseline_tokens(_reviews(spark, folder))


def _sentiment_tokens(df: DataFrame, words: list[str]) -> DataFrame:
    hand_over_few_texts(df.sparkSession)
    tokens = T.mark_negation(T.tokenize_whitespace(T.strip_html(F.col("review"))))
    return df.select("id", stem(T.remove_stopwords(tokens, words), keep_case=True).alias("tokens"))


def sentiment_tokens(spark, folder):
    """The sentiment chain's tokens: markup, white-space tokens, negation, stop words, stems."""
    return _sentiment_tokens(_reviews(spark, folder), stop_words(spark, folder))


def _polarized(spark, folder, reviews: DataFrame) -> DataFrame:
    lexicon = lexicon_from_table(read_table(spark, folder, "lexicon_terms"))
    return polarize(reviews, lexicon, modifiers=modifiers_from_table(read_table(spark, folder, "modifier_terms")))


def lexicon_polarity(spark, folder):
    """Each review as favourable (1.0) or not (0.0) by the words of the lexicon, with no training."""
    return _polarized(spark, folder, _reviews(spark, folder)).select("id", "polarized")


def lexicon_polarity_report(spark, folder):
    """Per class and in total: confusion counts and precision, recall, F1 of the lexicon labeller."""
    judged = _polarized(spark, folder, training(spark, folder)).select(
        F.lit("lexicon").alias("run_id"), "label", F.col("polarized").alias("prediction"))
    cm = E.confusion_matrix(judged)
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    per_true = cm.groupBy("label").agg(F.sum("n").alias("n_true"), F.sum(hit).alias("n_correct"))
    per_pred = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("n_predicted"))
    per_class = per_true.join(per_pred, "label", "inner")
    total = cm.agg(F.sum("n").alias("n_true"), F.sum(hit).alias("n_correct")).select(
        F.lit(None).cast("double").alias("label"), "n_true", "n_correct", F.col("n_true").alias("n_predicted"))
    counts = per_class.unionByName(total)
    report = E.classification_report(judged, class_names=("negative", "positive"))
    joined = report.join(counts, report["label"].eqNullSafe(counts["label"]), "inner")
    return joined.select(
        report["label"], "class_name",
        F.col("n_true").cast("long").alias("n_true"),
        F.col("n_predicted").cast("long").alias("n_predicted"),
        F.col("n_correct").cast("long").alias("n_correct"),
        "precision", "recall", "f1",
    )


# ---------------------------------------------------------------- features

def hashing_tf(spark, folder):
    """Per review: 2^20 hash buckets of its baseline tokens and their counts."""
    tokens = baseline_tokens(spark, folder)
    return V.with_sparse_arrays(V.hashed_counts(tokens, "tokens"), "raw_features").select("id", "indices", "values")


def idf_weights(spark, folder):
    """Per term: document frequency and inverse document frequency over the labelled corpus."""
    return V.idf_weights(baseline_tokens(spark, folder), "tokens")


def normalize_l1(spark, folder):
    """Per review: its distinct baseline tokens and their shares of the token count."""
    return V.l1_term_weights(baseline_tokens(spark, folder), "tokens").select("id", "terms", "weights")


def _vocabulary_tokens(df: DataFrame, words: list[str]) -> DataFrame:
    low = T.tokenize_whitespace(F.lower(T.strip_html(F.col("review"))))
    return df.select("id", T.remove_stopwords(low, words).alias("tokens"))


def top_vocabulary(spark, folder):
    """The 5,000 most frequent terms after stop words, ranked, ties by term."""
    tokens = _vocabulary_tokens(_reviews(spark, folder), stop_words(spark, folder))
    return V.top_vocabulary(tokens, "tokens", V.DEFAULT_VOCABULARY_SIZE)


def vocabulary_tfidf(spark, folder):
    """Per review: smoothed TF-IDF weights of its vocabulary terms, unit L2 norm."""
    tokens = _vocabulary_tokens(_reviews(spark, folder), stop_words(spark, folder))
    model = V.VocabularyTfidf(inputCol="tokens", outputCol="features").fit(tokens)
    weighted = model.transform(tokens)
    return V.with_term_weights(weighted, "features", V.vocabulary_of(model)).select("id", "terms", "weights")


def feature_matrix_shape(spark, folder):
    """Document count and feature count of the vocabulary TF-IDF matrix."""
    reviews = _reviews(spark, folder)
    tokens = _vocabulary_tokens(reviews, stop_words(spark, folder))
    n_features = V.top_vocabulary(tokens, "tokens", V.DEFAULT_VOCABULARY_SIZE).agg(
        F.count(F.lit(1)).alias("f"), F.lit(1).alias("k"))
    n_docs = reviews.agg(F.count(F.lit(1)).alias("d"), F.lit(1).alias("k"))
    return n_docs.join(n_features, "k", "inner").select(
        F.col("d").cast("long").alias("n_docs"), F.col("f").cast("long").alias("n_features"))


def baseline_tfidf_features(spark, folder):
    """Per review: IDF-weighted hashed counts of the baseline tokens."""
    counts = V.hashed_counts(baseline_tokens(spark, folder), "tokens")
    weighted = V.fitted_idf(counts, "raw_features", "features")
    return V.with_sparse_arrays(weighted, "features").select("id", "indices", "values")


def sentiment_features(spark, folder):
    """Per review: IDF-weighted, L1-scaled hashed counts of the sentiment tokens."""
    tokens = _sentiment_tokens(_reviews(spark, folder), stop_words(spark, folder))
    counts = V.hashed_counts(tokens, "tokens")
    weighted = V.fitted_idf(counts, "raw_features", "idf_features")
    from pyspark.ml.feature import Normalizer

    scaled = Normalizer(p=1.0, inputCol="idf_features", outputCol="features").transform(weighted)
    return V.with_sparse_arrays(scaled, "features").select("id", "indices", "values")


# ---------------------------------------------------------------- models

def logistic_regression(spark, folder):
    """Fit the baseline logistic regression on labelled reviews and score the unlabelled ones."""
    chain = baseline_chain(reg_params=(0.01,), max_iter=10)
    model = chain.fit(training(spark, folder))
    return score(model, unlabeled(spark, folder), ["id"]).select("id", "probability", "prediction")


def random_forest(spark, folder):
    """Fit a 100-tree forest on vocabulary TF-IDF and score the unlabelled reviews."""
    chain = forest_chain(stop_words(spark, folder))
    model = chain.fit(training(spark, folder))
    return score(model, unlabeled(spark, folder), ["id"]).select("id", "probability", "prediction")


def influential_terms(spark, folder):
    """Per vocabulary term: the reviews of each class that hold it and how strongly it speaks for a positive one."""
    rows = training(spark, folder)
    tokens = T.tokenize_whitespace(F.lower(T.strip_html(F.col("review"))))
    return term_influence(rows.select("label", T.remove_stopwords(tokens, stop_words(spark, folder)).alias("tokens")))


def _score_corpus_chain(spark, folder):
    return sentiment_chain(stop_words(spark, folder), tokenizers=("whitespace",), reg_params=(0.1,))


def score_corpus(spark, folder):
    """Fit the sentiment chain on labelled reviews and score the unlabelled ones."""
    model = _score_corpus_chain(spark, folder).fit(training(spark, folder))
    return score(model, unlabeled(spark, folder), ["id", "review"])


def mlp_classifier(spark, folder):
    """Fit a perceptron on the embedding vectors and predict every embedding row."""
    embeddings = read_table(spark, folder, "embeddings")
    usable, d = embedding_features(embeddings)
    model = perceptron(d).fit(usable)
    return predict_embeddings(embeddings, model, d)


# ---------------------------------------------------------------- end-to-end jobs over tables

def sample_train_and_predict(spark, folder):
    """The default run on repeatable 10% samples of both review tables."""
    base = new_output_path(spark, "sample-run")
    train = sample_by_id(labeled(spark, folder), SAMPLE_FRACTION, SAMPLE_SALT)
    test = sample_by_id(unlabeled(spark, folder), SAMPLE_FRACTION, SAMPLE_SALT)
    run = jobs.train_and_predict(spark, train, test, f"{base}/output", base, "sentimental", stop_words(spark, folder))
    return run.predictions


def augmented_train_and_predict(spark, folder):
    """The default run trained on labelled plus product reviews."""
    base = new_output_path(spark, "augmented-run")
    train = union_corpora(spark, folder)
    run = jobs.train_and_predict(spark, train, unlabeled(spark, folder), f"{base}/output", base, "sentimental",
                                 stop_words(spark, folder))
    return run.predictions


def forest_review_workflow(spark, folder):
    """Exact 80/20 split, forest on vocabulary TF-IDF, held-out predictions and reports."""
    base = new_output_path(spark, "forest-workflow")
    return jobs.forest_workflow(spark, labeled(spark, folder), unlabeled(spark, folder), stop_words(spark, folder), base)


# ---------------------------------------------------------------- studies of models, labels and products
