"""Model chains: the baseline and sentiment pipelines, forest and perceptron models.

A chain is split into ``prep`` - stateless text stages that can run once over
a corpus before tuning - and ``tail`` - the stages that learn (IDF, vocabulary,
classifier) and must be refitted inside every fold. Fitting a chain returns one
``PipelineModel`` of ``prep + fitted tail`` that scores raw review text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import takewhile

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.features import DEFAULT_NUM_FEATURES, DEFAULT_VOCABULARY_SIZE, LiveTfidf, VocabularyTfidf, vocabulary_of
from reviewlens.operators.perceptron import Perceptron
from reviewlens.session import saved, spread
from reviewlens.operators.stages import (
    MarkupStripper,
    NegationMarker,
    PorterStemmer,
    StopWordFilter,
    TextTokenizer,
)
from reviewlens.operators.wide_regression import WideLogisticRegression


#: Training rows that one task of a forest reads: it keeps a number for every feature of a row, 200 MB for 5,000 features.
FOREST_ROWS = 10_000


def in_small_parts(rows: DataFrame, most: int = FOREST_ROWS) -> DataFrame:
    """``rows`` in parts of about ``most`` rows; up to that many stay as they are."""
    parts = -(-rows.count() // most)
    return rows.repartition(parts) if parts > 1 else rows


def over_all_buckets(tfidf: PipelineModel, classifier: LogisticRegressionModel) -> list[Transformer]:
    """Stages that score like ``tfidf`` and ``classifier`` without choosing each row's live buckets: others weigh 0.

    The choice walks through all live buckets for every row, so scoring would slow down as the training table grows.
    """
    idf, *scaling, selector = tfidf.stages
    weights = np.zeros(len(idf.docFreq))
    weights[selector.selectedFeatures] = classifier.coefficients.toArray()
    wide = LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", classifier.uid, Vectors.dense(weights), classifier.intercept))
    for param, value in classifier.extractParamMap().items():
        wide.set(wide.getParam(param.name), value)
    return [idf, *scaling, wide.setFeaturesCol(selector.getFeaturesCol())]


def fitted_candidates(train: DataFrame, tail: Pipeline, grid: list[dict]) -> Iterator[PipelineModel]:
    """``tail`` fitted with each candidate's parameters. Stages are fitted once for all candidates that agree up to them.

    The classifier reads stored features. Otherwise every task of each of its iterations would receive the
    plan behind them, with the arrays of all fitted stages.
    """
    known: dict[tuple, tuple[Transformer, DataFrame]] = {}
    *before, classifier = tail.getStages()
    for candidate in grid:
        data, models, settings = train, [], []
        for stage in [*before, classifier]:
            own = {param: value for param, value in candidate.items() if param.parent == stage.uid}
            settings.append(tuple(sorted((param.name, repr(value)) for param, value in own.items())))
            key = tuple(settings)
            if key not in known:
                model = stage.fit(data, own) if isinstance(stage, Estimator) else stage.copy(own)
                after = data if stage is classifier else model.transform(data)
                if len(settings) == len(before):
                    after = saved(after.select(classifier.getLabelCol(), classifier.getFeaturesCol()), "training-features")
                    if isinstance(classifier, RandomForestClassifier):
                        after = in_small_parts(after)
                known[key] = model, after
            model, data = known[key]
            models.append(model)
        if before and isinstance(before[-1], LiveTfidf) and isinstance(models[-1], LogisticRegressionModel):
            models[-2:] = over_all_buckets(*models[-2:])
        yield PipelineModel(stages=models)


@dataclass
class Chain:
    """Stateless ``prep`` stages, a learnable ``tail`` pipeline and its candidate grid."""

    name: str
    prep: list[Transformer]
    tail: Pipeline
    grid: list[dict]
    labels: list[dict] = field(default_factory=list)
    keep_cols: list[str] = field(default_factory=list)

    def ahead(self) -> list[tuple[list[int], Chain]]:
        """The same chain with the transformers at the head of ``tail`` moved to the end of ``prep``.

        They learn nothing, so they need not run again for every fit. Candidates that set them differently need a
        chain each; every chain comes with the places of its candidates in ``grid``.
        """
        head = list(takewhile(lambda stage: not isinstance(stage, Estimator), self.tail.getStages()))
        grid = self.grid or [{}]
        if not head:
            return [(list(range(len(grid))), self)]
        groups: dict[tuple, list[int]] = {}
        own = {stage.uid for stage in head}
        for place, candidate in enumerate(grid):
            key = tuple(sorted((param.parent, param.name, repr(value)) for param, value in candidate.items() if param.parent in own))
            groups.setdefault(key, []).append(place)
        rest = Pipeline(stages=self.tail.getStages()[len(head):])
        return [
            (places, replace(
                self, prep=[*self.prep, *(stage.copy({p: v for p, v in grid[places[0]].items() if p.parent == stage.uid}) for stage in head)],
                tail=rest, grid=[{p: v for p, v in grid[place].items() if p.parent not in own} for place in places],
                labels=[self.labels[place] for place in places] if self.labels else [], keep_cols=[head[-1].getOutputCol()]))
            for places in groups.values()
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        return PipelineModel(stages=list(self.prep)).transform(spread(df)) if self.prep else df

    def fit(self, df: DataFrame, candidate: int = 0) -> PipelineModel:
        """Fit prep and tail on ``df`` with one grid candidate (no tuning).

        What the text stages make is stored, so they run once however often the
        learning stages read it.
        """
        places, chain = next((places, chain) for places, chain in self.ahead() if candidate in places)
        prepared = chain.prepare(df)
        if chain.prep:
            prepared = saved(prepared.select("label", *chain.keep_cols), "prepared-text")
        return chain.assemble(chain.fit_tail(prepared, places.index(candidate)))

    def fit_tail(self, prepared: DataFrame, candidate: int = 0) -> PipelineModel:
        """Fit the learning stages on rows that have been through ``prep``."""
        return next(fitted_candidates(prepared, self.tail, [self.grid[candidate] if self.grid else {}]))

    def assemble(self, fitted_tail: PipelineModel) -> PipelineModel:
        return PipelineModel(stages=[*self.prep, *fitted_tail.stages])


def _grid(pairs: list[tuple[Param, list]]) -> list[dict]:
    builder = ParamGridBuilder()
    for param, values in pairs:
        builder.addGrid(param, list(values))
    return builder.build()


def _labels(grid: list[dict], names: dict[Param, str]) -> list[dict]:
    return [{names[p]: v for p, v in pm.items() if p in names} for pm in grid]


def baseline_chain(num_features=(DEFAULT_NUM_FEATURES,), reg_params=(0.1, 0.01), max_iter: int = 10,
                   text_col: str = "review") -> Chain:
    """Markup removal, basic tokens, hashed counts, IDF, logistic regression (at most 10 iterations)."""
    prep = [
        MarkupStripper(inputCol=text_col, outputCol="parsed"),
        TextTokenizer(inputCol="parsed", outputCol="words", method="basic"),
    ]
    hashing = HashingTF(inputCol="words", outputCol="raw_features", numFeatures=num_features[0])
    tfidf = LiveTfidf(inputCol="raw_features", outputCol="live_features")
    lr = LogisticRegression(featuresCol="live_features", labelCol="label", maxIter=max_iter, regParam=reg_params[0])
    grid = _grid([(hashing.numFeatures, num_features), (lr.regParam, reg_params)])
    labels = _labels(grid, {hashing.numFeatures: "num_features", lr.regParam: "reg_param"})
    return Chain("baseline", prep, Pipeline(stages=[hashing, tfidf, lr]), grid, labels, ["words"])


def sentiment_prep(stop_words: list[str], tokenizers=("social",), text_col: str = "review", pattern: str = "") -> list[Transformer]:
    """Markup removal, then per tokenizer: tokens, negation marks, stop words, stems. ``pattern`` is for the tokenizer of that name."""
    stages: list[Transformer] = [MarkupStripper(inputCol=text_col, outputCol="parsed")]
    for method in tokenizers:
        stages += [
            TextTokenizer(inputCol="parsed", outputCol=f"words_{method}", method=method, pattern=pattern),
            NegationMarker(inputCol=f"words_{method}", outputCol=f"negated_{method}"),
            StopWordFilter(inputCol=f"negated_{method}", outputCol=f"filtered_{method}", stopWords=list(stop_words)),
            PorterStemmer(inputCol=f"filtered_{method}", outputCol=f"stemmed_{method}", keepCase=True),
        ]
    return stages


def sentiment_chain(stop_words: list[str], tokenizers=("social",), ns=(1,), num_features=(DEFAULT_NUM_FEATURES,),
                    reg_params=(0.1,), max_iter: int = 100, text_col: str = "review", pattern: str = "") -> Chain:
    """Sentiment chain: prep, n-grams, hashed counts, IDF, L1 scaling, logistic regression."""
    prep = sentiment_prep(stop_words, tokenizers, text_col, pattern)
    ngram = NGram(inputCol=f"stemmed_{tokenizers[0]}", outputCol="ngrams", n=ns[0])
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=num_features[0])
    tfidf = LiveTfidf(inputCol="features", outputCol="live_features", scaled=True)
    lr = WideLogisticRegression(featuresCol="live_features", labelCol="label", regParam=reg_params[0], maxIter=max_iter)
    grid = _grid([
        (ngram.inputCol, [f"stemmed_{t}" for t in tokenizers]),
        (ngram.n, ns),
        (hashing.numFeatures, num_features),
        (lr.regParam, reg_params),
    ])
    labels = [
        {
            "tokenizer": pm[ngram.inputCol].removeprefix("stemmed_"),
            "n": pm[ngram.n],
            "num_features": pm[hashing.numFeatures],
            "reg_param": pm[lr.regParam],
        }
        for pm in grid
    ]
    keep = [f"stemmed_{t}" for t in tokenizers]
    return Chain("sentimental", prep, Pipeline(stages=[ngram, hashing, tfidf, lr]), grid, labels, keep)


def forest_chain(stop_words: list[str], num_trees: int = 100, max_depth: int = 10, seed: int = 42,
                 vocab_size: int = DEFAULT_VOCABULARY_SIZE, text_col: str = "review") -> Chain:
    """Vocabulary TF-IDF (lower-cased white-space tokens minus stop words) and a random forest."""
    prep = [
        MarkupStripper(inputCol=text_col, outputCol="parsed"),
        TextTokenizer(inputCol="parsed", outputCol="words", method="whitespace", lowercase=True),
        StopWordFilter(inputCol="words", outputCol="tokens", stopWords=list(stop_words)),
    ]
    vectorizer = VocabularyTfidf(inputCol="tokens", outputCol="features", vocabSize=vocab_size)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed,
    )
    return Chain("forest", prep, Pipeline(stages=[vectorizer, forest]), [{}], [{}], ["tokens"])


def class_one_probability(df: DataFrame, probability_col: str = "probability", output_col: str = "probability") -> DataFrame:
    """Replace an ML probability vector by the probability of class 1 (a double)."""
    return df.withColumn(output_col, vector_to_array(F.col(probability_col)).getItem(1))


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted chain; keep the named input columns plus probability and prediction."""
    scored = model.transform(spread(df))
    return class_one_probability(scored).select(*keep, "probability", "prediction")


def _usable_embedding(d: int):
    return (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & (F.size("embedding") == d)
        & ~F.exists("embedding", lambda x: x.isNull())
    )


def embedding_features(embeddings: DataFrame, min_positive_label: int = 5) -> tuple[DataFrame, int]:
    """Usable rows of an embedding table as (vec_id, features, label) and the feature count.

    Usable: a non-null label and an embedding without nulls of the most common length.
    The class is 1.0 when the label is at least ``min_positive_label``.
    """
    length_row = (
        embeddings.where(F.col("embedding").isNotNull())
        .groupBy(F.size("embedding").alias("d")).count()
        .orderBy(F.desc("count"), F.desc("d")).first()
    )
    d = int(length_row["d"]) if length_row else 0
    usable = embeddings.where(_usable_embedding(d)).select(
        "vec_id",
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.when(F.col("label") >= min_positive_label, 1.0).otherwise(0.0).alias("label"),
    )
    return usable, d


def predict_embeddings(embeddings: DataFrame, model, d: int) -> DataFrame:
    """``vec_id, prediction`` for every embedding row; null for rows the model cannot use."""
    usable, _ = embedding_features(embeddings)
    scored = model.transform(usable).select("vec_id", F.col("prediction").cast("double"))
    rest = embeddings.where(~F.coalesce(_usable_embedding(d), F.lit(False))).select(
        "vec_id", F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(rest)


def vector_lr_chain(reg_params=(0.01,), max_iter: int = 10) -> Chain:
    """Logistic regression on ready-made vectors: a user-supplied stage list and grid."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_params[0])
    grid = _grid([(lr.regParam, reg_params)])
    return Chain("vector", [], Pipeline(stages=[lr]), grid, _labels(grid, {lr.regParam: "reg_param"}), ["features"])


def perceptron(num_inputs: int, hidden=(200, 100), max_iter: int = 1000, seed: int = 42) -> Perceptron:
    """Feed-forward classifier with layers [inputs, *hidden, 2]."""
    return Perceptron(layers=[num_inputs, *hidden, 2], maxIter=max_iter, seed=seed)


def influential_terms(df: DataFrame, reg_param: float = 0.1, vocab_size: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """How strongly each vocabulary term speaks for class 1: its coefficient in a logistic regression on TF-IDF.

    ``df`` has ``tokens`` and a ``label`` of 0 or 1. Returns ``term``, the rows of each class that hold it
    (``n_positive``, ``n_negative``) and ``weight``; nothing if no row has a token.
    """
    tokens = F.coalesce("tokens", F.array().cast("array<string>"))
    rows = df.select("label", tokens.alias("tokens")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectorizer = VocabularyTfidf(inputCol="tokens", outputCol="features", vocabSize=vocab_size).fit(rows)
        terms = [term for term in vocabulary_of(vectorizer) if term]
        fitted = LogisticRegression(regParam=reg_param).fit(vectorizer.transform(rows)) if terms else None
    finally:
        rows.unpersist()
    weights = df.sparkSession.createDataFrame(
        list(zip(terms, fitted.coefficients.toArray().tolist())) if fitted else [], "term string, weight double")
    held = df.select("label", F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1.0).alias("n_positive"), F.count_if(F.col("label") == 0.0).alias("n_negative"))
    return held.join(weights, "term").select("term", "n_positive", "n_negative", "weight")
