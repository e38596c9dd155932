"""Feature operators: hashed term counts, document frequencies, vocabularies, TF-IDF.

Model features stay sparse ML vectors (never densified); the tabular outputs
expose a vector's non-zero entries as ``indices`` / ``values`` or
``terms`` / ``weights`` arrays, read inside the JVM.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF, IDF, Normalizer, VarianceThresholdSelector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import vector_arrays
from reviewlens.functions.text import with_term_runs
from reviewlens.operators.bounded import collect_bounded

DEFAULT_NUM_FEATURES = 1 << 20
DEFAULT_VOCABULARY_SIZE = 5000


def hashed_counts(df: DataFrame, tokens_col: str, num_features: int = DEFAULT_NUM_FEATURES,
                  output_col: str = "raw_features") -> DataFrame:
    """Token counts per hash bucket (MurmurHash3 x86 32-bit, seed 42, UTF-8 bytes)."""
    return HashingTF(numFeatures=num_features, inputCol=tokens_col, outputCol=output_col).transform(df)


def with_sparse_arrays(df: DataFrame, vector_col: str, indices_col: str = "indices",
                       values_col: str = "values") -> DataFrame:
    idx, val = vector_arrays(F.col(vector_col))
    return df.withColumn(indices_col, idx).withColumn(values_col, val)


def row_count(df: DataFrame) -> int:
    """Number of rows; column pruning keeps this to a cheap scan."""
    return df.count()


def idf_weights(df: DataFrame, tokens_col: str) -> DataFrame:
    """Per distinct token: document frequency and ln((N + 1) / (df + 1)).

    Each document contributes its distinct tokens once; counting is a grouped
    aggregation with map-side partial counts, so a common term never gathers
    its documents in one task.
    """
    n = row_count(df)
    dfreq = (
        df.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return dfreq.select(
        "term",
        F.col("df").cast("long"),
        F.log((F.lit(n) + 1.0) / (F.col("df") + 1.0)).alias("idf"),
    )


def l1_term_weights(df: DataFrame, tokens_col: str, terms_col: str = "terms",
                    weights_col: str = "weights") -> DataFrame:
    """Per row: distinct tokens ascending and their count over the row's total count."""
    runs = with_term_runs(df, tokens_col, terms_col, "__counts")
    total = F.aggregate(F.col("__counts"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    return runs.withColumn(
        weights_col, F.transform(F.col("__counts"), lambda c: c / total)
    ).drop("__counts")


def term_statistics(df: DataFrame, tokens_col: str) -> DataFrame:
    """Per term: total occurrences (``count``) and documents holding it (``df``).

    Each row is first reduced to its distinct terms with counts (inside the row,
    no shuffle), so one grouped aggregation yields both figures.
    """
    runs = with_term_runs(df.select(F.col(tokens_col).alias("__t")), "__t", "__terms", "__counts")
    return (
        runs.select(F.explode(F.arrays_zip(F.col("__terms").alias("term"), F.col("__counts").alias("c"))).alias("z"))
        .groupBy(F.col("z.term").alias("term"))
        .agg(F.sum("z.c").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("df"))
    )


def top_vocabulary(df: DataFrame, tokens_col: str, k: int = DEFAULT_VOCABULARY_SIZE,
                   with_df: bool = False) -> DataFrame:
    """The ``k`` most frequent terms; ties by term in ascending code-point order.

    The top-k is a per-partition bounded heap merged once (``TakeOrderedAndProject``),
    so only ``k`` rows per partition ever move; ranks are numbered over those ``k`` rows.
    """
    top = term_statistics(df, tokens_col).orderBy(F.desc("count"), F.asc("term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term")))
    extra = [F.col("df")] if with_df else []
    return top.select(rank.cast("int").alias("rank"), "term", F.col("count"), *extra)


class VocabularyTfidf(Estimator, HasInputCol, HasOutputCol):
    """Vocabulary TF-IDF: top-k terms, weight tf x (ln((1 + N) / (1 + df)) + 1), unit L2 rows.

    ``fit`` learns the vocabulary, document frequencies and N from its input only
    and returns a ``PipelineModel`` of JVM stages (count vectoriser over the fixed
    vocabulary, element-wise IDF scaling, L2 normaliser), which can be saved.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "number of terms kept", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="tokens", outputCol="features", vocabSize=DEFAULT_VOCABULARY_SIZE):
        super().__init__()
        self._setDefault(vocabSize=DEFAULT_VOCABULARY_SIZE)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        tokens = self.getInputCol()
        k = self.getOrDefault(self.vocabSize)
        rows = sorted(collect_bounded(top_vocabulary(dataset, tokens, k, with_df=True), k), key=lambda r: r["rank"])
        vocabulary = [r["term"] for r in rows]
        dfs = {r["term"]: r["df"] for r in rows}
        n = row_count(dataset)
        if not vocabulary:
            vocabulary = [""]
        scale = DenseVector([math.log((1.0 + n) / (1.0 + dfs.get(t, 0))) + 1.0 for t in vocabulary])
        counts_col = f"{self.getOutputCol()}__counts"
        scaled_col = f"{self.getOutputCol()}__scaled"
        return PipelineModel(stages=[
            CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol=counts_col),
            ElementwiseProduct(scalingVec=scale, inputCol=counts_col, outputCol=scaled_col),
            Normalizer(p=2.0, inputCol=scaled_col, outputCol=self.getOutputCol()),
        ])


class LiveTfidf(Estimator, HasInputCol, HasOutputCol):
    """IDF-weighted counts of the hash buckets that tell training rows apart, scaled to unit L1 norm if ``scaled``.

    Few of the 2^20 buckets occur, and each iteration of a fit adds up arrays as long as the features. A bucket
    that no row or every row holds has the same weight, 0, in all of them, so the document frequencies tell
    which buckets to keep.
    """

    scaled = Param(Params._dummy(), "scaled", "scale rows to unit L1 norm", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="raw_features", outputCol="features", scaled=False):
        super().__init__()
        self._setDefault(inputCol="raw_features", outputCol="features", scaled=False)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        weighted, normed = (f"{self.getOutputCol()}__{step}" for step in ("idf", "l1"))
        idf = IDF(inputCol=self.getInputCol(), outputCol=weighted).fit(dataset)
        held = np.array(idf.docFreq)
        kept = np.flatnonzero((held > 0) & (held < idf.numDocs))
        stages = [idf]
        if self.getOrDefault(self.scaled):
            stages.append(Normalizer(p=1.0, inputCol=weighted, outputCol=normed))
        # Two rows that differ in exactly the kept buckets stand for the training rows.
        ends = [(Vectors.sparse(len(held), kept, np.full(len(kept), value)),) for value in (0.0, 1.0)]
        selector = VarianceThresholdSelector(featuresCol=stages[-1].getOutputCol(), outputCol=self.getOutputCol(), varianceThreshold=0.0)
        stages.append(selector.fit(dataset.sparkSession.createDataFrame(ends, [selector.getFeaturesCol()]).coalesce(1)))
        return PipelineModel(stages=stages)


def vocabulary_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].vocabulary)


def with_term_weights(df: DataFrame, vector_col: str, vocabulary: list[str],
                      terms_col: str = "terms", weights_col: str = "weights") -> DataFrame:
    """Non-zero entries of a vocabulary-indexed vector as terms (ascending) and weights."""
    idx, val = vector_arrays(F.col(vector_col))
    vocab = F.array(*[F.lit(t) for t in vocabulary]) if vocabulary else F.array().cast("array<string>")
    pairs = F.array_sort(
        F.arrays_zip(F.transform(idx, lambda i: F.element_at(vocab, i + 1)).alias("t"), val.alias("w"))
    )
    return df.withColumn("__pairs", pairs).select(
        "*",
        F.transform(F.col("__pairs"), lambda z: z.getField("t")).alias(terms_col),
        F.transform(F.col("__pairs"), lambda z: z.getField("w")).alias(weights_col),
    ).drop("__pairs")


def fitted_idf(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Fit inverse document frequencies on ``df`` and apply them to it."""
    return IDF(inputCol=input_col, outputCol=output_col).fit(df).transform(df)


def exact_ceil(n: int, fraction: float) -> int:
    """ceil(fraction x n) in exact arithmetic on the decimal fraction."""
    return math.ceil(Fraction(str(fraction)) * n)
