"""Spark ML pipeline stages for the text operators.

Each stage is a thin ``Transformer`` over a native Column expression from
:mod:`reviewlens.functions.text` (stemming uses the Arrow-batched UDF), with
plain-valued parameters so pipelines can be tuned, saved and reloaded.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.porter import stem_tokens
from reviewlens.session import hand_over_few_texts

TOKENIZERS = {
    "basic": T.tokenize_basic,
    "whitespace": T.tokenize_whitespace,
    "social": T.tokenize_social,
    "words": T.tokenize_words,
}


class _ColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that appends ``outputCol = f(inputCol)`` and keeps every other column."""

    def _expression(self, col):
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self._expression(F.col(self.getInputCol())))


class MarkupStripper(_ColumnStage):
    """Removes markup and decodes character references (null text becomes empty)."""

    @keyword_only
    def __init__(self, *, inputCol="review", outputCol="parsed"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _expression(self, col):
        return T.strip_html(col)


class TextTokenizer(_ColumnStage):
    """Cuts text into tokens; ``method`` is basic, whitespace, social, words or pattern.

    With ``pattern`` the tokens are the matches of the regular expression in the parameter of that name.
    """

    method = Param(Params._dummy(), "method", "tokenizer: basic, whitespace, social, words or pattern",
                   typeConverter=TypeConverters.toString)
    pattern = Param(Params._dummy(), "pattern", "regular expression of a token",
                    typeConverter=TypeConverters.toString)
    lowercase = Param(Params._dummy(), "lowercase", "lower-case the text before cutting it",
                      typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="parsed", outputCol="words", method="social", lowercase=False, pattern=""):
        super().__init__()
        self._setDefault(method="social", lowercase=False, pattern="")
        self._set(**self._input_kwargs)

    def getMethod(self) -> str:
        return self.getOrDefault(self.method)

    def _expression(self, col):
        name = self.getMethod()
        if name == "pattern":
            return T.tokenize_pattern(F.lower(col) if self.getOrDefault(self.lowercase) else col, self.getOrDefault(self.pattern))
        if name not in TOKENIZERS:
            raise ValueError(f"unknown tokenizer {name!r}; expected pattern or one of {sorted(TOKENIZERS)}")
        return TOKENIZERS[name](F.lower(col) if self.getOrDefault(self.lowercase) else col)


class NegationMarker(_ColumnStage):
    """Appends ``_NEG`` to the tokens of a negated clause."""

    @keyword_only
    def __init__(self, *, inputCol="words", outputCol="negated"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _expression(self, col):
        return T.mark_negation(col)


class StopWordFilter(_ColumnStage):
    """Drops listed words, ignoring case, keeping order and repeats."""

    stopWords = Param(Params._dummy(), "stopWords", "words to drop (compared lower-cased)",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol="negated", outputCol="filtered", stopWords=None):
        super().__init__()
        self._setDefault(stopWords=[])
        self._set(**self._input_kwargs)

    def _expression(self, col):
        return T.remove_stopwords(col, self.getOrDefault(self.stopWords))


class PorterStemmer(_ColumnStage):
    """Porter-stems each token; ``keepCase`` restores the token's letter case."""

    keepCase = Param(Params._dummy(), "keepCase", "restore letter case after stemming",
                     typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="filtered", outputCol="stemmed", keepCase=True):
        super().__init__()
        self._setDefault(keepCase=True)
        self._set(**self._input_kwargs)

    def _expression(self, col):
        return stem_tokens(col, keep_case=self.getOrDefault(self.keepCase))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        hand_over_few_texts(dataset.sparkSession)
        return super()._transform(dataset)


class LexiconPolarizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Training-free labeller: 1.0 when the lexicon's positive mass beats the negative mass."""

    lexicon = Param(Params._dummy(), "lexicon", "term -> valence pairs",
                    typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, inputCol="review", outputCol="polarized", lexicon=None):
        super().__init__()
        self._setDefault(outputCol="polarized", lexicon={})
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from reviewlens.operators.lexicon import with_polarity

        return with_polarity(dataset, F.col(self.getInputCol()), dict(self.getOrDefault(self.lexicon)),
                             self.getOutputCol())
