"""Language identification in two steps: the family first, then the language within it.

A text is a bag of hashed letter trigrams. Families are told apart by linear
support vector machines, one for each pair; closely related languages of the
winning family are told apart the same way. The machines are fitted with Spark
ML on a bounded sample of labelled texts; prediction reads every whole text.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved, without
from reviewlens.operators.bounded import collect_bounded

UNKNOWN = "und"
BUCKETS = 1 << 11
MOST_LANGUAGES = 10_000
SPACE = 32

#: Families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "semitic": ["am", "ar", "he", "mt"],
    "malayo-polynesian": ["id", "jv", "ms", "su", "tl"],
}


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE for c in points), np.uint32, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Buckets of the letter trigrams of a text, words being set off by single spaces; none if it has no letter."""
    points = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")]
    points = points[np.concatenate(([True], (points[1:] != SPACE) | (points[:-1] != SPACE)))]
    if len(points) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B)) * np.uint32(5) + points[2:] * np.uint32(0xC2B2AE35)
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)).astype(np.int64) % BUCKETS


def features(text: str) -> np.ndarray:
    """Square roots of the bucket counts, at unit length."""
    counts = np.sqrt(np.bincount(trigrams(text), minlength=BUCKETS))
    return counts / max(np.linalg.norm(counts), 1e-12)


def bounded_sample(labelled: DataFrame, per_language: int, seed: int) -> DataFrame:
    """At most ``per_language`` rows of each ``lang``, chosen by a hash of the text."""
    sizes = collect_bounded(labelled.groupBy("lang").count(), MOST_LANGUAGES)
    if not sizes:
        return labelled.select("text", "lang")
    drawn = labelled.withColumn("__draw", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
    few = drawn.join(F.broadcast(labelled.sparkSession.createDataFrame(sizes, "lang string, count long")), "lang").where(
        F.col("__draw") * F.col("count") < 2 * per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("__draw"))
    return few.withColumn("__place", place).where(F.col("__place") <= per_language).select("text", "lang")


def fit_pairs(rows: DataFrame, names: list[str], group_col: str) -> dict[tuple[str, str], tuple[np.ndarray, float]]:
    """A linear machine for each pair of ``names``; a positive margin speaks for the second one."""
    machines = {}
    for first, second in combinations(names, 2):
        pair = rows.where(F.col(group_col).isin(first, second)).withColumn("label", (F.col(group_col) == second).cast("double"))
        fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(pair)
        machines[first, second] = (fitted.coefficients.toArray(), fitted.intercept)
    return machines


class LanguageModel:
    """Pairwise machines between families, and between the languages of each family."""

    def __init__(self, tree: dict[str, list[str]], between: dict, within: dict[str, dict]):
        self.tree, self.between, self.within = tree, between, within

    @staticmethod
    def vote(names: list[str], machines: dict, vector: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs (ties: the larger sum of margins), and how sure its closest pair is."""
        if len(names) == 1:
            return names[0], 1.0
        wins = dict.fromkeys(names, 0)
        sums, closest = dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
        for (first, second), (weights, intercept) in machines.items():
            margin = float(weights @ vector + intercept)
            wins[second if margin > 0 else first] += 1
            for name, own in ((first, -margin), (second, margin)):
                sums[name] += own
                closest[name] = min(closest[name], own)
        best = max(names, key=lambda name: (wins[name], sums[name]))
        return best, float(1 / (1 + np.exp(-np.clip(4 * closest[best], -500, 500))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 for a null text or one without a letter."""
        vector = features(text or "")
        if not self.tree or not vector.any():
            return UNKNOWN, 0.0
        family, sure = self.vote(list(self.tree), self.between, vector)
        lang, surer = self.vote(self.tree[family], self.within[family], vector)
        return lang, sure * surer


def fit_languages(labelled: DataFrame, per_language: int = 400, text_col: str = "text", lang_col: str = "lang", seed: int = 7) -> LanguageModel:
    """Fit the machines on at most ``per_language`` texts of each language; rows without text or language are left out."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    @F.pandas_udf("array<double>")
    def bag(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    sample = bounded_sample(usable, per_language, seed).select("lang", bag("text").alias("bag")).where(F.exists("bag", lambda x: x > 0))
    rows = saved(sample.repartition(2), "language-sample")
    langs = sorted(r[0] for r in rows.select("lang").distinct().collect())
    tree: dict[str, list[str]] = {}
    for lang in langs:
        tree.setdefault(family_of(lang), []).append(lang)
    family = F.coalesce(*[F.when(F.col("lang").isin(members), F.lit(name)) for name, members in tree.items()]) if tree else F.lit("")
    rows = rows.select("lang", family.alias("family"), array_to_vector("bag").alias("features")).cache()
    try:
        return LanguageModel(tree, fit_pairs(rows, list(tree), "family"),
                             {name: fit_pairs(rows, members, "lang") for name, members in tree.items()})
    finally:
        rows.unpersist()


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its text alone.

    A null text, or one without a letter, gets ``und`` and score 0, and so does every
    text if the model was fitted on no rows. Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    # Otherwise Spark reads all texts again for a filter on the language.
    read = read.asNondeterministic()
    kept = without(docs, ["lang_pred", "score"])
    return docs.select(*kept, read(F.col(text_col)).alias("__lang")).select(*kept, "__lang.*")
