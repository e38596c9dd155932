"""From raw documents to packed training sequences.

The stages, in order: drop texts without a recognisable language, drop exact
copies, keep one text of each near-duplicate class, mix the sources to their
target weights, and pack what is left into sequences. Each stage reads the table
that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.exact_dedup import exact_duplicates
from reviewlens.llm.language_id import UNKNOWN, fit_languages, identify_languages
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.packing import best_fit_packing
from reviewlens.llm.queries import documents, tokenizer_file
from reviewlens.llm.tables import hand_over_few_texts, numbered, saved


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts whose language is recognised, and write it where the document names none.

    If no document names a language there is none to learn, and every text with a letter stays.
    """
    hand_over_few_texts(spark)
    model = fit_languages(docs)
    if not model.tree:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    read = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return read.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``__row`` is in ``dropped``, a table of row numbers alone."""
    return rows.join(saved(dropped, "dropped-rows"), "__row", "left_anti").drop("__row")


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of those with the same text: of the largest id, and only one if that row is repeated."""
    rows = numbered(docs)
    found = saved(exact_duplicates(rows, carried=("__row",)).where("group_size > 1"), "repeated-texts")
    stays = found.where("kept").groupBy("text_sha256").agg(F.max("__row").alias("__row"))
    return without_rows(rows, found.select("__row").join(stays, "__row", "left_anti"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: of the smallest id, or without one if all lack it."""
    rows = numbered(docs)
    return without_rows(rows, near_duplicates(rows, row_col="__row").where("NOT first").select("__row"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources at their target weights: a document appears as often as the mix takes it."""
    mix = mix_sources(docs.withColumn("__doc", F.struct("*")), carried=("__doc",))
    return mix.where("copies > 0").select("__doc", F.explode(F.sequence(F.lit(1), "copies"))).select("__doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens."""
    hand_over_few_texts(spark)
    return best_fit_packing(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


STAGES = [
    ("language identification", recognised_languages),
    ("exact deduplication", one_of_each_text),
    ("near-duplicate removal", one_of_each_class),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
