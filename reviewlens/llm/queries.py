"""Named queries: each applies one training-text operator to a folder of Parquet tables.

Every query is a function of ``(spark, folder)`` and reads whole tables. Tokenizer
files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import find_passages, n_hit
from reviewlens.llm.divergence import source_divergence
from reviewlens.llm.exact_dedup import exact_duplicates
from reviewlens.llm.infilling import fill_in_middle, text_store, with_digests
from reviewlens.llm.language_id import fit_languages, identify_languages
from reviewlens.llm.license_scan import license_scan
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.neighbours import nearest_neighbours
from reviewlens.llm.packing import best_fit_packing
from reviewlens.llm.repeats import remove_repeats
from reviewlens.llm.token_counts import count_tokens


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return best_fit_packing(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it 4,096 tokens hold."""
    docs = documents(spark, folder).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), 4096).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources at weights 1, 2, 3 takes from every document."""
    return mix_sources(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the other third is held out."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document whether it stays when exact copies go, and the copy that stays."""
    return exact_duplicates(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, at 80% of five-word runs."""
    return near_duplicates(documents(spark, folder), row_col="doc_id").drop("first")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier in the corpus."""
    return remove_repeats(documents(spark, folder))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example, and of the text restored from it."""
    store = text_store(documents(spark, folder).select("doc_id", "text"))
    return with_digests(fill_in_middle(store)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that tell each source apart."""
    return source_divergence(documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and a digest of these items' ids."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_passages(documents(spark, folder).select("doc_id", "text"), benchmark)
    hit = n_hit(F.col("spans"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
