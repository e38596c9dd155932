"""Readers for review corpora: Parquet tables, tab-separated files, JSON lines.

The tab-separated dialect is the review-file one: a header line, fields in
double quotes, a backslash before an inner quote or backslash, and fields that
may hold tabs and newlines. Columns are bound by header name, never by position.
Because quoted fields may span lines, such files are read whole (one task per
file); large corpora should be split into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reviewlens.functions.columns import parse_label

REVIEW_JSON_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("label", DoubleType()),
    StructField("review", StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tsv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", "\\")
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _null_if_empty(col_name: str):
    c = F.col(f"`{col_name}`")
    return F.when(c == "", F.lit(None)).otherwise(c)


def _require(df: DataFrame, names: list[str], path: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks column(s) {missing}; found {df.columns}")


def read_labeled_tsv(spark: SparkSession, path: str, label_col: str = "label", multiline: bool = True) -> DataFrame:
    """``id, label (double), review`` from a labelled review file; bad labels read as null."""
    raw = _tsv(spark, path, multiline)
    _require(raw, ["id", label_col, "review"], path)
    return raw.select(
        _null_if_empty("id").alias("id"),
        parse_label(_null_if_empty(label_col)).alias("label"),
        _null_if_empty("review").alias("review"),
    )


def read_unlabeled_tsv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """``id, review`` from an unlabelled review file, nothing cast."""
    raw = _tsv(spark, path, multiline)
    _require(raw, ["id", "review"], path)
    return raw.select(_null_if_empty("id").alias("id"), _null_if_empty("review").alias("review"))


def read_reviews_json(spark: SparkSession, path: str, schema: StructType = REVIEW_JSON_SCHEMA) -> DataFrame:
    """JSON-lines reviews with a declared schema; missing keys read as null, other keys ignored."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
