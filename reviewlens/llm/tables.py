"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: later steps read it instead of repeating text
work, and any executor can read it again when another one is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root, hand_over_few_texts, saved


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that does not exist yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def few_texts_at_once(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand Python functions ``rows`` rows at a time in the jobs of this block.

    The usual batch of 10,000 whole texts stands several times in the memory of an executor and its Python workers.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def numbered(df: DataFrame, name: str = "__row") -> DataFrame:
    """Add a number that tells every row from all others and stays the same whenever ``df`` is read.

    It is made of the row's file and its place there. ``df`` holds rows of Parquet files as they are read, with columns
    or rows left out at most; a table that isn't read from files is written first.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    except AnalysisException:
        return numbered(saved(df, "numbered-rows"), name)
    files = [row[0] for row in placed.select("__file").distinct().collect()]  # the driver lists these files for every scan anyway
    numbers = df.sparkSession.createDataFrame(list(enumerate(sorted(files))), "__number long, __file string")
    row = F.shiftleft("__number", 40) + F.col("__place")
    return placed.join(F.broadcast(numbers), "__file").select(*[F.col(f"`{c}`") for c in df.columns], row.alias(name))


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df``, quoted, apart from those that are about to be added under ``names``."""
    taken = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]
