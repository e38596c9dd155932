"""Score reviews as they arrive with a fitted model.

The source is a file stream read with a declared schema; the fitted chain is a
stateless row-wise transformation, so each micro-batch is scored exactly as a
batch job would score it. Results go to a Parquet file sink whose commit log,
together with the query checkpoint, makes a stop and restart resume without
losing or repeating a row. Rows are never merged or de-duplicated: a re-sent
review is scored again, as the batch job would.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlens.operators.models import class_one_probability

SCORED_COLUMNS = ["id", "product_id", "posted_at", "probability", "prediction"]


def scored_stream(stream: DataFrame, model: PipelineModel, text_col: str = "review",
                  keep: tuple[str, ...] = ("id", "product_id", "posted_at")) -> DataFrame:
    """Apply ``model`` to a streaming frame; null text is scored as empty text."""
    prepared = stream.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    scored = class_one_probability(model.transform(prepared))
    return scored.select(*keep, "probability", "prediction")


def start_scoring(
    spark: SparkSession,
    model: PipelineModel,
    source_path: str,
    schema: StructType,
    sink_path: str,
    checkpoint_path: str,
    source_format: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start an append-only scoring query from ``source_path`` into a Parquet sink."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_path)
    writer = (
        scored_stream(stream, model)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until an available-now query has processed all data, raising its error if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"scoring stream failed: {query.exception()}")


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed rows of a file sink (its metadata log filters out uncommitted files)."""
    return spark.read.parquet(sink_path).select(*SCORED_COLUMNS)
