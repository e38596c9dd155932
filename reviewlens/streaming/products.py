"""Monthly counts of favourable and unfavourable reviews per product, kept up to date as reviews arrive.

The stream remembers every review id it has counted, so a review that is sent
again counts once however late, and a late review counts in the month it was
posted. Each batch appends the new counts of the months it changed, with its
number; the latest row of a month is its state. A batch that is repeated after a
failure writes the same rows again, which changes nothing.

Ids and counts are kept in the state store without an end date. For a long-running
stream choose the RocksDB provider (``spark.sql.streaming.stateStore.providerClass``),
which keeps state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

KEYS = ["product_id", "month"]


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """``product_id``, ``month`` and the reviews of that month: all, favourable and unfavourable ones; each id once.

    Works on a table and on a stream alike. Months are those of the session's time zone.
    """
    dated = reviews.where("product_id IS NOT NULL AND posted_at IS NOT NULL").select(
        "id", "product_id", F.trunc(F.to_date("posted_at"), "month").alias("month"), "label")
    return dated.dropDuplicates(["id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("label") == 1.0).alias("n_positive"), F.count_if(F.col("label") == 0.0).alias("n_negative"))


def with_share(counts: DataFrame) -> DataFrame:
    judged = F.col("n_positive") + F.col("n_negative")
    return counts.select(*KEYS, "n_reviews", "n_positive", "n_negative", F.when(judged > 0, F.col("n_positive") / judged).alias("positive_share"))


def start_counting(spark: SparkSession, source_path: str, schema: StructType, sink_path: str, checkpoint_path: str,
                   source_format: str = "json", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count all reviews that have arrived in ``source_path`` since the last run, and stop. Files may hold any part of the reviews."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(sink_path)

    return (monthly_counts(reader.load(source_path)).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The present count of every product and month, with the favourable share of its labelled reviews."""
    counts = ["n_reviews", "n_positive", "n_negative"]
    latest = spark.read.parquet(sink_path).groupBy(*KEYS).agg(F.max(F.struct("batch", *counts)).alias("last"))
    return with_share(latest.select(*KEYS, *[f"last.{c}" for c in counts]))
