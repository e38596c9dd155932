"""Session-level helpers: shared folders for checkpoints and job outputs.

On a cluster the checkpoint folder must be a shared file system path named by
``spark.checkpoint.dir``. Only a local-mode session without that setting (as in
unit tests) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.reviewlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared checkpoint folder"
        )
    folder = tempfile.mkdtemp(prefix="reviewlens-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their new output folders."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, for one run of one job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and return it as read back.

    Unlike ``DataFrame.checkpoint`` this computes ``df`` only once.
    """
    folder = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hand_over_few_texts(spark: SparkSession, rows: int = 500) -> None:
    """Hand Python functions at most ``rows`` rows at a time from now on in this session.

    For a step whose result is computed after it has returned, so that a block can't hold the setting. Python workers
    are used again by later steps and keep the memory that their largest batch took.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(setting))
    if before <= 0 or before > rows:  # 0 and less: no limit
        spark.conf.set(setting, rows)


def epoch_seconds() -> int:
    """The run's start time in whole seconds since 1970, used in output names."""
    return int(time.time())


def spread(df, min_partitions: int | None = None):
    """Round-robin ``df`` over at least the cluster's parallelism when it has fewer partitions.

    A small file arrives as one partition, which would run per-row text work in a
    single task; large inputs already have many partitions and are left alone.
    """
    sc = df.sparkSession.sparkContext
    target = min_partitions or sc.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
