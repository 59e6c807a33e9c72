"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# A function that materializes a DataFrame: ``checkpointed`` or ``ScratchDir.keep``.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the context if needed.

    Local sessions fall back to a temporary directory. Clusters must configure a shared one, since
    executors cannot access each other's local disks.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="estate-analytics-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use this when a lazy result returned to the caller depends on it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchDir:
    """Context manager for a per-run directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = make_temp_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, scratch_path = files.resolve_hadoop_path(
            self._spark, self._own_folder
        )
        file_system.delete(scratch_path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write to Parquet and read back, truncating lineage and providing size statistics."""
        path = f"{self._own_folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
