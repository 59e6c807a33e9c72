"""Stream a table's files and publish each micro-batch's writes exactly once."""

import json
from collections.abc import Callable, Sequence
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.sources import files
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.serials import ISSUED_IDS_KEY, remap_ids
from estate_analytics.sources.snapshots import WriteOperation, empty_table
from estate_analytics.sources.warehouse import Warehouse

FolderPath = str | PathLike
BatchHandler = Callable[[DataFrame, Warehouse, ScratchDir], Sequence[WriteOperation]]

# By default, Spark ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


class CheckpointMismatchError(RuntimeError):
    """Raised when the target's checkpoint is not the one that produced the stream's tables."""


class TriggerConfig(NamedTuple):
    """Trigger and batch size settings for a stream.

    Without ``poll_seconds``, the stream processes the available files and terminates. With it, the
    stream polls for new files at that interval until stopped.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamRunner:
    """Runs one streaming query from source files to target tables."""

    def __init__(
        self,
        spark: SparkSession,
        source: FolderPath,
        target: str | None,
        pace: TriggerConfig,
    ):
        self._spark = spark
        self._source = source
        self._pace = pace
        store = Warehouse(spark, source, target).folder
        self._target = store.path
        self._issued = store.marks.get(ISSUED_IDS_KEY, {})

    def read(self, table: str) -> DataFrame:
        """Stream a table with its declared schema, from a single file or a growing directory."""
        if not files.exists(self._spark, f"{self._source}/{table}.parquet"):
            raise LookupError(f"There are no Parquet files of {table} to follow")
        # The file source requires a directory or glob, so use a glob that matches only this path.
        escaped_dir = files.escape_glob(str(self._source).rstrip("/"))
        stream_df = (
            self._spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", self._pace.files_per_batch)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(f"{escaped_dir}/{{{table}.parquet}}")
        )
        return remap_ids(stream_df.select(*SCHEMAS[table].names), table, self._issued)

    def run(
        self, name: str, stream_df: DataFrame, build_writes: BatchHandler
    ) -> Warehouse:
        """Publish each micro-batch's writes until the query terminates, then return the tables.

        Spark replays the last batch after a restart. The batch id is published atomically with the
        tables, so a batch that was already committed is detected and skipped. Batch ids are only
        meaningful within one checkpoint, so the checkpoint id is published too.
        """
        batch_id_key = f"stream {name}"
        checkpoint_id_key = f"checkpoint of {name}"
        checkpoint_dir = f"{self._target}/_streams/{name}"
        stored_checkpoint_id = self.tables_now().folder.marks.get(checkpoint_id_key)
        if stored_checkpoint_id and stored_checkpoint_id != self._id_of(checkpoint_dir):
            raise CheckpointMismatchError(
                f"Restore {checkpoint_dir}, or run the stream into a new target"
            )

        def publish_batch(
            batch_df: DataFrame, warehouse: Warehouse, marks: dict
        ) -> None:
            with ScratchDir(self._spark) as scratch:
                warehouse.publish(
                    *build_writes(batch_df, warehouse, scratch), marks=marks
                )

        def publish_once(batch_df: DataFrame, batch_id: int) -> None:
            warehouse = self.tables_now()
            if batch_id > warehouse.folder.marks.get(batch_id_key, -1):
                publish_batch(
                    batch_df,
                    warehouse,
                    {
                        batch_id_key: batch_id,
                        checkpoint_id_key: self._id_of(checkpoint_dir),
                    },
                )
            else:
                # Force evaluation: a streaming aggregation commits state only if the batch runs.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            stream_df.writeStream.foreachBatch(publish_once)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
        )
        if self._pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._pace.poll_seconds} seconds")
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

        warehouse = self.tables_now()
        if batch_id_key not in warehouse.folder.marks:
            # No files have arrived yet. Create the tables anyway so that readers can find them.
            publish_batch(
                empty_table(self._spark, stream_df.schema),
                warehouse,
                {batch_id_key: -1},
            )
        return warehouse

    def _id_of(self, checkpoint_dir: str) -> str | None:
        if not files.exists(self._spark, f"{checkpoint_dir}/metadata"):
            return None
        return json.loads(files.read_text(self._spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]

    def tables_now(self) -> Warehouse:
        """Return the tables as of the latest publish."""
        return Warehouse(self._spark, self._source, self._target)
