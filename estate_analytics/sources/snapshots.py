"""Atomic commits across multiple Parquet tables.

Spark makes a single write atomic, but a sale touches five tables. Each write therefore goes to a
new directory, and a versioned JSON manifest, created last, lists the directories that make up each
table. Readers use the latest version. A job that fails midway leaves no visible changes, and no
file is overwritten while it is being read. Dated tables are always partitioned by year.
"""

import copy
import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.operators.feeds import DELETED
from estate_analytics.operators.joins import is_small, lacking_keys
from estate_analytics.session import ScopedConfDefault, map_concurrently
from estate_analytics.sources import files
from estate_analytics.sources.schemas import get_partition_year

YEAR_PARTITION_COLUMN = "stored_year"
MAX_PATCH_ROWS = 500_000

# Keep one writer open per year in each task. Spark would otherwise sort the task's rows by year.
CONCURRENT_WRITERS_CONF = ScopedConfDefault(
    "spark.sql.maxConcurrentOutputFileWriters", "64"
)
# The row group size caps each open writer's buffer and is the smallest unit a task can read.
ROW_GROUP_BYTES = 8 * 1024 * 1024


class ConcurrentPublishError(RuntimeError):
    """Another job published to the same folder first. Running again builds on its result."""


@dataclass(frozen=True, eq=False)
class Replace:
    """Overwrite the entire table with the given rows."""

    table: str
    rows: DataFrame


@dataclass(frozen=True, eq=False)
class Append:
    """Append rows to the table, replacing any earlier append with the same label."""

    table: str
    rows: DataFrame
    label: str | None = None


@dataclass(frozen=True, eq=False)
class Upsert:
    """Insert or update rows by key. Rows whose ``DELETED`` column is true are tombstones.

    Keys must not be null. Rows go into the table's single merge-on-read patch, whose keys readers
    broadcast. If the patch exceeds ``MAX_PATCH_ROWS``, the directories containing those keys are
    rewritten instead.
    """

    table: str
    rows: DataFrame
    key: Sequence[str] = ("id",)


WriteOperation = Replace | Append | Upsert


@dataclass
class _TableMetadata:
    """A table's entry in the snapshot manifest. ``parts`` maps labels to data directories."""

    columns: dict[str, object] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    patch: str | None = None
    key: list[str] = field(default_factory=list)

    def schema(self, **extra_columns: str) -> StructType:
        columns = {**self.columns, **extra_columns}
        fields = [
            {"name": name, "type": data_type, "nullable": True}
            for name, data_type in columns.items()
        ]
        return StructType.fromJson({"fields": fields})

    def widen(self, df: DataFrame) -> None:
        """Add new columns to the schema; older files read them as null. Types cannot change."""
        for column in df.drop(DELETED).schema.toNullable():
            data_type = column.dataType.jsonValue()
            if self.columns.setdefault(column.name, data_type) != data_type:
                raise TypeError(
                    f"{column.name} is stored as {self.columns[column.name]}, not {data_type}"
                )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*columns).limit(0)


class SnapshotStore:
    """The tables published in a directory, as of the latest snapshot when the store was opened.

    ``marks`` holds small progress markers, such as a stream's last batch. They are committed
    atomically with the tables, so a restarted job can tell whether its writes were published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._latest_version()
        self.marks: dict[str, object] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._saved_ahead: dict[WriteOperation, str] = {}
        if self.version:
            snapshot = json.loads(
                files.read_text(spark, self._snapshot_file(self.version))
            )
            self.marks = snapshot["marks"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in snapshot["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, name: str, years: tuple[int, int] | None = None) -> DataFrame:
        """Read a table. ``years`` is an optional inclusive range used for partition pruning."""
        return self._rows(name, self._tables[name], years)

    def read_appended(self, name: str, label: str) -> DataFrame:
        """Read the rows that were appended to a table with the given label."""
        table = self._tables[name]
        return self._scan(name, [table.parts[label]], table.schema())

    def revision(self, name: str) -> str:
        """Return a hash of the table's metadata, which changes on every write."""
        return hashlib.sha256(
            json.dumps(asdict(self._tables[name])).encode()
        ).hexdigest()

    def save_ahead(self, *writes: WriteOperation) -> None:
        """Stage writes now. They remain invisible to readers until passed to ``publish``."""
        self._saved_ahead.update(
            zip(writes, map_concurrently(self.spark, self._save, writes))
        )

    def publish(
        self, *writes: WriteOperation, marks: Mapping[str, object] | None = None
    ) -> None:
        """Run the writes concurrently, then commit them atomically as a new snapshot."""
        staged_writes: dict[str, list[tuple[WriteOperation, str]]] = {}
        for write, directory in zip(
            writes, map_concurrently(self.spark, self._save, writes)
        ):
            staged_writes.setdefault(write.table, []).append((write, directory))
        entries = map_concurrently(
            self.spark, self._enter, staged_writes, staged_writes.values()
        )
        tables = self._tables | dict(zip(staged_writes, entries))

        all_marks = {**self.marks, **(marks or {})}
        snapshot = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "marks": all_marks,
        }
        try:
            files.create_text(
                self.spark, self._snapshot_file(self.version + 1), json.dumps(snapshot)
            )
        except FileExistsError as exc:
            raise ConcurrentPublishError(self.path) from exc
        self.version, self._tables, self.marks = self.version + 1, tables, all_marks

    def _rows(
        self, name: str, table: _TableMetadata, years: tuple[int, int] | None = None
    ) -> DataFrame:
        parts = list(table.parts.values())
        if years and get_partition_year(name) is not None:
            partitioned_df = self._scan(
                name, parts, table.schema(**{YEAR_PARTITION_COLUMN: "integer"})
            )
            df = partitioned_df.where(
                F.col(YEAR_PARTITION_COLUMN).between(*years)
            ).drop(YEAR_PARTITION_COLUMN)
        else:
            df = self._scan(name, parts, table.schema())
        if table.patch:
            patch_df = self._patch(name, table)
            unchanged_df = df.join(
                F.broadcast(patch_df.select(*table.key)), table.key, "left_anti"
            )
            df = unchanged_df.unionByName(patch_df.where(~F.col(DELETED)).drop(DELETED))
        return df.select(*table.columns)

    def _patch(self, name: str, table: _TableMetadata) -> DataFrame:
        df = self._scan(name, [table.patch], table.schema(**{DELETED: "boolean"}))
        return df.fillna({DELETED: False})

    def _save(self, write: WriteOperation) -> str:
        """Write the rows to a new directory, unless already staged, and return its name."""
        if write in self._saved_ahead:
            return self._saved_ahead.pop(write)
        directory = f"part=v{self.version + 1}-{uuid.uuid4().hex}"
        year = get_partition_year(write.table)
        writer = write.rows.write
        if year is not None and not isinstance(write, Upsert):
            df = write.rows.withColumn(YEAR_PARTITION_COLUMN, year)
            if is_small(df):
                # Shuffling a small dataset by year is cheaper than writing many small files.
                df = df.repartition(
                    self.spark.sparkContext.defaultParallelism, YEAR_PARTITION_COLUMN
                )
            writer = df.write.partitionBy(YEAR_PARTITION_COLUMN)
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        with CONCURRENT_WRITERS_CONF.applied_to(write.rows.sparkSession):
            writer.parquet(f"{self.path}/{write.table}/{directory}")
        return directory

    def _enter(
        self, name: str, staged_writes: Sequence[tuple[WriteOperation, str]]
    ) -> _TableMetadata:
        """Apply a table's staged writes in order and return its metadata for the next snapshot."""
        table = copy.deepcopy(self._tables.get(name, _TableMetadata()))
        for write, directory in staged_writes:
            if isinstance(write, Replace):
                table = _TableMetadata()
            table.widen(write.rows)
            if table.patch and self._clashes_with_patch(write, directory, table):
                table = self._without_patch(name, table)
            if isinstance(write, Upsert):
                table = self._patched(
                    name, replace(table, key=list(write.key)), directory
                )
            else:
                label = write.label if isinstance(write, Append) else None
                table.parts[label or directory] = directory
        return table

    def _clashes_with_patch(
        self, write: Append | Upsert, directory: str, table: _TableMetadata
    ) -> bool:
        """Return whether the write uses different key columns or appends keys the patch masks."""
        if isinstance(write, Upsert):
            return table.key != list(write.key)
        appended_df = self._scan(write.table, [directory], table.schema())
        patch_keys_df = F.broadcast(self._patch(write.table, table).select(*table.key))
        return appended_df.join(patch_keys_df, table.key, "left_semi").count() > 0

    def _patched(
        self, name: str, table: _TableMetadata, directory: str
    ) -> _TableMetadata:
        patched_table = replace(table, patch=directory)
        if table.patch:
            updates_df = self._patch(name, patched_table)
            merged_df = (
                self._patch(name, table)
                .join(updates_df, table.key, "left_anti")
                .unionByName(updates_df)
            )
            patched_table.patch = self._save(Upsert(name, merged_df.hint("rebalance")))
        needs_compaction = self._patch(name, patched_table).count() > MAX_PATCH_ROWS
        return (
            self._without_patch(name, patched_table)
            if needs_compaction
            else patched_table
        )

    def _without_patch(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Compact the patch into the table, rewriting only directories that contain its keys."""
        patch_df = self._patch(name, table)
        is_affected = self._folders_touched(name, table)
        parts = {}
        for label, part in table.parts.items():
            leaf_dirs = [
                directory
                for directory in is_affected
                if f"{directory}/".startswith(f"{part}/")
            ]
            unaffected_dirs = {
                directory: directory
                for directory in leaf_dirs
                if not is_affected[directory]
            }
            parts |= (
                {label: part}
                if len(unaffected_dirs) == len(leaf_dirs)
                else unaffected_dirs
            )
        affected_df = self._scan(
            name, list(filter(is_affected.get, is_affected)), table.schema()
        )
        merged_df = lacking_keys(affected_df, patch_df, table.key).unionByName(
            patch_df.where(~F.col(DELETED)).drop(DELETED)
        )
        directory = self._save(Append(name, merged_df))
        return _TableMetadata(table.columns, parts | {directory: directory})

    def _folders_touched(self, name: str, table: _TableMetadata) -> dict[str, bool]:
        """Map each of a table's leaf directories to whether it contains a key from the patch."""
        if not table.parts:
            return {}
        leaf_dir_pattern = rf"/(part=[^/]+(/{YEAR_PARTITION_COLUMN}=[^/]+)?)/[^/]+$"
        df = self._scan(name, list(table.parts.values()), table.schema()).select(
            *table.key,
            F.regexp_extract("_metadata.file_path", leaf_dir_pattern, 1).alias(
                "_folder"
            ),
        )
        patch_keys_df = self._patch(name, table).select(*table.key, DELETED).distinct()
        joined_df = df.join(patch_keys_df, table.key, "left")
        return dict(joined_df.groupBy("_folder").agg(F.count(DELETED) > 0).collect())

    def _scan(
        self, name: str, directories: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not directories:
            return empty_table(self.spark, schema)
        base_path = f"{self.path}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/{directory}" for directory in directories]
        ).select(*schema.names)

    def _snapshot_file(self, version: int) -> str:
        return f"{self.path}/_snapshots/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a listing. Assumes no gaps."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._snapshot_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
