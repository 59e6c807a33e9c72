"""A job's view of the tables: source inputs overlaid with the tables that jobs have persisted."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.operators import differences
from estate_analytics.operators.feeds import DELETED, INSERT, op_is
from estate_analytics.operators.joins import prefilter_by_batch_keys
from estate_analytics.operators.ordering import number_rows
from estate_analytics.session import submit_in_background, map_concurrently
from estate_analytics.sources.schemas import (
    CHANGE_FEEDS,
    SCHEMAS,
    STATE_TABLES,
    get_key_columns,
)
from estate_analytics.sources.scratch import checkpointed, make_temp_path
from estate_analytics.sources.serials import (
    ISSUED_IDS_KEY,
    RemappedTables,
    append_id_range,
)
from estate_analytics.sources.snapshots import (
    MAX_PATCH_ROWS,
    Append,
    Replace,
    SnapshotStore,
    Upsert,
    WriteOperation,
    empty_table,
)
from estate_analytics.sources.tables import Source, Tables, YearRange, open_tables


class CapturedChanges(NamedTuple):
    """The changes between two versions of a table, and the key columns used to compare them."""

    changes: DataFrame
    key: Sequence[str]

    def applied_to(
        self, table: str, stored_df: DataFrame, is_old_version: bool = False
    ) -> WriteOperation:
        """Return the smallest write operation that applies the changes to a stored table."""
        if self.key:
            upserts_df = differences.build_upserts(
                self.changes, stored_df, self.key, is_old_version
            )
            return Upsert(table, upserts_df, self.key)
        if self.changes.where(~op_is(INSERT)).isEmpty():
            return Append(table, differences.get_inserted_rows(self.changes))
        return Replace(table, differences.replay_changes(self.changes, stored_df))


class Warehouse(Tables):
    """Reads each table from ``source`` until a job has written it to ``target``.

    After that, reads return the stored table with any later source inserts, updates and deletes
    applied, and the next publish persists them. An update sets only the columns that changed in the
    source, preserving job changes to the other columns. The source is never modified. Jobs that
    share a target build on each other's results.

    The target keeps a snapshot of the source rows as of the last ingestion. That snapshot is diffed
    against the source only when the source files have changed.
    """

    def __init__(self, spark: SparkSession, source: Source, target: str | None = None):
        self.folder = SnapshotStore(spark, target or make_temp_path(spark, "warehouse"))
        self._follows = str(source).rstrip("/") != self.folder.path
        inputs = open_tables(spark, source)
        self.inputs = RemappedTables(inputs, self.folder) if self._follows else inputs
        self._issued = dict(self.folder.marks.get(ISSUED_IDS_KEY, {}))
        self._drifts: dict[str, CapturedChanges | None] = {}
        self._copies: dict[str, Future] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.folder or name in self.inputs

    def _read(self, name: str, years: YearRange) -> DataFrame:
        if name not in self.folder:
            return self.inputs.table(name, years)
        if source_diff := self._drift(name):
            return differences.replay_changes(
                source_diff.changes, self.folder.read(name), source_diff.key
            )
        return self.folder.read(name, years)

    def revision(self, name: str) -> str | None:
        revisions = [
            tables.revision(name)
            for tables in (self.inputs, self.folder)
            if name in tables
        ]
        return " ".join(revisions) if all(revisions) else None

    def stored_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a job output table, or return an empty DataFrame if it does not exist yet."""
        if name in self.folder:
            return self.folder.read(name)
        return empty_table(self.folder.spark, schema)

    def not_yet_in(self, name: str, df: DataFrame, key: str = "seq") -> DataFrame:
        """Return rows whose key is not in the stored table, making reruns and redelivery idempotent.

        Only the key range of ``df`` is read, so a recent batch can skip most files of a table with
        a long history.
        """
        if name not in self.folder:
            return df
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        in_range_df = self.folder.read(name).where(F.col(key).between(min_key, max_key))
        return df.join(
            prefilter_by_batch_keys(df, in_range_df.select(key), key), key, "left_anti"
        )

    def with_new_ids(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        current_df: DataFrame | None = None,
    ) -> DataFrame:
        """Assign consecutive ids that the table has never used. The next publish reserves them.

        Pass the table's contents as ``current_df`` if it has unpublished changes.
        """
        used_ids_df = reduce(DataFrame.union, self._used_ids(name, current_df))
        id_ranges = self._issued.get(name, [])
        max_id = max(
            [
                used_ids_df.agg(F.max("id")).first()[0] or 0,
                *[end for _, end in id_ranges],
            ]
        )
        numbered_df = number_rows(df, order_by, "id", after=max_id)
        if row_count := numbered_df.count():
            self._issued[name] = append_id_range(
                id_ranges, max_id + 1, max_id + row_count
            )
        return numbered_df

    def rewrite(
        self, name: str, df: DataFrame, changed_df: DataFrame
    ) -> WriteOperation:
        """Return the write that sets a table to ``df``, given that only ids in ``changed_df`` differ.

        Small changes to a stored table are upserted by id. Otherwise the table is replaced.
        """
        if name not in self.folder or "id" not in df.columns:
            return Replace(name, df)
        row_count, non_null_id_count = changed_df.agg(
            F.count("*"), F.count("id")
        ).first()
        if row_count > min(non_null_id_count, MAX_PATCH_ROWS):
            return Replace(name, df)
        ids_df = changed_df.select("id").distinct()
        upserts_df = df.join(F.broadcast(ids_df), "id", "left_semi").withColumn(
            DELETED, F.lit(False)
        )
        return Upsert(
            name, ids_df.join(upserts_df, "id", "left").fillna({DELETED: True})
        )

    def expect_changes(self, *names: str) -> None:
        """Copy tables missing from the target in the background while a job computes its changes."""
        for name in names:
            if name not in self.folder and name in self.inputs:
                initial_load = partial(self._first_intake, name)
                self._copies[name] = submit_in_background(
                    self.folder.spark, self.prepared, initial_load
                )

    def prepared(
        self, *tasks: Callable[[], Sequence[WriteOperation]]
    ) -> list[WriteOperation]:
        """Run a job's independent tasks concurrently, then stage and return their writes."""

        def run_and_stage(
            task: Callable[[], Sequence[WriteOperation]],
        ) -> Sequence[WriteOperation]:
            writes = task()
            self.folder.save_ahead(*writes)
            return writes

        return list(
            chain.from_iterable(
                map_concurrently(self.folder.spark, run_and_stage, tasks)
            )
        )

    def publish(
        self, *writes: WriteOperation, marks: Mapping[str, object] | None = None
    ) -> None:
        """Publish the writes atomically, first syncing each affected state table with the source."""
        replaced_tables = {
            write.table for write in writes if isinstance(write, Replace)
        }
        affected_tables = {write.table for write in writes} | set(self._drifts)
        synced_tables = [
            name
            for name in STATE_TABLES
            if name in affected_tables and name in self.inputs
        ]
        ingest_writes = [
            write
            for name in synced_tables
            for write in self._intake(name, name in replaced_tables)
        ]
        self._publish([*ingest_writes, *writes], synced_tables, marks or {})

    def publish_load(self, *writes: WriteOperation) -> None:
        """Publish writes that account for every row currently in the source's state tables."""
        snapshot_writes = [
            Replace(_ingested_table_name(name), self._as_sent(name))
            for name in STATE_TABLES
        ]
        self._publish([*writes, *snapshot_writes], STATE_TABLES, {})

    def _publish(
        self,
        writes: Iterable[WriteOperation],
        synced_tables: Sequence[str],
        marks: Mapping,
    ) -> None:
        revisions = {
            _ingested_table_name(name): self.inputs.revision(name)
            for name in synced_tables
        }
        self.folder.publish(
            *writes, marks={**revisions, ISSUED_IDS_KEY: dict(self._issued), **marks}
        )
        self._drifts |= dict.fromkeys(synced_tables)

    def _used_ids(self, name: str, current_df: DataFrame | None) -> Iterator[DataFrame]:
        """Yield the ids in use, including source ids of rows that jobs have deleted or rejected."""
        is_source = current_df is None and name not in self.folder
        current_df = self.table(name) if current_df is None else current_df
        yield current_df.select("id")
        if name in self.inputs and not is_source:
            yield self.inputs.table(name).select("id")
        if (
            name in CHANGE_FEEDS
            and "last_seq" in current_df.columns
            and CHANGE_FEEDS[name].table in self.inputs
        ):
            yield self.inputs.table(CHANGE_FEEDS[name].table).where(
                op_is(INSERT)
            ).select(CHANGE_FEEDS[name].key)

    def _intake(self, name: str, is_replaced: bool) -> Iterator[WriteOperation]:
        """Yield writes that apply source changes to the table and its ingested snapshot.

        A replacement already includes those changes, so in that case only the snapshot is updated.
        """
        if name not in self.folder:
            copy_future = self._copies.pop(name, None)
            snapshot_write, table_write = (
                copy_future.result() if copy_future else self._first_intake(name)
            )
            yield from (
                [snapshot_write] if is_replaced else [snapshot_write, table_write]
            )
        elif source_diff := self._drift(name):
            yield source_diff.applied_to(
                _ingested_table_name(name), self.folder.read(_ingested_table_name(name))
            )
            if not is_replaced:
                yield source_diff.applied_to(name, self.folder.read(name))

    def _first_intake(self, name: str) -> list[WriteOperation]:
        # Pin the revision before reading the files so that a concurrent change is not missed.
        self.inputs.revision(name)
        return [
            Append(_ingested_table_name(name), self._as_sent(name)),
            Append(name, self.inputs.table(name)),
        ]

    def _drift(self, name: str) -> CapturedChanges | None:
        """Return the source table's changes since its last ingestion, or None if there are none."""
        if not (
            self._follows
            and _ingested_table_name(name) in self.folder
            and name in self.inputs
        ):
            return None
        if name not in self._drifts:
            revision = self.inputs.revision(name)
            is_unchanged = revision and revision == self.folder.marks.get(
                _ingested_table_name(name)
            )
            self._drifts[name] = None if is_unchanged else self._compare(name)
        return self._drifts[name]

    def _compare(self, name: str) -> CapturedChanges | None:
        old_df = self.folder.read(_ingested_table_name(name))
        new_df = self._as_sent(name)
        key = get_key_columns(name)
        try:
            changes_df = differences.changes_between(old_df, new_df, key)
        except differences.InvalidKeyError:
            # Rows with invalid keys must still reach the integrity check, so diff on all columns.
            changes_df, key = differences.changes_between(old_df, new_df), ()
        changes_df = checkpointed(changes_df)
        return None if changes_df.isEmpty() else CapturedChanges(changes_df, key)

    def _as_sent(self, name: str) -> DataFrame:
        return self.inputs.table(name).select(*SCHEMAS[name].names)


def _ingested_table_name(name: str) -> str:
    return f"{name}_taken_in"
