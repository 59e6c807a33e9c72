"""Sync stored tables from full reloads and capture the resulting row changes."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.jobs.change_logs import ACTOR, CHANGED_AT, logged
from estate_analytics.jobs.consequences import AuditContext, build_side_effect_writes
from estate_analytics.operators import constraints
from estate_analytics.operators.bonuses import is_absurd
from estate_analytics.operators.constraints import APPLIED
from estate_analytics.operators.differences import (
    changes_between,
    replay_changes,
    get_inserted_rows,
)
from estate_analytics.operators.feeds import DELETE, DELETED, op_is
from estate_analytics.operators.screening import split_by_verdict
from estate_analytics.operators.write_rules import apply_reload_rules
from estate_analytics.session import map_concurrently
from estate_analytics.sources.schemas import FOREIGN_KEYS, STATE_TABLES, get_key_columns
from estate_analytics.sources.scratch import ScratchDir, checkpointed
from estate_analytics.sources.snapshots import Replace, WriteOperation
from estate_analytics.sources.tables import open_tables
from estate_analytics.sources.warehouse import CapturedChanges, Warehouse


class TruncatedReloadError(ValueError):
    """Raised when a reload would delete so many rows that the export is probably truncated."""


def reload_tables(
    warehouse: Warehouse,
    reloads: Mapping[str, DataFrame],
    *,
    keys: Mapping[str, Sequence[str]] | None = None,
    at: datetime = CHANGED_AT,
    actor: str = ACTOR,
) -> dict[str, DataFrame]:
    """Diff each stored table against its reload, write only the changes, and return them.

    Rows are matched on the table's ``keys`` entry, falling back to ``id`` and then to a keyless
    comparison. Stored columns missing from a reload are not compared and keep their values. The
    changes (see ``operators.differences``) are also appended to a feed such as ``listing_reloads``.
    All writes are committed atomically, and a reload with no changes commits nothing.
    """

    def capture_changes(
        table: str, reload: DataFrame
    ) -> tuple[DataFrame, list[WriteOperation]]:
        stored = warehouse.table(table)
        key_columns = (keys or {}).get(table, ["id"] if "id" in reload.columns else [])
        changes = checkpointed(
            changes_between(
                stored, _align_to_stored_schema(table, stored, reload), key_columns
            )
        )
        if changes.isEmpty():
            return changes, []
        table_write = CapturedChanges(changes, key_columns).applied_to(
            table, stored, is_old_version=True
        )
        return changes, [
            table_write,
            logged(warehouse, table, "reloads", changes, at, actor),
        ]

    captured = map_concurrently(
        warehouse.folder.spark, capture_changes, reloads, reloads.values()
    )
    if writes := [write for _, writes in captured for write in writes]:
        warehouse.publish(*writes)
    return {table: changes for table, (changes, _) in zip(reloads, captured)}


def sync_tables(
    warehouse: Warehouse,
    reloads: Mapping[str, DataFrame],
    *,
    max_deleted_share: float = 0.5,
    strict: bool = False,
    rules: bool = False,
    at: datetime = CHANGED_AT,
    actor: str = ACTOR,
) -> dict[str, DataFrame]:
    """Like ``reload_tables``, but for untrusted exports: reject changes that violate constraints.

    Inserts and updates are validated from parent to child tables, then deletes from child to
    parent. Children of a rejected row are therefore rejected too, and referenced rows are not
    deleted. Validation covers only the values a change writes, and that a sale's price is in range
    for a bonus. Applied changes trigger side effects (see ``build_side_effect_writes``), but
    statuses are stored as received. With ``rules``, changes must also pass the business rules (see
    ``apply_reload_rules``).

    Returns each table's changes with a ``verdict`` column. Rejected changes overwrite
    ``unsynced_<table>`` and are retried by the next reload that contains them. Nothing is committed
    if a reload is missing more than ``max_deleted_share`` of a table's rows, if a key is null or
    duplicated, or if ``strict`` is set and any change is rejected.
    """
    if unknown_tables := set(reloads) - set(STATE_TABLES):
        raise LookupError(f"No keys are declared for {sorted(unknown_tables)}")
    spark = warehouse.folder.spark
    audit_context = AuditContext("reload", at, actor)

    def capture_changes(table: str, scratch: ScratchDir) -> DataFrame:
        stored = warehouse.table(table)
        reload = _align_to_stored_schema(table, stored, reloads[table])
        changes = scratch.keep(changes_between(stored, reload, get_key_columns(table)))
        deleted_count = changes.where(op_is(DELETE)).agg(F.sum("copies")).first()[0]
        if deleted_count and deleted_count > max_deleted_share * (
            total_count := stored.count()
        ):
            raise TruncatedReloadError(
                f"The reload lacks {deleted_count} of the {total_count} rows of {table}"
            )
        return changes

    def build_writes(
        table: str, changes: DataFrame, scratch: ScratchDir
    ) -> list[WriteOperation]:
        rejected = split_by_verdict(changes, APPLIED).checked(strict).rejected
        applied = _filter_applied_changes(changes)
        writes = [Replace(f"unsynced_{table}", rejected)]
        if applied.isEmpty():
            return writes
        stored = warehouse.table(table)
        table_write = CapturedChanges(applied, get_key_columns(table)).applied_to(
            table, stored, is_old_version=True
        )
        if get_key_columns(table):
            upserted_rows = table_write.rows.where(~F.col(DELETED))
            writes += build_side_effect_writes(
                warehouse, table, upserted_rows, applied, audit_context, scratch
            )
        return [
            *writes,
            table_write,
            logged(warehouse, table, "reloads", applied, at, actor),
        ]

    tables = [table for table in STATE_TABLES if table in reloads]
    with ScratchDir(spark) as scratch:
        captured = map_concurrently(
            spark, partial(capture_changes, scratch=scratch), tables
        )
        validated = _validate_in_dependency_order(
            warehouse, dict(zip(tables, captured)), rules, scratch
        )
        write_builders = [
            partial(build_writes, table, validated[table], scratch) for table in tables
        ]
        warehouse.publish(*warehouse.prepared(*write_builders))
    return validated


def _align_to_stored_schema(
    table: str, stored: DataFrame, reload: DataFrame
) -> DataFrame:
    """Reorder and cast a reload's columns to match the stored schema."""
    constraints.require_columns(table, stored.columns, reload.columns)
    common_fields = [field for field in stored.schema if field.name in reload.columns]
    return reload.select(
        *[F.col(field.name).cast(field.dataType) for field in common_fields]
    )


def _filter_applied_changes(validated: DataFrame) -> DataFrame:
    return split_by_verdict(validated, APPLIED).accepted.drop("verdict")


def _validate_in_dependency_order(
    warehouse: Warehouse,
    changes_by_table: Mapping[str, DataFrame],
    rules: bool,
    scratch: ScratchDir,
) -> dict[str, DataFrame]:
    """Add a ``verdict`` column to each table's changes. Tables must be ordered parents first."""
    spark, validated = warehouse.folder.spark, {}
    current_state = {
        name: warehouse.table(name) for name in filter(warehouse.has, STATE_TABLES)
    }

    def get_staged_table(table: str) -> DataFrame:
        """Replay changes accepted so far, deferring parent deletes as rows may be referenced."""
        if table not in validated:
            return warehouse.table(table)
        applied = _filter_applied_changes(validated[table])
        if table in FOREIGN_KEYS.values():
            applied = applied.where(~op_is(DELETE))
        return replay_changes(applied, warehouse.table(table), get_key_columns(table))

    for table, changes in changes_by_table.items():
        checked = constraints.validate_written_values(
            open_tables(spark, current_state), table, changes
        )
        if table == "deals" and "new_cost" in checked.columns:
            verdict = F.when(is_absurd("new_cost"), "absurd_price").otherwise(
                F.col("verdict")
            )
            checked = checked.withColumn("verdict", verdict)
        # A parent table's verdicts are not final until its deletes have been validated.
        materialize = scratch.keep if table in FOREIGN_KEYS.values() else checkpointed
        validated[table] = materialize(checked)
        if rules:
            validated[table] = apply_reload_rules(
                get_staged_table, table, validated[table], materialize
            )
        inserted = get_inserted_rows(
            _filter_applied_changes(validated[table]), get_key_columns(table)
        )
        current_state[table] = current_state[table].unionByName(
            inserted, allowMissingColumns=True
        )
    for table in reversed(changes_by_table):
        if table in FOREIGN_KEYS.values():
            current_tables = open_tables(spark, current_state)
            validated[table] = checkpointed(
                constraints.restrict_deletions(current_tables, table, validated[table])
            )
        current_state[table] = replay_changes(
            _filter_applied_changes(validated[table]),
            warehouse.table(table),
            get_key_columns(table),
        )
    return validated
