"""Inserts, updates and deletes that reject rows violating a key or check constraint.

Only the rows that a statement targets are validated, and on update, lengths and foreign keys are
checked only for changed values. A table with existing violations can therefore be modified without
gaining new ones. Nulls violate only the primary key constraint, and foreign keys to a missing table
are not checked.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of, first_matching_label, is_true
from estate_analytics.functions.people import passport_is_valid
from estate_analytics.operators.dependents import with_referenced_flag
from estate_analytics.operators.differences import get_value_columns
from estate_analytics.operators.feeds import DELETE, INSERT, op_is
from estate_analytics.operators.integrity import (
    foreign_keys,
    length_violations,
    room_range_violations,
    with_unknown_reference,
)
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_few_rows,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.mutations import Expression, as_column, update_rows
from estate_analytics.operators.screening import ValidationResult, split_by_verdict
from estate_analytics.sources.schemas import RATING_SCALE, FOREIGN_KEYS, STATE_TABLES
from estate_analytics.sources.scratch import Materializer
from estate_analytics.sources.tables import Tables

APPLIED = "applied"
OLD_ROW = "_old"


class UnknownColumnError(ValueError):
    """Raised when a statement references a column that is not in the table."""


class StatementResult(NamedTuple):
    """The result of applying a statement to a table.

    ``kept`` holds the unchanged rows, and ``written`` the inserted or updated rows. ``judged`` holds
    the targeted rows, each with a ``verdict`` and, for updates, its ``OLD_ROW``.
    """

    kept: DataFrame
    written: DataFrame
    judged: DataFrame

    def table(self) -> DataFrame:
        """Return the table after the statement is applied."""
        return self.kept.unionByName(self.written, allowMissingColumns=True)

    def screened(self) -> ValidationResult:
        """Split the targeted rows into applied and rejected."""
        return split_by_verdict(self.judged.drop(OLD_ROW), APPLIED)


def require_columns(
    table: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``UnknownColumnError`` if a required column is not in the table."""
    if unknown := set(required) - set(available):
        raise UnknownColumnError(f"{table} has no column {', '.join(sorted(unknown))}")


def checked_insert(
    tables: Tables,
    table: str,
    rows: DataFrame,
    keep: Materializer,
    order_by: Sequence[str] = (),
) -> StatementResult:
    """Insert rows as if sequentially in ``order_by`` order; those columns need not be in the table.

    Among rows with the same new id, the first valid one is inserted and all later ones are rejected
    as duplicates. ``written`` omits columns missing from the input and retains the ordering columns.
    """
    stored = tables.table(table)
    require_columns(table, [*stored.columns, *order_by], rows.columns)
    column_types = {
        field.name: field.dataType
        for field in stored.schema
        if field.name in rows.columns
    }
    typed_rows = rows.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )
    is_written = dict.fromkeys(column_types, F.lit(True))
    validated = _with_verdict(typed_rows, table, tables, is_written, is_written)
    if "id" in column_types:
        validated = _with_primary_key_verdict(validated, stored, order_by, keep)
    validated = keep(validated)
    return StatementResult(
        stored, split_by_verdict(validated, APPLIED).accepted.drop("verdict"), validated
    )


def checked_update(
    tables: Tables,
    table: str,
    condition: Expression,
    assignments: Mapping[str, Expression],
    keep: Materializer,
    *,
    using: DataFrame | None = None,
    adds_columns: bool = False,
    recheck: bool = True,
) -> StatementResult:
    """Update the rows that match a condition. A rejected row keeps all its old values.

    ``using`` supplies extra columns, joined on ``id``. With ``recheck``, range and passport checks
    also apply to values that the update does not change. Key columns cannot be assigned.
    """
    stored = tables.table(table)
    if not adds_columns:
        require_columns(table, stored.columns, assignments)
    if "id" in assignments or (table == "lookups" and "kind" in assignments):
        raise ValueError(
            f"Other rows find those of {table} by their key, so it cannot be assigned"
        )
    source = stored if using is None else stored.join(using, "id", "left")
    flagged = source.withColumn("_targeted", is_true(as_column(condition)))
    targeted = flagged.where("_targeted").withColumn(OLD_ROW, F.struct(*stored.columns))
    columns = list(dict.fromkeys([*stored.columns, *assignments]))
    proposed = update_rows(targeted, "_targeted", assignments).table.select(
        *columns, OLD_ROW
    )

    assigned_columns = [name for name in assignments if name in stored.columns]
    is_written = {
        name: ~F.col(name).eqNullSafe(F.col(OLD_ROW)[name]) for name in assigned_columns
    }
    needs_check = dict.fromkeys(stored.columns, F.lit(True)) if recheck else is_written
    validated = keep(_with_verdict(proposed, table, tables, is_written, needs_check))
    applied, rejected = split_by_verdict(validated, APPLIED)
    unmatched = flagged.where("NOT _targeted").select(*stored.columns)
    return StatementResult(
        unmatched.union(rejected.select(f"{OLD_ROW}.*")),
        applied.select(*columns),
        validated,
    )


def checked_delete(
    tables: Tables, table: str, condition: Expression, keep: Materializer
) -> StatementResult:
    """Delete the rows that match a condition, except those referenced by a foreign key."""
    stored = tables.table(table)
    flagged = stored.withColumn("_targeted", is_true(as_column(condition)))
    targeted = with_referenced_flag(flagged.where("_targeted"), table, tables)
    verdict = first_matching_label({"referenced": F.col("_referenced")}, APPLIED).alias(
        "verdict"
    )
    validated = keep(targeted.select(*stored.columns, verdict))
    rejected = split_by_verdict(validated, APPLIED).rejected.drop("verdict")
    unmatched = flagged.where("NOT _targeted").drop("_targeted")
    return StatementResult(unmatched.union(rejected), stored.limit(0), validated)


def validate_written_values(
    tables: Tables, table: str, changes: DataFrame
) -> DataFrame:
    """Add a ``verdict`` on the values written by each CDC record. Deletes write no values."""
    new_values = {name: F.col(f"new_{name}") for name in get_value_columns(changes)}
    is_written = {
        name: is_true(op_is(INSERT) | F.array_contains("changed", name))
        for name in new_values
    }
    validated = _with_verdict(
        changes.withColumns(new_values), table, tables, is_written, is_written
    )
    rules = {
        "key_changed": F.lit(table == "lookups") & F.array_contains("changed", "kind")
    }
    verdict = first_matching_label(rules, F.col("verdict"))
    return validated.select(*changes.columns, verdict.alias("verdict"))


def restrict_deletions(tables: Tables, table: str, validated: DataFrame) -> DataFrame:
    """Reject validated changes that delete a referenced row, like ``ON DELETE RESTRICT``."""
    to_delete = tables.table(table).join(
        validated.where(op_is(DELETE)).select("id"), "id", "left_semi"
    )
    referenced = with_referenced_flag(to_delete, table, tables).where("_referenced")
    referenced_ids = broadcast_if_few_rows(referenced.select("id", "_referenced"))
    verdict = first_matching_label(
        {"referenced": F.col("_referenced")}, F.col("verdict")
    )
    return (
        validated.join(referenced_ids, "id", "left")
        .withColumn("verdict", verdict)
        .select(*validated.columns)
    )


def _build_row_checks(table: str) -> dict[str, dict[str, Column]]:
    """Return a table's check constraints as ``{verdict: {column: violation condition}}``."""
    checks = {
        "listing_rooms": {"out_of_range": room_range_violations()},
        "ratings": {"out_of_range": {"rate": ~F.col("rate").between(*RATING_SCALE)}},
        "realtors": {
            "bad_passport": {"passport": ~passport_is_valid(F.col("passport"))}
        },
    }
    return checks.get(table, {})


def _with_verdict(
    rows: DataFrame,
    table: str,
    tables: Tables,
    is_written: Mapping[str, Column],
    needs_check: Mapping[str, Column],
) -> DataFrame:
    """Check lengths and foreign keys where ``is_written``, and other rules where ``needs_check``."""

    def has_violation(
        violations: Mapping[str, Column], applies: Mapping[str, Column]
    ) -> Column:
        return any_of(
            applies[name] & violation
            for name, violation in violations.items()
            if name in applies
        )

    fk_columns = foreign_keys(table) if table in STATE_TABLES else []
    fk_columns = [
        name
        for name in fk_columns
        if name in is_written and tables.has(FOREIGN_KEYS[name])
    ]
    new_fk_values = {
        f"_new_{name}": F.when(is_written[name], F.col(name)) for name in fk_columns
    }
    rules = {
        "too_long": has_violation(length_violations(table), is_written),
        "orphan": F.col("unknown_reference"),
        **{
            verdict: has_violation(violations, needs_check)
            for verdict, violations in _build_row_checks(table).items()
        },
    }
    checked = with_unknown_reference(
        rows.withColumns(new_fk_values), tables, fk_columns, "_new_"
    )
    return checked.select(
        *rows.columns, first_matching_label(rules, APPLIED).alias("verdict")
    )


def _with_primary_key_verdict(
    rows: DataFrame, stored: DataFrame, order_by: Sequence[str], keep: Materializer
) -> DataFrame:
    """Reject null and duplicate ids.

    An aggregate finds the first valid row for each id, which avoids collecting all of an id's rows
    in one partition.
    """
    numbered = keep(
        rows.withColumn("_turn", F.struct(*order_by, F.monotonically_increasing_id()))
    )
    valid_ids = split_by_verdict(numbered, APPLIED).accepted.select("id", "_turn")
    existing_ids = prefilter_by_batch_keys(numbered, stored.select("id"), "id")
    grouped_ids = valid_ids.unionByName(existing_ids, allowMissingColumns=True).groupBy(
        "id"
    )
    first_occurrences = grouped_ids.agg(
        F.max(F.isnull("_turn")).alias("_stored"), F.min("_turn").alias("_first")
    )
    rules = {
        "missing_key": F.isnull("id"),
        "duplicate_key": F.col("_stored") | (F.col("_turn") > F.col("_first")),
    }
    verdict = first_matching_label(rules, F.col("verdict"))
    validated = skew_join(
        numbered, first_occurrences, ["id"], spread_by=["_turn"]
    ).withColumn("verdict", verdict)
    return validated.select(*rows.columns)
