"""Validate and apply updates to the realtors and ratings tables.

An update is a row with a ``seq``, the ``id`` of the row to change, and new values for some columns.
Updates may be redelivered or arrive out of order. Each column takes its value from the accepted
update with the highest ``seq`` that includes that column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import first_matching_label
from estate_analytics.functions.people import format_phone, passport_is_valid
from estate_analytics.operators.feeds import deduplicate_changes, latest_per_key
from estate_analytics.operators.joins import prefilter_by_batch_keys
from estate_analytics.operators.screening import ACCEPTED, is_accepted, split_by_verdict
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Upsert
from estate_analytics.sources.warehouse import Warehouse


def update_realtors(
    warehouse: Warehouse,
    updates: DataFrame,
    *,
    digits_only: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate passports, format phones and apply updates. Return ``seq``, ``id``, ``verdict``."""
    has_bad_passport = ~passport_is_valid(
        _column_or_null(updates, "passport"), digits_only
    )
    transforms = {"contacts": format_phone(F.col("contacts"))}
    return _apply_updates(
        warehouse,
        "realtors",
        updates,
        {"bad_passport": has_bad_passport},
        transforms,
        strict,
    )


def update_ratings(
    warehouse: Warehouse,
    updates: DataFrame,
    *,
    low: float = 0,
    high: float = 5,
    strict: bool = False,
) -> DataFrame:
    """Apply updates, rejecting out-of-range ratings. Return ``seq``, ``id`` and ``verdict``."""
    rules = {"out_of_range": ~_column_or_null(updates, "rate").between(low, high)}
    return _apply_updates(warehouse, "ratings", updates, rules, {}, strict)


def rating_revisions(
    before: DataFrame, after: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return each rating with its ``old_rate`` and its accepted and rejected update counts."""
    counts = verdicts.groupBy("id").agg(
        F.count_if(is_accepted()).alias("accepted_updates"),
        F.count_if(~is_accepted()).alias("refused_updates"),
    )
    old_rates = before.select(
        "id", "object_id", "parameter_id", F.col("rate").alias("old_rate")
    )
    revisions = old_rates.join(after.select("id", "rate"), "id")
    return revisions.join(counts, "id", "left").fillna(0, counts.columns[1:])


def _column_or_null(updates: DataFrame, column: str) -> Column:
    return F.col(column) if column in updates.columns else F.lit(None)


def _apply_updates(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    rules: Mapping[str, Column],
    transforms: Mapping[str, Column],
    strict: bool,
) -> DataFrame:
    """Apply valid updates and quarantine the rest. Updates to unknown ids have no effect."""
    audit_table = f"{table}_update_verdicts"
    target = warehouse.table(table)
    schema = target.select(*updates.drop("seq", "id").columns).schema
    values = [
        transforms.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in schema
    ]
    with ScratchDir(updates.sparkSession) as scratch:
        pending = deduplicate_changes(warehouse.not_yet_in(audit_table, updates))
        validated = scratch.keep(
            pending.withColumn("verdict", first_matching_label(rules, ACCEPTED))
        )
        accepted, rejected = split_by_verdict(validated).checked(strict)
        columns = F.lit(schema.names).cast("array<string>").alias("columns")
        audit_rows = validated.select("seq", "id", "verdict", columns)
        applied = warehouse.stored_or_empty(audit_table, audit_rows.schema).where(
            is_accepted()
        )
        latest = latest_per_key(accepted, ["id"]).select("id", "seq", *values)
        current = prefilter_by_batch_keys(accepted, target, "id")
        warehouse.publish(
            Upsert(
                table,
                _merge_latest_values(
                    current, latest, prefilter_by_batch_keys(accepted, applied, "id")
                ),
            ),
            Append(f"rejected_{table}_updates", rejected),
            Append(audit_table, audit_rows),
        )
    return warehouse.table(audit_table).drop("columns")


def _merge_latest_values(
    current: DataFrame, latest: DataFrame, applied: DataFrame
) -> DataFrame:
    """Merge updates into the current rows, skipping columns already set by a higher ``seq``."""
    names = latest.drop("id", "seq").columns
    max_seqs = [
        F.max(F.when(F.array_contains("columns", name), F.col("seq"))) for name in names
    ]
    history = applied.groupBy("id").agg(F.array(*max_seqs).alias("_last_set"))
    incoming = latest.select("id", F.struct("seq", *names).alias("_sent")).join(
        history, "id", "left"
    )

    def resolve_value(index: int, name: str) -> Column:
        is_stale = F.col("_last_set")[index] > F.col("_sent.seq")
        return F.when(is_stale, F.col(name)).otherwise(F.col("_sent")[name])

    values = {name: resolve_value(index, name) for index, name in enumerate(names)}
    return current.join(incoming, "id").withColumns(values).select(*current.columns)
