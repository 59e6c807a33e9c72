"""Checks for the primary key, foreign key, length and range constraints Parquet cannot enforce."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of, first_matching_label, is_true
from estate_analytics.functions.numeric import count_distinct_below_64
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_small,
    flag_unmatched,
    select_with_key,
)
from estate_analytics.operators.lookups import LOOKUP_KINDS
from estate_analytics.operators.screening import ACCEPTED, ValidationResult
from estate_analytics.sources.schemas import (
    MAX_LENGTHS,
    FOREIGN_KEYS,
    SCHEMAS,
    STATE_TABLES,
)
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.tables import Tables
from estate_analytics.vocabulary import ROOM_TYPES

PARENT_KINDS = {columns.key: kind for kind, columns in LOOKUP_KINDS.items()}


def foreign_keys(table_name: str) -> list[str]:
    """Return the names of a table's foreign key columns."""
    return [name for name in SCHEMAS[table_name].names if name in FOREIGN_KEYS]


def get_referable_parents(parents: DataFrame, column: str) -> DataFrame:
    """Return the parent rows a foreign key may reference, filtered by kind for lookup keys."""
    if column in PARENT_KINDS:
        return parents.where(F.col("kind") == PARENT_KINDS[column])
    return parents


def length_violations(table_name: str) -> dict[str, Column]:
    """Map each length-limited column of a table to a condition that is true if it is too long."""
    return {
        name: F.length(name) > limit
        for name, limit in MAX_LENGTHS.get(table_name, {}).items()
    }


def room_range_violations() -> dict[str, Column]:
    """Map each constrained room column to a condition that is true if it is out of range."""
    return {
        "room_type_id": ~F.col("room_type_id").isin(*ROOM_TYPES),
        "square": F.col("square") <= 0,
    }


def with_unknown_reference(
    df: DataFrame, tables: Tables, fk_columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add ``unknown_reference``, which is true if any non-null foreign key has no parent row."""
    flags = {column: f"_unknown_{column}" for column in fk_columns}
    for column, flag in flags.items():
        key = prefix + column
        df = flag_unmatched(df, _parent_keys(tables, column, key), key, flag)
    has_unknown_reference = any_of(map(F.col, flags.values()))
    return df.withColumn("unknown_reference", has_unknown_reference).drop(
        *flags.values()
    )


def check_rating_range(
    ratings: DataFrame, tables: Tables, min_rate: float, max_rate: float
) -> DataFrame:
    """Validate each rating's score and foreign keys, adding a ``verdict``. Nulls pass every rule."""
    checked_df = with_unknown_reference(ratings, tables, foreign_keys("ratings"))
    rules = {
        "out_of_range": ~F.col("rate").between(min_rate, max_rate),
        "unknown_reference": F.col("unknown_reference"),
    }
    return checked_df.select(
        *ratings.columns, first_matching_label(rules, ACCEPTED).alias("verdict")
    )


def validate_consistency(
    table_name: str, input_tables: Tables, loaded_tables: Tables, scratch: ScratchDir
) -> ValidationResult:
    """Split an input table into valid rows and rejected rows with a ``verdict``.

    Foreign keys are checked against ``loaded_tables``. Only rejected rows are rechecked against
    ``input_tables``, to distinguish orphans from rows whose parent was rejected.
    """
    columns = SCHEMAS[table_name].names
    fk_columns = foreign_keys(table_name)
    conditions = (
        room_range_violations()
        if table_name == "listing_rooms"
        else length_violations(table_name)
    )
    has_bad_value = is_true(any_of(conditions.values()))
    has_unknown_reference = F.col("unknown_reference")
    checked_df = scratch.keep(
        with_unknown_reference(
            input_tables.table(table_name), loaded_tables, fk_columns
        )
    )
    rejected_df = with_unknown_reference(
        checked_df.where(has_bad_value | has_unknown_reference),
        input_tables,
        fk_columns,
    )
    verdict = first_matching_label(
        {"bad_value": has_bad_value, "orphan": has_unknown_reference}, "parent_rejected"
    )
    valid_df = checked_df.where(~has_bad_value & ~has_unknown_reference)
    return ValidationResult(
        valid_df.select(*columns),
        rejected_df.select(*columns, verdict.alias("verdict")),
    )


def find_violations(tables: Tables, scratch: ScratchDir) -> DataFrame:
    """Count constraint violations in the state tables by table, row id, column and rule.

    The first pass finds suspect key values using only aggregates. Valid tables have few, so the
    second pass can broadcast them to locate the offending rows without shuffling a full table.
    """
    suspect_dfs = [
        df
        for table_name in STATE_TABLES
        for df in _find_suspect_keys(tables, table_name)
    ]
    suspect_keys = scratch.keep(
        reduce(DataFrame.union, suspect_dfs).toDF("place", "suspect")
    )
    suspect_columns = {
        row.place for row in suspect_keys.select("place").distinct().collect()
    }
    violation_dfs = [
        df
        for table_name in STATE_TABLES
        for df in _find_table_violations(
            tables, table_name, suspect_keys, suspect_columns
        )
    ]
    return (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("table_name", "row_id", "column_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def _parent_keys(tables: Tables, column: str, alias: str) -> DataFrame:
    """Return the valid parent ids for a foreign key column."""
    parents = tables.table(FOREIGN_KEYS[column])
    parent_ids = select_with_key(get_referable_parents(parents, column), alias)
    return (
        broadcast_if_small(parent_ids, bounded_by=parents)
        if column in PARENT_KINDS
        else parent_ids
    )


def _id_block() -> Column:
    """Return the index of the row's block of 64 consecutive ids. Null ids map to block 0."""
    return F.coalesce(F.shiftright("id", 6), F.lit(0))


def _find_suspect_keys(tables: Tables, table_name: str) -> Iterator[DataFrame]:
    """Yield id blocks with more rows than distinct ids, and orphaned foreign key values."""
    df = tables.table(table_name)
    if "id" in df.columns:
        excess_count = F.count("*") - count_distinct_below_64(F.pmod("id", F.lit(64)))
        blocks_df = df.groupBy(_id_block().alias("block")).agg(
            excess_count.alias("surplus")
        )
        yield blocks_df.where(F.col("surplus") > 0).select(
            F.lit(f"{table_name}.id"), "block"
        )
    for column in foreign_keys(table_name):
        distinct_keys = df.select(column).where(F.col(column).isNotNull()).distinct()
        orphaned_keys = distinct_keys.join(
            _parent_keys(tables, column, column), column, "left_anti"
        )
        yield orphaned_keys.select(F.lit(f"{table_name}.{column}"), column)


def _find_table_violations(
    tables: Tables, table_name: str, suspect_keys: DataFrame, suspect_columns: set[str]
) -> Iterator[DataFrame]:
    """Yield a table's violations, skipping key columns that are not in ``suspect_columns``."""
    df = tables.table(table_name)
    row_id = F.col("id") if "id" in df.columns else F.lit(None).cast("long")
    location_columns = [F.lit(table_name).alias("table_name"), row_id.alias("row_id")]

    def get_suspect_keys(column: str, key: str) -> DataFrame:
        column_suspects = suspect_keys.where(F.col("place") == f"{table_name}.{column}")
        flagged_df = column_suspects.select(
            F.col("suspect").alias(key), F.lit(True).alias(f"{key}_is_suspect")
        )
        return broadcast_if_small(flagged_df, bounded_by=suspect_keys)

    if f"{table_name}.id" in suspect_columns:
        with_block_df = df.withColumn("block", _id_block())
        candidates_df = skew_join(
            with_block_df, get_suspect_keys("id", "block"), ["block"], "inner"
        )
        id_counts = candidates_df.groupBy("id").agg(F.count("*").alias("violations"))
        invalid_ids = id_counts.where(F.col("id").isNull() | (F.col("violations") > 1))
        yield invalid_ids.select(
            *location_columns,
            F.inline(F.array(_rule_struct("id", "bad_key"))),
            "violations",
        )

    conditions = {
        (column, "too_long"): condition
        for column, condition in length_violations(table_name).items()
    }
    if table_name == "listing_rooms":
        conditions |= {
            (column, "out_of_range"): condition
            for column, condition in room_range_violations().items()
        }
    for column in [
        name
        for name in foreign_keys(table_name)
        if f"{table_name}.{name}" in suspect_columns
    ]:
        df = skew_join(
            df,
            get_suspect_keys(column, column),
            [column],
            sample_from=tables.table(table_name),
        )
        conditions[column, "orphan"] = F.col(f"{column}_is_suspect")
    if not conditions:
        return
    violated_rules = F.array(
        *[
            F.when(condition, _rule_struct(*rule))
            for rule, condition in conditions.items()
        ]
    )
    invalid_df = df.where(any_of(conditions.values())).withColumn(
        "violations", F.lit(1)
    )
    yield invalid_df.select(
        *location_columns, F.inline(F.array_compact(violated_rules)), "violations"
    )


def _rule_struct(column: str, rule: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
