"""Traverse foreign keys from parent to child tables to restrict or cascade deletes."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.operators.integrity import foreign_keys, get_referable_parents
from estate_analytics.operators.joins import skew_join, broadcast_if_small
from estate_analytics.sources.schemas import FOREIGN_KEYS, STATE_TABLES
from estate_analytics.sources.scratch import Materializer
from estate_analytics.sources.tables import Tables

DEPTH = "_depth"


class DeleteResult(NamedTuple):
    """A table's remaining rows, and the deleted rows with their cascade ``DEPTH``."""

    kept: DataFrame
    removed: DataFrame


def with_referenced_flag(rows: DataFrame, table: str, tables: Tables) -> DataFrame:
    """Add ``_referenced``, which is true for rows that another table references by foreign key.

    Each child table is reduced to its distinct foreign key values, so a hot key, such as a parent
    of a third of the child rows, costs no more than any other.
    """

    def get_referenced_ids(child_table: str, fk_column: str) -> DataFrame:
        parent_ids = get_referable_parents(rows, fk_column).select(
            F.col("id").alias(fk_column)
        )
        fk_values = tables.table(child_table).select(fk_column).distinct()
        return fk_values.join(
            broadcast_if_small(parent_ids, bounded_by=parent_ids),
            fk_column,
            "left_semi",
        )

    ids_per_fk = [
        get_referenced_ids(child_table, fk_column)
        for child_table in STATE_TABLES
        for fk_column in foreign_keys(child_table)
        if FOREIGN_KEYS[fk_column] == table and tables.has(child_table)
    ]
    if not ids_per_fk:
        return rows.withColumn("_referenced", F.lit(False))
    referenced_ids = reduce(DataFrame.union, ids_per_fk).toDF("id").distinct()
    flagged = rows.join(
        referenced_ids.withColumn("_referenced", F.lit(True)), "id", "left"
    )
    return flagged.withColumn("_referenced", is_true(F.col("_referenced")))


def cascade(
    tables: Tables, conditions: Mapping[str, Column], materialize: Materializer
) -> dict[str, DeleteResult]:
    """Delete the rows that match each table's condition, along with all transitive dependents.

    A deleted row's depth is 0 if it matches a condition, and otherwise the minimum depth of its
    deleted parents plus one. Null and dangling foreign keys do not cause deletes.

    Tables are processed in topological order, so each is visited once. The deleted parent ids are
    broadcast if their files are small; otherwise the skew join spreads the hot keys.
    """
    if unknown := set(conditions) - set(STATE_TABLES):
        raise LookupError(f"No keys are declared for {sorted(unknown)}")
    results: dict[str, DeleteResult] = {}
    for table in STATE_TABLES:
        fk_columns = [
            fk_column
            for fk_column in foreign_keys(table)
            if FOREIGN_KEYS[fk_column] in results
        ]
        if table not in conditions and not (fk_columns and tables.has(table)):
            continue
        rows = tables.table(table)
        flagged = rows.withColumn(DEPTH, F.when(conditions.get(table, F.lit(False)), 0))
        for fk_column in fk_columns:
            deleted_parents = get_referable_parents(
                results[FOREIGN_KEYS[fk_column]].removed, fk_column
            ).select("id", DEPTH)
            child_depths = (
                deleted_parents.groupBy("id")
                .agg(F.min(DEPTH) + 1)
                .toDF(fk_column, "_inherited")
            )
            flagged = skew_join(
                flagged,
                broadcast_if_small(child_depths, deleted_parents),
                [fk_column],
                sample_from=rows,
            )
            flagged = flagged.withColumn(DEPTH, F.least(DEPTH, "_inherited")).drop(
                "_inherited"
            )
        deleted = materialize(flagged.where(F.isnotnull(DEPTH)))
        results[table] = DeleteResult(
            flagged.where(F.isnull(DEPTH)).drop(DEPTH), deleted
        )
    return results
