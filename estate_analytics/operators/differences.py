"""Diff two versions of a table into a change feed, and apply such a feed to a table.

Each change has an ``op``, the table's key columns, a ``copies`` count, the names of the columns
that an update ``changed``, and the row's ``old_`` and ``new_`` values. Rows are compared by
value: the comparison is null-safe and sensitive to case and whitespace.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import (
    all_matching_labels,
    any_of,
    first_matching_label,
)
from estate_analytics.operators.feeds import DELETE, DELETED, INSERT, UPDATE, op_is
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_few_rows,
    having_keys,
    lacking_keys,
    split_join_candidates,
)
from estate_analytics.operators.ordering import sum_before, with_running_aggregates
from estate_analytics.sources.scratch import checkpointed

COLUMN_NAMES_TYPE = "array<string>"
COPIES_PER_BLOCK = 10_000


class InvalidKeyError(ValueError):
    """Raised when a table's key columns contain null or duplicate keys."""


def content_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns, each with a null flag because Spark's hash skips nulls."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.xxhash64(F.lit(0), *hash_inputs)


def changes_between(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Return the changes that turn ``old_df`` into ``new_df``, comparing the columns of ``new_df``.

    Without a key there are no updates: each distinct row is inserted or deleted according to the
    difference in its row count.
    """
    old_df = old_df.select(*new_df.columns)
    return (
        _diff_by_key(old_df, new_df, list(key))
        if key
        else _diff_by_row_count(old_df, new_df)
    )


def get_value_columns(changes: DataFrame) -> list[str]:
    """Return the names of the columns that have old and new values in a change feed."""
    return [
        name.removeprefix("new_") for name in changes.columns if name.startswith("new_")
    ]


def build_upserts(
    changes: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    is_old_version: bool = False,
) -> DataFrame:
    """Build upsert rows from keyed changes, flagging deletes with ``DELETED``.

    The table may have changed since the old version, so an update sets only its changed columns
    and never restores a deleted row. Columns missing from the feed keep their stored values. If
    ``is_old_version`` is true and the feed has all the table's columns, the table is not read.
    """
    key, value_columns = list(key), get_value_columns(changes)
    if is_old_version and set(table.columns) == {*key, *value_columns}:
        old_values = [F.col(f"old_{name}").alias(name) for name in value_columns]
        applicable_df = changes.withColumn("_stored", F.struct(*key, *old_values))
    else:
        matched_df = having_keys(
            table, broadcast_if_few_rows(changes.select(*key)), key
        )
        stored_df = matched_df.select(*key, F.struct(*table.columns).alias("_stored"))
        applicable_df = changes.join(stored_df, key, "left").where(
            op_is(INSERT) | F.isnotnull("_stored")
        )

    def resolve_value(name: str) -> Column:
        if name in key:
            return F.col(name)
        if name not in value_columns:
            return F.col("_stored")[name]
        has_new_value = op_is(INSERT) | F.array_contains("changed", name)
        return F.when(has_new_value, F.col(f"new_{name}")).otherwise(
            F.col("_stored")[name]
        )

    resolved_values = [resolve_value(name).alias(name) for name in table.columns]
    return applicable_df.select(*resolved_values, op_is(DELETE).alias(DELETED))


def get_inserted_rows(changes: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Return the rows inserted by a change feed, each repeated ``copies`` times."""
    return replicate_rows(
        _select_side(changes.where(op_is(INSERT)), "new", key), "copies"
    )


def replay_changes(
    changes: DataFrame, table: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Apply the changes from a single diff to a table. A small diff avoids a full table shuffle.

    Without a key, deletes first remove rows that are null in the columns missing from the feed.
    """
    if key:
        unchanged_df = lacking_keys(
            table, broadcast_if_few_rows(changes.select(*key)), key
        )
        upserted_df = (
            build_upserts(changes, table, key).where(~F.col(DELETED)).drop(DELETED)
        )
        return upserted_df.unionByName(unchanged_df)
    deletes_df = _select_side(changes.where(op_is(DELETE)), "old").withColumnRenamed(
        "copies", "_gone"
    )
    deletes_df = broadcast_if_few_rows(deletes_df)
    value_columns = get_value_columns(changes)
    candidates_df, unmatched_df = split_join_candidates(
        table, deletes_df, value_columns
    )
    joined_df = skew_join(
        candidates_df, deletes_df, value_columns, nulls_match=True, sample_from=table
    )
    row_groups = joined_df.where(F.isnotnull("_gone")).groupBy(*joined_df.columns)
    row_groups = row_groups.agg(F.count("*").alias("_copies"))
    preceding_count = F.lit(0)
    if extra_columns := table.drop(*value_columns).columns:
        running_count = sum_before(F.col("_copies"))
        row_groups = with_running_aggregates(
            checkpointed(row_groups), value_columns, extra_columns, _ahead=running_count
        )
        preceding_count = F.zeroifnull("_ahead")
    remaining_count = F.col("_copies") - F.greatest(
        F.col("_gone") - preceding_count, F.lit(0)
    )
    remaining_df = replicate_rows(
        row_groups.select(*table.columns, remaining_count.alias("_left")), "_left"
    )
    retained_df = (
        joined_df.where(F.isnull("_gone"))
        .drop("_gone")
        .union(remaining_df)
        .union(unmatched_df)
    )
    return retained_df.unionByName(get_inserted_rows(changes), allowMissingColumns=True)


def replicate_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row by its ``count`` column and drop that column.

    Rows are exploded in blocks to limit the size of the intermediate arrays.
    """
    block_starts = F.sequence(F.lit(0), F.col(count) - 1, F.lit(COPIES_PER_BLOCK))
    blocks_df = df.where(F.col(count) > 0).withColumn("_start", F.explode(block_starts))
    block_size = F.least(F.col(count) - F.col("_start"), F.lit(COPIES_PER_BLOCK))
    replicated_df = blocks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), block_size))
    )
    return replicated_df.drop(count, "_start", "_copy")


def _diff_by_key(old_df: DataFrame, new_df: DataFrame, key: list[str]) -> DataFrame:
    """Diff by key. Only keys and hashes are shuffled, plus the full rows whose hashes differ."""
    value_columns = [name for name in new_df.columns if name not in key]
    differing_keys = _find_differing_keys(old_df, new_df, key, value_columns)
    before_df, after_df = (
        having_keys(df, differing_keys, key).select(
            *key, F.struct(*new_df.columns).alias(side)
        )
        for side, df in (("_old", old_df), ("_new", new_df))
    )
    op = first_matching_label(
        {INSERT: F.isnull("_old"), DELETE: F.isnull("_new")}, UPDATE
    )
    changed_flags = {
        name: ~F.col("_old")[name].eqNullSafe(F.col("_new")[name])
        for name in value_columns
    }
    return before_df.join(after_df, key, "full").select(
        op.alias("op"),
        *key,
        F.lit(1).cast("long").alias("copies"),
        F.when(op == UPDATE, all_matching_labels(changed_flags))
        .cast(COLUMN_NAMES_TYPE)
        .alias("changed"),
        *[F.col("_old")[name].alias(f"old_{name}") for name in value_columns],
        *[F.col("_new")[name].alias(f"new_{name}") for name in value_columns],
    )


def _find_differing_keys(
    old_df: DataFrame, new_df: DataFrame, key: list[str], value_columns: list[str]
) -> DataFrame:
    hashes_df = _union_with_sign(old_df, new_df).select(
        *key, "_sign", content_hash(value_columns).alias("_hash")
    )
    max_rows_per_side = F.greatest(
        F.count_if(F.col("_sign") < 0), F.count_if(F.col("_sign") > 0)
    )
    compared_df = hashes_df.groupBy(*key).agg(
        ((max_rows_per_side > 1) | any_of(map(F.isnull, key))).alias("_is_bad"),
        ((F.count("*") == 1) | (F.min("_hash") != F.max("_hash"))).alias("_differs"),
    )
    differing_keys = broadcast_if_few_rows(compared_df.where("_is_bad OR _differs"))
    if invalid_key := differing_keys.where("_is_bad").select(*key).first():
        raise InvalidKeyError(
            f"{invalid_key.asDict()} is no key of a single row; compare without a key"
        )
    return differing_keys


def _diff_by_row_count(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    count_delta = F.col("_surplus")
    counts_df = (
        _union_with_sign(old_df, new_df)
        .groupBy(*new_df.columns)
        .agg(F.sum("_sign").alias("_surplus"))
    )
    return counts_df.where(count_delta != 0).select(
        F.when(count_delta > 0, INSERT).otherwise(DELETE).alias("op"),
        F.abs(count_delta).alias("copies"),
        F.lit(None).cast(COLUMN_NAMES_TYPE).alias("changed"),
        *[
            F.when(count_delta < 0, F.col(name)).alias(f"old_{name}")
            for name in new_df.columns
        ],
        *[
            F.when(count_delta > 0, F.col(name)).alias(f"new_{name}")
            for name in new_df.columns
        ],
    )


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("_sign", F.lit(-1)).union(
        new_df.withColumn("_sign", F.lit(1))
    )


def _select_side(changes: DataFrame, side: str, key: Sequence[str] = ()) -> DataFrame:
    values = [
        F.col(f"{side}_{name}").alias(name) for name in get_value_columns(changes)
    ]
    return changes.select(*key, *values, "copies")
