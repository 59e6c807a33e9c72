"""Row numbering and running aggregates that avoid sending a whole table or hot key to one task."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from estate_analytics.functions.conditions import is_true
from estate_analytics.functions.literals import collection_literal
from estate_analytics.functions.numeric import add_present
from estate_analytics.operators.joins import skew_join, fits_one_task
from estate_analytics.sources.scratch import checkpointed

SLICE = "_slice"
ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 2
SAMPLES_PER_SLICE = 16
# Caps the size of the sample, boundary list and carryover table. Past this limit, slices get larger.
MAX_SLICES = 30_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str, after: int = 0
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at ``after`` + 1.

    Rows are range partitioned and numbered within each partition; only the partition sizes are
    collected. Spark resamples the range boundaries whenever it recomputes a sort, so the sorted
    rows are checkpointed first. This also keeps the numbers stable across later actions and after
    executor loss.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % IDS_PER_PARTITION,
    }
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(position_columns))
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = [
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    ]
    offsets = collection_literal(
        [*accumulate(ordered_sizes, initial=after + 1)], "array<long>"
    )
    return sorted_df.withColumn(name, offsets[F.col("_range")] + F.col("_place")).drop(
        *position_columns
    )


class RunningAggregate(NamedTuple):
    """A running aggregate's input column and its window, per-slice and merge functions."""

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of the non-null values in preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda value, position: F.sum(value), add_present
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows."""
    return RunningAggregate(
        value, F.max, lambda value, position: F.max(value), F.greatest
    )


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over preceding rows."""
    return RunningAggregate(value, F.min, lambda value, position: F.min(value), F.least)


def last_before(value: Column) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null value in preceding rows."""
    return RunningAggregate(
        value,
        lambda value: F.last(value, ignorenulls=True),
        lambda value, position: F.max_by(value, F.when(value.isNotNull(), position)),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key.

    ``order_by`` is ascending and must be unique within each key. Null keys are treated as equal.

    A window sorts each key in a single task, so hot keys are first split into slices at sampled
    boundaries. The window runs within each slice, and a summary with one row per slice carries the
    aggregates over to later slices. Sampling affects only the partitioning, never the result, and
    the boundaries are literals in the plan, so a retried task assigns its rows to the same slices.

    Data without skew uses a single ordinary window. ``df`` is scanned several times, so it should
    be backed by files or a checkpoint.
    """
    sort_columns = [*key, *order_by]
    sample = [] if fits_one_task(df) else _sample_positions(df, key, sort_columns)
    key_counts = Counter(row.hash for row in sample)
    hot_hashes = {
        key_hash for key_hash, count in key_counts.items() if count >= SAMPLES_PER_SLICE
    }
    if not hot_hashes:
        return _apply_window_aggregates(df, _before(key, order_by), aggregates)

    is_hot = F.xxhash64(*key).isin(hot_hashes)
    hot_positions = [row.position for row in sample if row.hash in hot_hashes]
    boundaries = hot_positions[SAMPLES_PER_SLICE // 2 :: SAMPLES_PER_SLICE]
    sliced_df = _with_slice(df, is_hot, sort_columns, boundaries)

    partial_df = _apply_window_aggregates(
        sliced_df, _before([*key, SLICE], order_by), aggregates
    )
    # Safe to broadcast: at most one row per slice plus one per hot key, both bounded by MAX_SLICES.
    carryover_df = F.broadcast(
        _compute_slice_carryover(sliced_df.where(is_hot), key, order_by, aggregates)
    )
    combined_columns = {
        name: agg.combine(F.col("_carried")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = skew_join(partial_df, carryover_df, [*key, SLICE], nulls_match=True)
    return joined_df.withColumns(combined_columns).drop(SLICE, "_carried")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each key and slice, compute the aggregates over all of that key's preceding slices."""
    position = F.struct(*order_by)
    window = _before(key, [SLICE])
    slice_aggs = [
        agg.summarise(agg.value, position).alias(name)
        for name, agg in aggregates.items()
    ]
    carryover_aggs = [
        agg.fold(F.col(name)).over(window).alias(name)
        for name, agg in aggregates.items()
    ]
    per_slice_df = sliced_df.groupBy(*key, SLICE).agg(*slice_aggs)
    return per_slice_df.select(*key, SLICE, F.struct(*carryover_aggs).alias("_carried"))


def _before(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_window_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns(
        {name: agg.fold(agg.value).over(window) for name, agg in aggregates.items()}
    )


def _sample_positions(
    df: DataFrame, key: Sequence[str], sort_columns: Sequence[str]
) -> list[Row]:
    """Collect a sorted sample of a few rows per slice, each as a key hash and a JSON sort key."""
    row_count = max(df.count(), 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(SLICES_PER_CORE * num_cores, math.ceil(row_count / ROWS_PER_SLICE)),
        MAX_SLICES,
    )
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample_df = df.select(*sort_columns).sample(
        min(sample_size / row_count, 1.0), seed=0
    )
    sorted_df = sample_df.orderBy(*sort_columns).limit(2 * sample_size)
    position_json = F.to_json(F.struct(*sort_columns)).alias("position")
    return sorted_df.select(F.xxhash64(*key).alias("hash"), position_json).collect()


def _with_slice(
    df: DataFrame,
    is_hot: Column,
    sort_columns: Sequence[str],
    boundaries: Sequence[str],
) -> DataFrame:
    """Add a slice index to hot rows: the number of boundaries at or before the row.

    Uses a binary search in which each comparison determines one bit of the index.
    """
    boundaries_type = ArrayType(StructType([df.schema[name] for name in sort_columns]))
    sliced_df = df.withColumn(SLICE, F.when(is_hot, 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), boundaries_type), F.col(SLICE)
        )
        in_upper_half = is_true(midpoint <= F.struct(*sort_columns))
        sliced_df = sliced_df.withColumn(
            SLICE, 2 * F.col(SLICE) + in_upper_half.cast("int")
        )
    return sliced_df
