"""Tests that row numbers and running aggregates match a Python loop regardless of partitioning."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators import joins, ordering
from estate_analytics.operators.ordering import (
    last_before,
    max_before,
    number_rows,
    sum_before,
    with_running_aggregates,
)
from tests.compare import collect_rows


@pytest.fixture(autouse=True)
def many_tasks(settings, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SAMPLED_BYTES", 0)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_across_partitions_with_ties_and_nulls(spark):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, 5, 5, 5, rng.randrange(100)])) for key in range(3000)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "id long, salary long")

    ranked_df = number_rows(df, [F.desc_nulls_first("salary"), "id"], "place", after=10)

    rows.sort(key=lambda row: (row[1] is not None, -(row[1] or 0), row[0]))
    assert collect_rows(ranked_df) == [
        (*row, row_number) for row_number, row in enumerate(rows, 11)
    ]
    assert max_partition_fraction(ranked_df) < 0.1


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "place").isEmpty()


@pytest.mark.parametrize("hot_keys", [[], [7], [None, 7, 8]])
def test_running_aggregates_match_python_loop(spark, hot_keys):
    rng = random.Random(1)
    # Include ties and differences finer than the millisecond precision of slice boundaries.
    timestamps = [
        datetime(2023, 3, 26, 2, 30) + timedelta(microseconds=300 * step)
        for step in range(9)
    ]
    rows = [
        (
            rng.choice([*hot_keys, rng.randrange(1500)]),
            rng.choice(timestamps),
            seq,
            rng.choice([None] * 60 + [seq]),
        )
        for seq in range(4000)
    ]
    df = spark.createDataFrame(rows, "key long, ts timestamp_ntz, seq long, value long")
    value_col = F.col("value")

    result = with_running_aggregates(
        df,
        ["key"],
        ["ts", "seq"],
        total=sum_before(value_col),
        top=max_before(value_col),
        last=last_before(value_col),
    )

    values_by_key, expected = {}, []
    for key, _, seq, value in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key.setdefault(key, [])
        expected.append(
            (seq, sum(preceding), max(preceding), preceding[-1])
            if preceding
            else (seq, None, None, None)
        )
        if value is not None:
            preceding.append(value)
    assert sorted(collect_rows(result, "seq", "total", "top", "last")) == sorted(
        expected
    )


def test_single_hot_key_is_split_into_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 20)
    df = spark.range(50_000).withColumn("key", (F.col("id") < 0).cast("long"))
    result = with_running_aggregates(df, ["key"], ["id"], total=sum_before(F.col("id")))
    correct_df = result.where(F.col("total") == F.col("id") * (F.col("id") - 1) / 2)
    assert correct_df.count() == 49_999
    assert max_partition_fraction(correct_df) < 0.05
