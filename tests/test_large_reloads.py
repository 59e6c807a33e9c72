"""Tests that change sets too large to broadcast still avoid shuffling most of the table."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators import differences, joins
from tests.compare import collect_rows
from tests.tables import frame


@pytest.fixture(autouse=True)
def keys_too_many_to_broadcast(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def versions(spark):
    """Return two versions of a 900-row table that differ by one delete, update and insert."""
    old_df = spark.range(900).withColumn("value", F.col("id") * 2)
    return old_df, spark.range(1, 901).withColumn(
        "value", F.when(F.col("id") != 7, F.col("id") * 2)
    )


def max_shuffle_row_count(df):
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return max(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)), default=0
    )


def test_diff_shuffles_full_rows_only_for_changed_keys(versions):
    changes = differences.changes_between(*versions, ["id"])

    assert 0 < max_shuffle_row_count(changes) <= 3
    assert dict(collect_rows(changes, "id", "op")) == {
        0: "DELETE",
        7: "UPDATE",
        900: "INSERT",
    }


@pytest.mark.parametrize("key", [["id"], []])
def test_replay_shuffles_only_changed_rows(versions, key):
    old_df, new_df = versions
    changes = differences.changes_between(old_df, new_df, key).localCheckpoint()

    replayed_df = differences.replay_changes(changes, old_df, key)

    assert 0 < max_shuffle_row_count(replayed_df) <= 3
    assert Counter(collect_rows(replayed_df)) == Counter(collect_rows(new_df))


def test_building_upserts_against_old_version_avoids_join(versions):
    old_df, new_df = versions
    changes = differences.changes_between(old_df, new_df, ["id"]).localCheckpoint()

    upserts = differences.build_upserts(changes, old_df, ["id"], is_old_version=True)

    assert max_shuffle_row_count(upserts) == 0
    assert sorted(collect_rows(upserts)) == [
        (0, 0, True),
        (7, None, False),
        (900, 1800, False),
    ]


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_key_filters_handle_bitmap_collisions_and_null_or_duplicate_keys(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    table = frame(
        spark, "value long, id long", *enumerate([None, 3, 4, *range(-50, 200)])
    )
    keys = frame(spark, f"id {key_type}", *zip([None, 3, *range(0, 300, 3)]))

    for key_filter, how in (
        (joins.having_keys, "left_semi"),
        (joins.lacking_keys, "left_anti"),
    ):
        expected = Counter(collect_rows(table.join(keys, "id", how)))
        assert Counter(collect_rows(key_filter(table, keys, ["id"]))) == expected
