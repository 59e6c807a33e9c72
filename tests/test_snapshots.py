"""Tests for atomic multi-table publishing in the snapshot store."""

from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from estate_analytics.operators import joins
from estate_analytics.operators.feeds import DELETED
from estate_analytics.sources import snapshots
from estate_analytics.sources.scratch import ScratchDir, get_checkpoint_dir
from estate_analytics.sources.snapshots import (
    Append,
    ConcurrentPublishError,
    Replace,
    SnapshotStore,
    Upsert,
)
from tests.compare import collect_rows
from tests.tables import read_stored_table


@pytest.fixture
def folder(spark, target):
    return SnapshotStore(spark, target)


@pytest.fixture
def rows(spark):
    return lambda first, last, value: spark.range(first, last + 1).withColumn(
        "value", F.lit(value)
    )


def test_failed_write_publishes_no_tables(spark, target, folder, rows):
    folder.publish(
        Replace("a", rows(1, 1, "old")),
        Replace("b", rows(1, 1, "old")),
        marks={"run": 1},
    )
    failing_df = rows(1, 1, F.raise_error("unreadable").cast("string"))

    with pytest.raises(SparkRuntimeException):
        folder.publish(
            Replace("a", rows(1, 1, "new")), Append("b", failing_df), marks={"run": 2}
        )

    for reader in (folder, SnapshotStore(spark, target)):
        assert (
            collect_rows(reader.read("a"))
            == collect_rows(reader.read("b"))
            == [(1, "old")]
        )
        assert reader.marks == {"run": 1}


def test_open_reader_has_snapshot_isolation(spark, target, folder, rows):
    folder.publish(Replace("a", rows(1, 1, "old")))
    reader = SnapshotStore(spark, target)
    folder.publish(Replace("a", folder.read("a").withColumn("value", F.lit("new"))))

    assert collect_rows(reader.read("a")) == [(1, "old")]
    assert collect_rows(read_stored_table(spark, target, "a")) == [(1, "new")]


def test_publish_from_stale_snapshot_raises(spark, target, folder, rows):
    SnapshotStore(spark, target).publish(Replace("a", rows(1, 1, "first")))
    with pytest.raises(ConcurrentPublishError):
        folder.publish(Replace("a", rows(1, 1, "second")))
    assert collect_rows(read_stored_table(spark, target, "a")) == [(1, "first")]


def test_labelled_append_overwrites_only_rows_with_same_label(folder, rows):
    for label, value in (("may", "draft"), ("june", "june"), ("may", "final")):
        folder.publish(Append("a", rows(1, 1, value), label=label))
    assert sorted(collect_rows(folder.read("a"))) == [(1, "final"), (1, "june")]
    assert collect_rows(folder.read_appended("a", "may")) == [(1, "final")]


@pytest.mark.parametrize("patch_rows", [0, 2, 100])
def test_compaction_preserves_upserts(
    spark, target, folder, rows, monkeypatch, patch_rows
):
    monkeypatch.setattr(snapshots, "MAX_PATCH_ROWS", patch_rows)
    folder.publish(Replace("a", rows(1, 4, "base")))
    folder.publish(Upsert("a", rows(3, 4, "gone").withColumn(DELETED, F.lit(True))))
    folder.publish(Upsert("a", rows(2, 2, "older")))
    folder.publish(Upsert("a", rows(2, 2, "newer").withColumn("note", F.lit("added"))))
    folder.publish(Append("a", rows(4, 4, "again")))

    assert sorted(collect_rows(read_stored_table(spark, target, "a"))) == [
        (1, "base", None),
        (2, "newer", "added"),
        (4, "again", None),
    ]


@pytest.mark.parametrize("patched", [900, 5000])
def test_reading_patched_table_does_not_shuffle(
    folder, rows, settings, monkeypatch, patched
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(snapshots, "MAX_PATCH_ROWS", 1000)
    folder.publish(
        Replace("a", rows(1, 10_000, "base")), Upsert("a", rows(1, patched, "bulk"))
    )
    folder.publish(Upsert("a", rows(1, 2, "batch")))

    df = folder.read("a")
    assert (
        "Exchange hashpartitioning"
        not in df._jdf.queryExecution().executedPlan().toString()
    )
    counts = dict(df.groupBy("value").count().collect())
    assert counts == {"batch": 2, "bulk": patched - 2, "base": 10_000 - patched}


def test_large_upsert_rewrites_only_affected_year_partitions(folder, rows, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PATCH_ROWS", 0)
    date_col = F.when(
        F.col("id") < 3, F.make_date(F.col("id") + 2020, F.lit(1), F.lit(1))
    )
    folder.publish(Replace("deals", rows(1, 3, date_col).toDF("id", "date")))
    files_before = set(folder.read("deals").inputFiles())

    folder.publish(Upsert("deals", rows(2, 2, date(2030, 1, 1)).toDF("id", "date")))

    (rewritten_file,) = files_before - set(folder.read("deals").inputFiles())
    assert "stored_year=2022" in rewritten_file
    dates_by_id = dict(collect_rows(folder.read("deals")))
    assert dates_by_id == {1: date(2021, 1, 1), 2: date(2030, 1, 1), 3: None}
    assert collect_rows(folder.read("deals", (2021, 2022)), "id") == [(1,)]


def test_large_table_is_partitioned_by_year_without_sort(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    date_col = F.make_date(F.col("id") % 10 + 2010, F.lit(1), F.lit(1))

    folder.publish(Replace("deals", rows(1, 1000, date_col).toDF("id", "date")))

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert folder.read("deals", (2012, 2013)).count() == 200


@pytest.mark.parametrize("own", [None, "3"])
def test_concurrent_writes_restore_session_config(spark, target, monkeypatch, own):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(conf_key, own)
    barrier = Barrier(2, timeout=60)
    observed_values = []
    original_write = DataFrameWriter.parquet

    def write_after_barrier(writer, path):
        barrier.wait()
        original_write(writer, path)
        observed_values.append(session.conf.get(conf_key))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_barrier)
    SnapshotStore(session, target).publish(
        *[Replace(table, session.range(3)) for table in "ab"]
    )

    assert observed_values == [own or "64"] * 2
    assert session.conf.get(conf_key, None) == own


def test_column_type_change_raises(folder, rows):
    folder.publish(Replace("a", rows(1, 1, "text")))
    with pytest.raises(TypeError, match="value"):
        folder.publish(Append("a", rows(2, 2, 1.5)))


def test_year_range_reads_only_matching_partitions(folder, rows):
    for day in (date(2021, 1, 1), date(2022, 1, 1), None):
        folder.publish(
            Append("deals", rows(1, 1, F.lit(day).cast("date")).toDF("id", "date"))
        )
    assert folder.read("deals").count() == 3
    assert collect_rows(folder.read("deals", (2022, 2023))) == [(1, date(2022, 1, 1))]


def test_scratch_dir_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
