"""Tests that stream output is independent of batching, restarts and arrival order."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.streaming import changes, swipes
from estate_analytics.streaming.runner import CheckpointMismatchError, TriggerConfig
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import make_deal_insert, write_tables

STREAM_INPUT_TABLES = {
    changes.stream_deal_audit: "deal_changes",
    changes.stream_listing_status: "deal_changes",
    changes.stream_price_deviation_alerts: "deal_changes",
    changes.stream_price_history: "listing_changes",
    changes.stream_rating_intake: "ratings",
    swipes.stream_attendance_totals: "badge_events",
    swipes.stream_weekly_hours: "badge_events",
}


@pytest.mark.parametrize("stream", STREAM_INPUT_TABLES)
def test_stream_is_exactly_once_across_failures_before_and_after_publish(
    spark, awkward_rows, source, target, stop_at_publish, batches_are_small, stream
):
    table = STREAM_INPUT_TABLES[stream]
    first_batch, second_batch, third_batch = (
        awkward_rows[table][start::3] for start in range(3)
    )
    source_dir = source(**awkward_rows | {table: first_batch})
    source(**{table: second_batch})

    for publish_number, committed in ((2, False), (1, True)):
        stop_at_publish(publish_number, committed)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            stream(
                spark, source_dir, target=target, pace=TriggerConfig(files_per_batch=1)
            )
    source(**{table: third_batch})

    assert_matches_sql(stream(spark, source_dir, target=target), stream, source_dir)
    assert SnapshotStore(spark, target).version == 3


@pytest.mark.parametrize(
    "stream", [changes.stream_deal_audit, swipes.stream_attendance_totals]
)
def test_stream_starts_with_empty_input_directory(
    spark, awkward_rows, source, target, tmp_path, stream
):
    table = STREAM_INPUT_TABLES[stream]
    source_dir = source(realtors=[])
    (tmp_path / "source" / f"{table}.parquet").mkdir()
    assert stream(spark, source_dir, target=target).isEmpty()

    source(**{table: awkward_rows[table], "realtors": awkward_rows["realtors"]})
    assert_matches_sql(stream(spark, source_dir, target=target), stream, source_dir)


def test_existing_target_without_checkpoint_raises(spark, source, target, tmp_path):
    changes.stream_deal_audit(
        spark, source(deal_changes=[make_deal_insert(1)]), target=target
    )
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    source_dir = source(deal_changes=[make_deal_insert(2)])

    with pytest.raises(CheckpointMismatchError, match="_streams/deal_audit"):
        changes.stream_deal_audit(spark, source_dir, target=str(target_copy))
    assert changes.stream_deal_audit(spark, source_dir, target=target).count() == 2


def test_missing_input_table_raises(spark, source):
    with pytest.raises(LookupError, match="deal_changes"):
        changes.stream_deal_audit(spark, source(deals=[]))


def test_reads_file_with_old_mtime_from_path_with_special_characters(
    spark, target, tmp_path
):
    source_dir = tmp_path / "feeds 2023, June"
    changes.stream_deal_audit(
        spark,
        write_tables(source_dir, deal_changes=[make_deal_insert(2)]),
        target=target,
    )
    write_tables(source_dir, deal_changes=[make_deal_insert(1)])
    os.utime(source_dir / "deal_changes.parquet" / "part-001.parquet", (1e9, 1e9))

    assert changes.stream_deal_audit(spark, source_dir, target=target).count() == 2


def test_polling_stream_processes_new_files_until_stopped(
    spark, source, target, tmp_path
):
    source_dir = source(deal_changes=[make_deal_insert(1)])
    write_tables(
        tmp_path / "next", deal_changes=[make_deal_insert(1), make_deal_insert(2)]
    )
    (new_file,) = (tmp_path / "next" / "deal_changes.parquet").iterdir()

    def wait_for_version(version):
        deadline = monotonic() + 120
        while SnapshotStore(spark, target).version < version and monotonic() < deadline:
            sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            changes.stream_deal_audit,
            spark,
            source_dir,
            target=target,
            pace=TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_version(1)
            (
                tmp_path / "source" / "deal_changes.parquet" / "later.parquet"
            ).hardlink_to(new_file)
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(collect_rows(future.result(), "id")) == [(1,), (2,)]
