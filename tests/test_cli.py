"""Tests that CLI arguments are passed through to query parameters."""

from datetime import datetime

import pytest

from estate_analytics.cli import main
from tests.compare import collect_rows
from tests.tables import with_sequential_ids, read_stored_table


def test_writes_report_as_parquet(spark, source, target):
    folder = source(listings=with_sequential_ids({"cost": 100.0}))
    main(
        [
            "convert_prices",
            folder,
            "--currencies",
            "USD",
            "--usd",
            "50",
            "--output",
            target,
        ]
    )
    assert collect_rows(spark.read.parquet(target)) == [(1, "USD", 2.0)]


def test_stream_writes_to_target_and_prints_result(spark, source, target, capsys):
    swipe = {
        "realtor_id": 1,
        "action_time": datetime(2023, 5, 2, 8, 0, 1),
        "action_type": 1,
    }
    folder = source(
        realtors=with_sequential_ids({}), badge_events=with_sequential_ids(swipe)
    )

    main(["stream_attendance_totals", folder, "--target", target, "--start", "08:00"])

    assert collect_rows(read_stored_table(spark, target, "attendance_totals")) == [
        (1, 1_000_000, 0)
    ]
    assert "1000000" in capsys.readouterr().out
