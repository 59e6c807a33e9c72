"""Tests for target table state after bulk updates and DML scripts. All people are fictional."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from estate_analytics.jobs import staff
from estate_analytics.jobs.statements import Delete, Insert, Update, run_statements
from estate_analytics.jobs.updates import (
    rating_revisions,
    update_ratings,
    update_realtors,
)
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from estate_analytics.vocabulary import PRICE_HIGHER, PRICE_LOWER, PRICE_SAME
from tests.compare import collect_rows
from tests.conftest import Stopped
from tests.tables import frame, with_sequential_ids, read_stored_table


def test_statements_see_earlier_writes_and_publish_atomically(
    spark, source, target, stop_at_publish
):
    source_dir = source(
        deals=with_sequential_ids({"cost": 5.0}, {}),
        listings=with_sequential_ids({"cost": 1.0}),
    )
    statements = [
        Insert("deals", spark.sql("SELECT 7 AS cost, 1 AS object_id")),
        Update("deals", "cost > 6", {"cost": "cost * 2", "realtor_id": F.col("cost")}),
        Delete("deals", "cost < 10"),
        lambda tables: Update(
            "listings", "true", {"cost": tables.deals.agg(F.sum("cost")).scalar()}
        ),
    ]
    stop_at_publish()
    with pytest.raises(Stopped):
        run_statements(Warehouse(spark, source_dir, target), statements)
    assert SnapshotStore(spark, target).version == 0

    run_statements(Warehouse(spark, source_dir, target), statements)

    deals = collect_rows(
        read_stored_table(spark, target, "deals"), "id", "realtor_id", "cost"
    )
    assert sorted(deals) == [(2, None, None), (3, 7, 14.0)]
    assert collect_rows(read_stored_table(spark, target, "listings"), "cost") == [
        (14.0,)
    ]


def test_month_rollover_purges_badge_events_fills_salaries_resets_counters(
    spark, source, target
):
    timestamps = [
        datetime(2023, 4, 30, 9, 30),
        datetime(2023, 5, 1),
        datetime(2023, 5, 2, 9, 1),
        None,
    ]
    source_dir = source(
        realtors=with_sequential_ids(
            {"base_salary": Decimal(0)}, {}, {"base_salary": Decimal(7)}
        ),
        badge_events=with_sequential_ids(
            *[
                {"realtor_id": 1, "action_time": ts, "action_type": 1}
                for ts in timestamps
            ]
        ),
    )
    staff.monthly_payroll(spark, source_dir, target=target)

    for purged_count in (1, 0):
        assert sorted(
            collect_rows(staff.roll_over_staff_month(spark, source_dir, target=target))
        ) == [
            (1, 10_000, purged_count, 3, 60 * 10**6, 9 * 3600 * 10**6),
            (2, 10_000, 0, 0, 0, 0),
            (3, 7, 0, 0, 0, 0),
        ]
    assert sorted(
        collect_rows(read_stored_table(spark, target, "badge_events"), "id")
    ) == [(2,), (3,), (4,)]


def test_realtor_updates_are_validated_formatted_and_applied_once_in_order(
    spark, source, target
):
    source_dir = source(
        realtors=with_sequential_ids(
            {"f_name": "Ия", "passport": "old"}, {"contacts": "kept"}
        )
    )
    newer_rows = [
        (5, 1, "70001112233", None),
        (6, 2, "7", "000000 0000"),
        (7, 9, None, "abcd efghij"),
    ]

    for rows in (newer_rows, [*newer_rows, (4, 1, "79", "0000 000000")]):
        updates = spark.createDataFrame(
            rows * 2, "seq long, id long, contacts string, passport string"
        )
        results_df = update_realtors(Warehouse(spark, source_dir, target), updates)

    assert results_df.count() == 4
    assert sorted(
        collect_rows(
            read_stored_table(spark, target, "realtors"),
            "id",
            "f_name",
            "contacts",
            "passport",
        )
    ) == [
        (1, "Ия", "+7 (000) 111 22 33 ", None),
        (2, None, "kept", None),
    ]
    assert collect_rows(
        read_stored_table(spark, target, "rejected_realtors_updates")
    ) == [(*newer_rows[1], "bad_passport")]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_partial_updates_are_independent_of_arrival_order(spark, source, target, order):
    source_dir = source(realtors=with_sequential_ids({}))
    updates = [
        frame(
            spark,
            "seq long, id long, s_name string, f_name string",
            (1, 1, "Ёлкина", "Ия"),
        ),
        frame(spark, "seq long, id long, passport string", (2, 1, "0000 000000")),
        frame(spark, "seq long, id long, f_name string", (3, 1, None)),
    ]

    for index in order:
        update_realtors(Warehouse(spark, source_dir, target), updates[index])

    realtors = collect_rows(
        read_stored_table(spark, target, "realtors"), "s_name", "f_name", "passport"
    )
    assert realtors == [("Ёлкина", None, "0000 000000")]


def test_rejected_rating_update_keeps_last_accepted_value(spark, source, target):
    warehouse = Warehouse(
        spark, source(ratings=with_sequential_ids(*[{"rate": 9.0}] * 3)), target
    )
    rows = [
        (1, 1, 0.0),
        (2, 1, 5.0),
        (3, 1, 5.5),
        (4, 1, -0.5),
        (5, 2, None),
        (6, 2, 9.0),
    ]

    results_df = update_ratings(
        warehouse, spark.createDataFrame(rows, "seq long, id long, rate double")
    )

    revisions = rating_revisions(
        warehouse.inputs.ratings, warehouse.ratings, results_df
    )
    assert sorted(collect_rows(revisions.drop("object_id", "parameter_id"))) == [
        (1, 9.0, 5.0, 2, 2),
        (2, 9.0, None, 1, 1),
        (3, 9.0, 9.0, 0, 0),
    ]
