"""Test that IDs never collide across rows from jobs, the source and other offices."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.jobs import feeds, loading
from estate_analytics.jobs.deliveries import import_delivery
from estate_analytics.jobs.statements import Delete, Insert, run_statements
from estate_analytics.operators.differences import InvalidKeyError
from estate_analytics.operators.screening import RejectedRowsError
from estate_analytics.sources.serials import map_to_stored_id, append_id_range
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from estate_analytics.streaming.changes import stream_listing_status
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import Stopped
from tests.tables import frame, with_sequential_ids, make_deal_insert, read_stored_table

LISTINGS = "id long, address string"
RATINGS = "id long, object_id long, rate double"


def test_source_ids_skip_allocated_ranges_in_order_without_gaps(spark):
    id_ranges = append_id_range(append_id_range(append_id_range([], 3, 4), 5, 5), 9, 10)
    stored_ids = collect_rows(
        spark.range(1, 9).select(map_to_stored_id(F.col("id"), id_ranges))
    )
    assert id_ranges == [[3, 5], [9, 10]]
    assert [key for (key,) in stored_ids] == [1, 2, 6, 7, 8, 11, 12, 13]


def test_foreign_keys_distinguish_inserted_row_from_later_source_row(
    spark, source, target
):
    source_dir = source(listings=with_sequential_ids({"address": "first"}), ratings=[])
    statements = [
        Insert("listings", frame(spark, "address string", ("local",))),
        Insert("ratings", frame(spark, "object_id long, rate double", (2, 1.0))),
    ]
    run_statements(Warehouse(spark, source_dir, target), statements)
    source(
        listings=[{"id": 2, "address": "sent"}],
        ratings=with_sequential_ids(
            {"object_id": 2, "rate": 5.0}, {"object_id": 1, "rate": 3.0}
        ),
        deal_changes=[make_deal_insert(1, object_id=2)],
    )

    stream_listing_status(spark, source_dir, target=target)

    warehouse = Warehouse(spark, source_dir, target)
    joined_df = warehouse.ratings.join(
        warehouse.listings.withColumnRenamed("id", "object_id"), "object_id"
    )
    assert sorted(collect_rows(joined_df, "id", "address", "rate", "status")) == [
        (1, "local", 1.0, None),
        (2, "sent", 5.0, False),
        (3, "first", 3.0, None),
    ]


def test_interleaved_file_loads_and_cdc_merges_do_not_overwrite_each_other(
    spark, source, target
):
    def make_import_line(line_no):
        return {
            "line_no": line_no,
            "table_name": "deals",
            "raw_line": f"\t\t\t{line_no}",
        }

    source_dir = source(
        deals=with_sequential_ids({"cost": 1.0}),
        listings=[],
        realtors=[],
        import_lines=[make_import_line(2)],
    )
    loading.load_deal_files(spark, source_dir, target=target)
    source(
        deal_changes=[make_deal_insert(1, deal_id=2, cost=3.0)],
        import_lines=[make_import_line(4)],
    )
    feeds.merge_deal_changes(spark, source_dir, target=target, increments=1)
    loading.load_deal_files(spark, source_dir, target=target)
    source(
        deal_changes=[
            make_deal_insert(2, deal_id=3, cost=5.0),
            make_deal_insert(3, deal_id=2, cost=3.5),
        ]
    )

    deals_df = feeds.merge_deal_changes(spark, source_dir, target=target, increments=1)

    assert sorted(collect_rows(deals_df, "id", "cost")) == [
        (1, 1),
        (2, 2),
        (3, 3.5),
        (4, 4),
        (5, 5),
    ]


def test_deleted_ids_are_not_reused(spark, source, target):
    source_dir = source(deals=with_sequential_ids({}, {}))
    for expected_id in (3, 4):
        statements = [
            Delete("deals"),
            Insert("deals", frame(spark, "cost double", (1.0,))),
        ]
        run_statements(Warehouse(spark, source_dir, target), statements)
        assert collect_rows(read_stored_table(spark, target, "deals"), "id") == [
            (expected_id,)
        ]


def test_delivery_import_uses_stored_id_mapping_and_is_idempotent(
    spark, source, target, stop_at_publish
):
    source_dir = source(
        listings=with_sequential_ids({"address": "own"}), ratings=[], listing_rooms=[]
    )
    first_delivery = {
        "listings": frame(spark, LISTINGS, (7, "b"), (1, "a"), (1, "a")),
        "ratings": frame(
            spark, RATINGS, (1, 7, 1.0), (2, 8, 2.0), (3, None, 3.0), (4, 9, 4.0)
        ),
        "listing_rooms": frame(spark, "object_id long", (1,), (1,), (8,)),
    }
    stop_at_publish(visible=True)
    with pytest.raises(Stopped):
        import_delivery(Warehouse(spark, source_dir, target), "north", first_delivery)

    report_df = import_delivery(
        Warehouse(spark, source_dir, target), "north", first_delivery
    )
    assert_same_rows(
        collect_rows(
            report_df.where("table_name = 'ratings'"),
            "source_id",
            "id",
            "object_id",
            "verdict",
        ),
        [
            (1, 1, 3, "imported"),
            (2, None, None, "unmapped"),
            (3, 2, None, "imported"),
            (4, None, None, "unmapped"),
        ],
    )
    second_delivery = {
        "listings": frame(spark, LISTINGS, (8, "c")),
        "ratings": frame(spark, RATINGS, (2, 8, 2.0), (5, 1, 5.0)),
    }
    import_delivery(
        Warehouse(spark, source_dir, target),
        "south",
        {"listings": second_delivery["listings"]},
    )
    import_delivery(Warehouse(spark, source_dir, target), "north", second_delivery)
    source(listings=[{"id": 2, "address": "later"}])

    warehouse = Warehouse(spark, source_dir, target)
    addresses = dict(collect_rows(warehouse.listings, "id", "address"))
    assert addresses == {1: "own", 2: "a", 3: "b", 4: "c", 5: "c", 6: "later"}
    assert sorted(collect_rows(warehouse.ratings, "id", "object_id", "rate")) == [
        (1, 3, 1.0),
        (2, None, 3.0),
        (3, 5, 2.0),
        (4, 2, 5.0),
    ]
    assert collect_rows(warehouse.listing_rooms, "object_id") == [(2,), (2,)]
    assert collect_rows(warehouse.table("unmapped_ratings"), "id", "object_id") == [
        (4, 9)
    ]
    assert collect_rows(
        warehouse.table("unmapped_listing_rooms"), "object_id", "office"
    ) == [(8, "north")]


def test_import_publishes_nothing_on_conflicting_keys_or_strict_mode_orphans(
    spark, source, target
):
    warehouse = Warehouse(
        spark, source(listings=with_sequential_ids({}), ratings=[]), target
    )
    conflicting_delivery = {"listings": frame(spark, LISTINGS, (1, "a"), (1, "b"))}
    with pytest.raises(InvalidKeyError):
        import_delivery(warehouse, "north", conflicting_delivery)
    orphan_delivery = {"ratings": frame(spark, RATINGS, (1, 1, 1.0))}
    with pytest.raises(RejectedRowsError, match="unmapped"):
        import_delivery(warehouse, "north", orphan_delivery, strict=True)
    assert SnapshotStore(spark, target).version == 0
