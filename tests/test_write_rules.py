"""Tests that bulk writes enforce the same business rules as feeds. All people are fictional."""

from datetime import date

import pytest
from estate_analytics.jobs.consequences import AuditContext
from estate_analytics.jobs.reloads import sync_tables
from estate_analytics.jobs.statements import Delete, Insert, Update, run_statements
from estate_analytics.operators.screening import RejectedRowsError
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.tables import LOOKUPS, frame, with_sequential_ids, read_stored_table

DAY = date(2023, 6, 1)
SALE_SCHEMA = "object_id long, date date, realtor_id long, cost double"
ROOM_SCHEMA = "object_id long, room_type_id long, square double"
REALTOR_NAMES_SCHEMA = "s_name string, f_name string, t_name string"
STORED_ROOMS = [(1, 1, 20.0), (1, 2, 20.0), (2, 1, 1e18), (2, 2, 40.0), (3, 1, 45.0)]


@pytest.fixture
def folder(source):
    """Create four 50 m² listings. Listing 2 is sold; listing 3 has a rating that blocks a sale."""
    active_listing = {"status": True, "square": 50.0}
    return source(
        lookups=LOOKUPS,
        realtors=with_sequential_ids({}),
        listings=with_sequential_ids(
            active_listing,
            active_listing | {"status": False},
            active_listing,
            active_listing,
        ),
        listing_rooms=[
            {"object_id": listing_id, "room_type_id": room_type_id, "square": area}
            for listing_id, room_type_id, area in STORED_ROOMS
        ],
        ratings=with_sequential_ids(
            {"object_id": 3, "rate": 1.5}, {"object_id": 1, "rate": 2.0}
        ),
        deals=with_sequential_ids(
            {"object_id": 2, "date": DAY, "realtor_id": 1, "cost": 100.0}
        ),
    )


@pytest.fixture
def agency(spark, folder, target):
    return lambda: Warehouse(spark, folder, target)


def test_only_first_valid_sale_per_listing_gets_id_and_bonus(spark, agency, target):
    expected_rejections = {
        (1, 1, None, 1, 10.0): "incomplete",
        (2, 1, DAY, 9, 10.0): "orphan",
        (3, 1, DAY, 1, 1e36): "absurd_price",
        (5, 1, DAY, 1, 10.0): "already_sold",
        (6, 2, DAY, 1, 10.0): "already_sold",
        (7, 3, DAY, 1, 10.0): "low_rated",
    }
    sales = frame(
        spark, f"seq long, {SALE_SCHEMA}", *expected_rejections, (4, 1, DAY, 1, 200.0)
    )

    run_statements(
        agency(),
        [Insert("deals", sales, ["seq"])],
        effects=AuditContext("x"),
        rules=True,
    )

    rejected_df = read_stored_table(spark, target, "refused_deals")
    assert_same_rows(
        collect_rows(rejected_df, "object_id", "date", "realtor_id", "cost", "verdict"),
        [(*sale[1:], reason) for sale, reason in expected_rejections.items()],
    )
    assert dict(collect_rows(agency().deals, "id", "cost")) == {1: 100.0, 2: 200.0}
    assert collect_rows(
        read_stored_table(spark, target, "bonuses"), "realtor_id", "bonus"
    ) == [(1, 10)]
    assert sorted(collect_rows(agency().listings.where("status"), "id")) == [(3,), (4,)]


def test_validation_uses_listing_status_set_by_earlier_statements(spark, agency):
    def make_sale_insert(deal_id):
        return Insert(
            "deals", frame(spark, f"id long, {SALE_SCHEMA}", (deal_id, 2, DAY, 1, 10.0))
        )

    null_cost_update = Update("deals", "true", {"cost": "NULL"})
    statements = [
        Delete("deals", "id = 1"),
        make_sale_insert(5),
        make_sale_insert(6),
        null_cost_update,
    ]

    results_df = run_statements(agency(), statements, rules=True)

    assert sorted(collect_rows(results_df, "statement", "row_id", "verdict")) == [
        (1, 1, "applied"),
        (2, 5, "applied"),
        (3, 6, "already_sold"),
        (4, 5, "incomplete"),
    ]
    assert collect_rows(agency().deals, "id", "cost") == [(5, 10.0)]


def test_duplicate_rooms_are_validated_individually_and_rejects_use_no_area(
    spark, agency, target
):
    input_rows = [
        (1, 1, 11.0),
        (2, 1, 4.0),
        (2, 1, 4.0),
        (2, 1, 4.0),
        (3, 1, 2.5),
        (4, None, 99.0),
    ]
    rooms = frame(spark, "line long, object_id long, square double", *input_rows)

    run_statements(agency(), [Insert("listing_rooms", rooms, ["line"])], rules=True)

    inserted_rows = [(1, None, 4.0), (1, None, 4.0), (1, None, 2.5), (None, None, 99.0)]
    assert_same_rows(collect_rows(agency().listing_rooms), STORED_ROOMS + inserted_rows)
    rejected_rows = collect_rows(
        read_stored_table(spark, target, "refused_listing_rooms"), "square", "verdict"
    )
    assert sorted(rejected_rows) == [(4.0, "over_capacity"), (11.0, "over_capacity")]


def test_invalid_name_fails_strict_mode_only_when_rules_enabled(spark, agency, target):
    statements = [Insert("realtors", frame(spark, "s_name string", ("Примеров",)))]

    with pytest.raises(RejectedRowsError, match="bad_name"):
        run_statements(agency(), statements, strict=True, rules=True)

    assert SnapshotStore(spark, target).version == 0
    assert collect_rows(
        run_statements(agency(), statements, strict=True), "verdict"
    ) == [("applied",)]


def test_sales_are_validated_against_ratings_and_realtors_from_same_reload(
    spark, agency
):
    realtors = [
        (1, None, None, None),
        (2, "Примеров", "Иван", "Ильич"),
        (3, "Sample", "A", "B"),
    ]
    sales = [
        (1, 2, None, 1, 100.0),
        (2, 3, DAY, 2, 1.0),
        (3, 1, DAY, 2, 1.0),
        (4, 4, DAY, 3, 1.0),
    ]
    reloads = {
        "realtors": frame(spark, f"id long, {REALTOR_NAMES_SCHEMA}", *realtors),
        "ratings": frame(spark, "id long, rate double", (1, 5.0), (2, 0.0)),
        "deals": frame(spark, f"id long, {SALE_SCHEMA}", *sales),
    }

    sync_results = sync_tables(agency(), reloads, rules=True)

    assert dict(collect_rows(sync_results["realtors"], "id", "verdict")) == {
        2: "applied",
        3: "bad_name",
    }
    deal_results = dict(collect_rows(sync_results["deals"], "id", "verdict"))
    assert deal_results == {1: "incomplete", 2: "applied", 3: "low_rated", 4: "orphan"}
    assert sorted(collect_rows(agency().deals, "id", "date")) == [(1, DAY), (2, DAY)]


def test_room_reload_uses_updated_area_and_keeps_existing_rooms_on_rejection(
    spark, agency
):
    enlarged = [(1, 1, 20.0), (1, 2, 60.0)]
    still_over_capacity = [(2, 1, 30.0), (2, 2, 40.0)]
    areas = frame(
        spark, "id long, square double", (1, 80.0), (2, 50.0), (3, 50.0), (4, 50.0)
    )
    rooms = frame(spark, ROOM_SCHEMA, *enlarged, *still_over_capacity, (3, 1, 51.0))

    reloads = {"listings": areas, "listing_rooms": rooms}
    results_df = sync_tables(agency(), reloads, max_deleted_share=1, rules=True)[
        "listing_rooms"
    ]

    rejected_rows = collect_rows(
        results_df.where("verdict <> 'applied'"), "op", "verdict"
    )
    assert sorted(rejected_rows) == [
        ("DELETE", "over_capacity"),
        ("INSERT", "over_capacity"),
    ]
    assert_same_rows(
        collect_rows(agency().listing_rooms),
        [*enlarged, *still_over_capacity, (3, 1, 45.0)],
    )
