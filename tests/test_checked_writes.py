"""Tests that writes add no key or check constraint violations. All personal data is synthetic."""

import pytest
from estate_analytics.jobs.statements import Delete, Insert, Update, run_statements
from estate_analytics.operators.constraints import UnknownColumnError
from estate_analytics.operators.screening import RejectedRowsError
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    FLAT_ID,
    HOME_ID,
    LOOKUPS,
    frame,
    with_sequential_ids,
    read_stored_table,
)


@pytest.fixture
def agency(source):
    return source(
        lookups=LOOKUPS,
        realtors=with_sequential_ids(
            {"passport": "0000 000000"}, {"passport": "x", "s_name": "Я" * 40}
        ),
        listings=with_sequential_ids(
            {"district_id": HOME_ID}, {"district_id": FLAT_ID}, {}
        ),
        ratings=with_sequential_ids(
            {"object_id": 1, "rate": 4.0}, {"object_id": 99, "rate": 3.0}
        ),
        deals=with_sequential_ids({"object_id": 2, "realtor_id": 1}),
    )


def test_inserts_are_validated_in_order(spark, agency, target):
    rows = [
        (3, 5, 1),
        (1, 5, 99),
        (2, 5, 2),
        (4, 5, 99),
        (1, 1, 1),
        (1, None, 1),
        *[(1, 6, 3)] * 2,
    ]
    script = [
        Insert(
            "deals", frame(spark, "turn int, id long, object_id long", *rows), ["turn"]
        ),
        Insert(
            "realtors",
            frame(spark, "passport string", ("1",), ("1111 111111",), ("1" * 12,)),
        ),
    ]

    verdicts = run_statements(Warehouse(spark, agency, target), script)

    assert_same_rows(
        collect_rows(verdicts.drop("table_name")),
        [
            (1, 5, "orphan", 1),
            (1, 5, "applied", 1),
            (1, 5, "duplicate_key", 2),
            (1, 1, "duplicate_key", 1),
            (1, None, "missing_key", 1),
            (1, 6, "applied", 1),
            (1, 6, "duplicate_key", 1),
            (2, None, "bad_passport", 1),
            (2, 3, "applied", 1),
            (2, None, "too_long", 1),
        ],
    )
    deals = read_stored_table(spark, target, "deals")
    assert deals.schema == SCHEMAS["deals"]
    assert sorted(collect_rows(deals, "id", "object_id")) == [(1, 2), (5, 2), (6, 3)]


def test_update_validates_changed_values_and_check_constraints(spark, agency, target):
    script = [
        Update("ratings", "true", {"rate": "rate + 1.5", "object_id": "object_id"}),
        Update("deals", "true", {"realtor_id": "7", "cost": "1"}),
        Update("realtors", "true", {"base_salary": "1"}),
        Update("realtors", "id = 2", {"base_salary": "2"}, recheck=False),
    ]

    verdicts = run_statements(Warehouse(spark, agency, target), script)

    rejected = collect_rows(
        verdicts.where("verdict <> 'applied'"), "statement", "row_id", "verdict"
    )
    assert sorted(rejected) == [
        (1, 1, "out_of_range"),
        (2, 1, "orphan"),
        (3, 2, "bad_passport"),
    ]
    assert dict(
        collect_rows(read_stored_table(spark, target, "ratings"), "id", "rate")
    ) == {1: 4.0, 2: 4.5}
    assert collect_rows(
        read_stored_table(spark, target, "deals"), "realtor_id", "cost"
    ) == [(1, None)]
    assert dict(
        collect_rows(read_stored_table(spark, target, "realtors"), "id", "base_salary")
    ) == {1: 1, 2: 2}


def test_deleting_referenced_rows_requires_cascade(spark, agency, target):
    predicate = f"id IN ({HOME_ID}, {FLAT_ID})"
    script = [
        Delete("lookups", predicate),
        Delete("listings"),
        Delete("lookups", predicate, cascade=True),
    ]

    verdicts = run_statements(Warehouse(spark, agency, target), script)

    assert sorted(collect_rows(verdicts.drop("row_count"))) == [
        (1, "lookups", FLAT_ID, "applied"),
        (1, "lookups", HOME_ID, "referenced"),
        (2, "listings", 1, "referenced"),
        (2, "listings", 2, "referenced"),
        (2, "listings", 3, "applied"),
        (3, "listings", 1, "applied"),
        (3, "lookups", HOME_ID, "applied"),
        (3, "ratings", 1, "applied"),
    ]
    assert collect_rows(read_stored_table(spark, target, "listings"), "id") == [(2,)]
    assert collect_rows(read_stored_table(spark, target, "ratings"), "id") == [(2,)]


def test_invalid_statement_or_strict_rejection_publishes_nothing(spark, agency, target):
    error_cases = [
        (Update("deals", "true", {"cots": "1"}), UnknownColumnError),
        (Update("deals", "true", {"cost": "cots"}), UnknownColumnError),
        (Delete("deals", "cots > 1"), UnknownColumnError),
        (Insert("deals", frame(spark, "cots double", (1.0,))), UnknownColumnError),
        (Update("deals", "true", {"id": "5"}), ValueError),
        (Update("realtors", "id = 1", {"passport": "'x'"}), RejectedRowsError),
    ]
    for statement, error in error_cases:
        with pytest.raises(error):
            script = [Delete("ratings"), statement]
            run_statements(Warehouse(spark, agency, target), script, strict=True)
    assert SnapshotStore(spark, target).version == 0


def test_script_changing_few_rows_does_not_rewrite_files(spark, source, target):
    folder = source(deals=[*with_sequential_ids({}, {}, {}), {"id": 2, "cost": 9.0}])
    run_statements(Warehouse(spark, folder, target), [Delete("deals", "id = 3")])
    original_files = set(read_stored_table(spark, target, "deals").inputFiles())
    script = [
        Delete("deals", "id = 2 AND cost IS NULL"),
        Insert("deals", frame(spark, "cost double", (4.0,), (5.0,))),
        Update("deals", "id = 4", {"cost": "cost * 2"}),
        Delete("deals", "id IN (1, 5)"),
    ]

    run_statements(Warehouse(spark, folder, target), script)

    deals = read_stored_table(spark, target, "deals")
    assert sorted(collect_rows(deals, "id", "cost")) == [(2, 9.0), (4, 8.0)]
    assert original_files < set(deals.inputFiles())
