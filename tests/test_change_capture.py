"""Tests for change data capture, change replay and syncing stored tables with their source.

All personal data and phone numbers are synthetic.
"""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.jobs import staff
from estate_analytics.jobs.reloads import reload_tables
from estate_analytics.jobs.statements import Delete, Update, run_statements
from estate_analytics.operators import differences
from estate_analytics.operators.constraints import UnknownColumnError
from estate_analytics.sources.snapshots import Append, Replace, SnapshotStore
from estate_analytics.sources.tables import open_tables
from estate_analytics.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, assert_stored_rows, collect_rows
from tests.conftest import Stopped
from tests.tables import frame, with_sequential_ids, overwrite_tables, read_stored_table

ROW_SCHEMA = "id long, name string, left double, right double"


def random_rows(seed):
    rng = random.Random(seed)
    numbers = [None, 5.0]
    return [
        (
            key,
            rng.choice([None, "", "a", "A", "a "]),
            rng.choice(numbers),
            rng.choice(numbers),
        )
        for key in rng.sample(range(300), 250)
    ]


def test_keyed_changes_match_diff_and_replay_to_new_table(spark):
    old, new = ({row[0]: row for row in random_rows(seed)} for seed in (1, 2))
    expected = [(key, "DELETE", None) for key in old.keys() - new.keys()]
    expected += [(key, "INSERT", None) for key in new.keys() - old.keys()]
    for key in old.keys() & new.keys():
        columns = zip(("id", "name", "left", "right"), old[key], new[key])
        if changed_columns := [
            name for name, before, after in columns if before != after
        ]:
            expected.append((key, "UPDATE", changed_columns))
    old_df, new_df = (frame(spark, ROW_SCHEMA, *rows.values()) for rows in (old, new))

    changes = differences.changes_between(old_df, new_df, ["id"])

    assert_same_rows(collect_rows(changes, "id", "op", "changed"), expected)
    assert_same_rows(
        collect_rows(differences.replay_changes(changes, old_df, ["id"])),
        list(new.values()),
    )


def test_keyless_changes_count_duplicates_and_replay_to_new_table(spark, monkeypatch):
    monkeypatch.setattr(differences, "COPIES_PER_BLOCK", 3)
    old_df, new_df = (
        frame(spark, ROW_SCHEMA, *random_rows(seed)).drop("id") for seed in (1, 2)
    )

    changes = differences.changes_between(old_df, new_df)

    assert 10 < changes.count() <= 20
    assert_same_rows(
        collect_rows(differences.replay_changes(changes, old_df)), collect_rows(new_df)
    )


@pytest.mark.parametrize("keys", [(1, 1), (None,)])
def test_rejects_duplicate_or_null_keys(spark, keys):
    df = frame(spark, "id long", *zip(keys))
    with pytest.raises(differences.InvalidKeyError):
        differences.changes_between(spark.range(3), df, ["id"])


def test_reload_is_atomic_idempotent_and_visible_to_payroll(
    spark, source, target, stop_at_publish
):
    room = {"object_id": 1, "square": 9.0}
    realtors = with_sequential_ids(*[{"base_salary": Decimal(1000)}] * 2)
    folder = source(realtors=realtors, listing_rooms=[room] * 3, badge_events=[])
    staff.monthly_payroll(spark, folder, target=target)
    reloads = {
        "realtors": frame(spark, "id long, base_salary long", (1, 5000)),
        "listing_rooms": open_tables(spark, folder).listing_rooms.distinct(),
    }
    stop_at_publish()
    with pytest.raises(Stopped):
        reload_tables(Warehouse(spark, folder, target), reloads)

    for expected_count in (2, 0):
        changes = reload_tables(Warehouse(spark, folder, target), reloads)
        assert changes["realtors"].count() == expected_count

    assert SnapshotStore(spark, target).version == 2
    feed = read_stored_table(spark, target, "realtor_reloads")
    assert sorted(
        collect_rows(feed, "seq", "op", "id", "old_base_salary", "new_base_salary")
    ) == [
        (1, "UPDATE", 1, 1000, 5000),
        (2, "DELETE", 2, 1000, None),
    ]
    assert collect_rows(
        read_stored_table(spark, target, "listing_room_reloads"), "op", "copies"
    ) == [("DELETE", 2)]
    assert collect_rows(
        read_stored_table(spark, target, "realtors"), "id", "late_micros"
    ) == [(1, 0)]
    assert_stored_rows(spark, target, "listing_rooms", [(1, None, 9.0)])
    payroll = staff.monthly_payroll(spark, folder, target=target, month=6)
    assert collect_rows(payroll, "id", "pay") == [(1, 10_500)]


def test_reload_supports_custom_tables_and_keys_but_rejects_new_columns(
    spark, source, target
):
    warehouse = Warehouse(spark, source(deals=[]), target)
    schema = "year int, code string, n int"
    warehouse.publish(Replace("quotas", frame(spark, schema, (1, "a", 1), (1, "b", 2))))

    reload_df = frame(spark, schema, (1, "a", 1), (1, "b", 3))
    changes = reload_tables(
        warehouse, {"quotas": reload_df}, keys={"quotas": ["year", "code"]}
    )

    assert collect_rows(changes["quotas"], "op", "code") == [("UPDATE", "b")]
    assert_same_rows(
        collect_rows(read_stored_table(spark, target, "quotas")),
        collect_rows(reload_df),
    )
    with pytest.raises(UnknownColumnError, match="note"):
        reload_tables(warehouse, {"quotas": reload_df.withColumn("note", F.lit(1))})


def test_payroll_on_reused_target_matches_fresh_run_after_source_changes(
    spark, source, target
):
    folder = source(
        realtors=with_sequential_ids(*[{"base_salary": Decimal(1000)}] * 2),
        badge_events=[],
    )
    staff.monthly_payroll(spark, folder, target=target, month=5)
    overwrite_tables(
        folder, realtors=with_sequential_ids({"base_salary": Decimal(5000)})
    )

    actual = collect_rows(staff.monthly_payroll(spark, folder, target=target, month=6))

    assert actual == collect_rows(staff.monthly_payroll(spark, folder, month=6))
    assert collect_rows(
        read_stored_table(spark, target, "realtors"), "id", "base_salary"
    ) == [(1, 5000)]


def test_merges_source_changes_with_job_changes(spark, source, target):
    listing = {"address": "old", "cost": 100.0}
    folder = source(listings=with_sequential_ids(*[listing] * 4))
    script = [Update("listings", "true", {"cost": "80"}), Delete("listings", "id = 3")]
    run_statements(Warehouse(spark, folder, target), script)
    updated = {**listing, "address": "new"}
    overwrite_tables(
        folder,
        listings=with_sequential_ids(updated, {**listing, "cost": 90.0}, updated),
    )
    expected = [(1, "new", 80.0), (2, "old", 90.0)]

    warehouse = Warehouse(spark, folder, target)
    assert sorted(collect_rows(warehouse.listings, "id", "address", "cost")) == expected
    warehouse.publish()
    assert (
        sorted(
            collect_rows(
                read_stored_table(spark, target, "listings"), "id", "address", "cost"
            )
        )
        == expected
    )

    run_statements(Warehouse(spark, folder, target), script[:1])
    source(listings=[{"id": 9}])
    costs = collect_rows(Warehouse(spark, folder, target).listings, "id", "cost")
    assert dict(costs) == {1: 80.0, 2: 80.0, 9: None}


def test_keyless_source_delete_preserves_matching_row_written_by_job(
    spark, source, target
):
    folder = source(listing_rooms=[{"object_id": 1, "square": 9.0}] * 3)
    warehouse = Warehouse(spark, folder, target)
    requested_rooms = warehouse.listing_rooms.distinct().withColumn(
        "request_seq", F.lit(7)
    )
    warehouse.publish(Append("listing_rooms", requested_rooms))
    overwrite_tables(folder, listing_rooms=[{"object_id": 1, "square": 9.0}, {}])

    rooms = collect_rows(
        Warehouse(spark, folder, target).listing_rooms, "square", "request_seq"
    )

    assert_same_rows(rooms, [(9.0, None), (9.0, 7), (None, None)])
    reloads = {"listing_rooms": frame(spark, "object_id long, square double", (1, 9.0))}
    reload_tables(Warehouse(spark, folder, target), reloads)
    assert collect_rows(
        read_stored_table(spark, target, "listing_rooms"), "square", "request_seq"
    ) == [(9.0, 7)]


def test_skips_diff_when_source_files_are_unchanged(spark, source, target, monkeypatch):
    warehouse = Warehouse(spark, source(deals=with_sequential_ids({})), target)
    warehouse.publish(Replace("deals", warehouse.deals))
    folder = source(deals=[{"id": 2}])
    reader = Warehouse(spark, folder, target)
    reader.publish(Replace("counts", reader.deals.groupBy().count()))

    monkeypatch.delattr(differences, "changes_between")
    assert Warehouse(spark, folder, target).deals.count() == 2
