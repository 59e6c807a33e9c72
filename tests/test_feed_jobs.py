"""Tests that feed jobs match a row-by-row replay regardless of batching or interruptions."""

from decimal import Decimal

import pytest

from estate_analytics.jobs import feeds
from estate_analytics.operators.screening import RejectedRowsError
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.snapshots import SnapshotStore
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_stored_rows,
    collect_rows,
)
from tests.conftest import Stopped
from tests.replay import AgencyModel, deduplicate_and_sort_by_seq
from tests.tables import (
    make_change,
    make_deal_values,
    with_sequential_ids,
    make_deal_insert,
    read_stored_table,
    make_deal_delete,
    write_tables,
)

INCREMENTAL_JOBS = [
    feeds.accrue_bonuses,
    feeds.admit_room_requests,
    feeds.merge_deal_changes,
    feeds.process_deal_changes,
    feeds.process_listing_changes,
]
ORDER_DEPENDENT_JOBS = {
    feeds.accrue_bonuses: "deal_changes",
    feeds.admit_room_requests: "room_requests",
    feeds.process_deal_changes: "deal_changes",
}


def assert_sales_match_replay(spark, target, model):
    assert_stored_rows(spark, target, "deals", model.table("deals"))
    assert_stored_rows(spark, target, "listings", model.table("listings"))
    bonuses = read_stored_table(spark, target, "bonuses").dropna(subset="bonus")
    assert dict(collect_rows(bonuses, "realtor_id", "bonus")) == model.bonuses
    assert (
        sorted(row.id for row in read_stored_table(spark, target, "deal_log").collect())
        == model.log
    )


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, awkward, target, stop_at_publish, batches_are_small, job
):
    stop_at_publish(2)
    with pytest.raises(Stopped):
        job(spark, awkward, target=target, increments=3)
    assert SnapshotStore(spark, target).version == 1

    assert_matches_sql(job(spark, awkward, target=target, increments=2), job, awkward)
    assert_matches_sql(job(spark, awkward, target=target), job, awkward)
    assert SnapshotStore(spark, target).version == 3


@pytest.mark.parametrize("increments", [1, 3])
def test_deal_changes_match_replay_in_all_tables(
    spark, awkward, awkward_rows, target, increments
):
    model = AgencyModel(awkward_rows)
    verdicts = {
        row["seq"]: model.change_deal(row)[0]
        for row in deduplicate_and_sort_by_seq(awkward_rows["deal_changes"])
    }
    assert len(set(verdicts.values())) == 5

    feeds.process_deal_changes(spark, awkward, target=target, increments=increments)

    assert_sales_match_replay(spark, target, model)
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, target, "rejected_deal_changes"), "seq", "verdict"
        ),
        [(seq, verdict) for seq, verdict in verdicts.items() if verdict != "accepted"],
    )


def test_listing_changes_record_the_derived_price(spark, awkward, awkward_rows, target):
    model = AgencyModel(awkward_rows)
    for row in deduplicate_and_sort_by_seq(awkward_rows["listing_changes"]):
        model.change_listing(row)

    feeds.process_listing_changes(spark, awkward, target=target, increments=2)

    assert_stored_rows(spark, target, "listings", model.table("listings"))
    history = collect_rows(
        read_stored_table(spark, target, "price_history"),
        "object_id",
        "new_price",
        "date_changed",
    )
    assert_same_rows(history, model.history)


def test_late_change_does_not_overwrite_newer_deal_or_undo_delete(
    spark, source, target
):
    newer_changes = [
        make_deal_insert(10, cost=5.0, deal_id=1),
        make_deal_delete(11, deal_id=2),
    ]
    folder = source(deals=with_sequential_ids({}, {}, {}), deal_changes=newer_changes)
    feeds.merge_deal_changes(spark, folder, target=target)

    source(
        deal_changes=[make_deal_insert(seq, cost=9.0, deal_id=seq) for seq in (1, 2, 3)]
        + newer_changes
    )
    merged = feeds.merge_deal_changes(spark, folder, target=target)

    assert sorted(collect_rows(merged, "id", "cost", "last_seq")) == [
        (1, 5.0, 10),
        (3, 9.0, 3),
    ]


def test_late_listing_change_only_updates_price_history(spark, source, target):
    folder = source(
        listings=with_sequential_ids({}),
        listing_changes=[make_change(9, "DELETE", object_id=1)],
    )
    feeds.process_listing_changes(spark, folder, target=target)

    source(
        listing_changes=[
            make_change(2, "UPDATE", object_id=1, square=2.0, cost_per_m2=50.0)
        ]
    )

    assert feeds.process_listing_changes(spark, folder, target=target).isEmpty()
    assert collect_rows(
        read_stored_table(spark, target, "price_history"), "seq", "new_price"
    ) == [(2, 50.0)]


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_out_of_order_batches_match_single_batch(
    spark, awkward_rows, source, target, tmp_path, job
):
    feed_name = ORDER_DEPENDENT_JOBS[job]
    rows = deduplicate_and_sort_by_seq(awkward_rows[feed_name])
    slightly_late = rows[-40::3]
    very_late = rows[1:60:3]
    folder = source(
        **awkward_rows
        | {feed_name: [row for row in rows if row not in slightly_late + very_late]}
    )
    job(spark, folder, target=target, increments=2)

    for index, batch in enumerate((slightly_late, very_late + slightly_late)):
        feeds.reject_resales(spark, folder, target=target)
        batch_folder = write_tables(
            tmp_path / f"delivery {index}", **awkward_rows | {feed_name: batch}
        )
        result = job(spark, batch_folder, target=target, increments=1)
        assert_matches_sql(result, job, source(**{feed_name: batch}))

    model = AgencyModel(awkward_rows)
    if job is feeds.process_deal_changes:
        for row in rows:
            model.change_deal(row)
        assert_sales_match_replay(spark, target, model)
    elif job is feeds.admit_room_requests:
        for row in rows:
            model.request_room(row)
        assert_stored_rows(spark, target, "listing_rooms", model.table("listing_rooms"))


@pytest.mark.parametrize("obstacle", ["another job published", "the feed was trimmed"])
def test_late_sale_is_applied_in_order_after_publish_or_feed_truncation(
    spark, target, tmp_path, obstacle
):
    tables = {
        "listings": with_sequential_ids({"status": True}),
        "realtors": with_sequential_ids({}, {}),
        "deals": [],
        "ratings": [],
    }
    folder = write_tables(
        tmp_path / "first", **tables, deal_changes=[make_deal_insert(9)]
    )
    feeds.process_deal_changes(spark, folder, target=target)

    feed = [make_deal_insert(2, realtor_id=2), make_change(3, "TRUNCATE", deal_id=1)]
    if obstacle == "another job published":
        feeds.reject_resales(spark, folder, target=target)
        feed.append(make_deal_insert(9))
    folder = write_tables(tmp_path / "second", **tables, deal_changes=feed)
    verdicts = feeds.process_deal_changes(spark, folder, target=target)

    assert dict(collect_rows(verdicts, "seq", "verdict")) == {
        2: "accepted",
        9: "already_sold",
    }
    assert collect_rows(read_stored_table(spark, target, "deals"), "id") == [(2,)]
    assert collect_rows(read_stored_table(spark, target, "deal_log"), "id") == [(2,)]
    assert collect_rows(
        read_stored_table(spark, target, "rejected_deal_changes"), "seq"
    ) == [(9,)]
    assert dict(
        collect_rows(read_stored_table(spark, target, "bonuses"), "realtor_id", "bonus")
    ) == {1: None, 2: 50}


def test_bonus_accrual_handles_deal_update_and_delete(spark, source, target):
    deal_update = make_change(
        3,
        "UPDATE",
        deal_id=2,
        **make_deal_values("old", 1, 1, 1000.0),
        **make_deal_values("new", 1, 1, 2000.0),
    )
    changes = [
        make_deal_delete(1),
        make_deal_insert(2),
        deal_update,
        make_deal_delete(4, cost=2000.0),
        make_deal_insert(5, new_date=None),
    ]

    balances = feeds.accrue_bonuses(spark, source(deal_changes=changes), target=target)

    assert collect_rows(balances) == [(1, Decimal(50), Decimal(0))]
    rejected = read_stored_table(spark, target, "rejected_bonus_changes")
    assert rejected.columns == [*SCHEMAS["deal_changes"].names, "verdict"]
    assert dict(collect_rows(rejected, "seq", "verdict")) == {
        1: "no_balance",
        5: "incomplete",
    }


@pytest.mark.parametrize(("reject_status", "refused"), [(True, 1), (False, 2)])
def test_resales_are_routed_to_rejected_table_for_either_reject_status(
    spark, source, target, reject_status, refused
):
    listings = with_sequential_ids({"status": True}, {"status": False}, {})
    folder = source(
        listings=listings,
        deal_changes=[make_deal_insert(seq, object_id=seq) for seq in (1, 2, 3, 4)],
    )

    feeds.reject_resales(spark, folder, target=target, reject_status=reject_status)

    assert collect_rows(
        read_stored_table(spark, target, "resale_rejected"), "seq", "verdict"
    ) == [(refused, "resale")]
    assert read_stored_table(spark, target, "resale_accepted").count() == 3


@pytest.mark.parametrize(
    "job",
    [feeds.accrue_bonuses, feeds.process_deal_changes, feeds.reject_low_rated_sales],
)
def test_strict_job_publishes_nothing_if_any_row_is_rejected(
    spark, awkward, target, job
):
    with pytest.raises(RejectedRowsError):
        job(spark, awkward, target=target, strict=True)
    assert SnapshotStore(spark, target).version == 0
