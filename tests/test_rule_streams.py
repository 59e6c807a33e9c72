"""Test that streams with order-dependent rules converge to the result of in-order processing."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from estate_analytics.streaming import room_state, rules
from estate_analytics.streaming.runner import TriggerConfig
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_stored_rows,
    collect_rows,
)
from tests.replay import AgencyModel, deduplicate_and_sort_by_seq
from tests.tables import (
    make_change,
    with_sequential_ids,
    make_deal_insert,
    read_stored_table,
    make_deal_delete,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def run_with_stops(spark, awkward_rows, source, target, stop_at_publish):
    """Return a runner that checks a stream against its reference SQL after a restart.

    The given tables arrive in three out-of-order batches, and the stream fails just after a publish.
    """

    def run(stream, *tables):
        def get_batch(index):
            return {table: awkward_rows[table][index::3] for table in tables}

        source_dir = source(**awkward_rows | get_batch(0))
        source(**get_batch(1))
        stop_at_publish(2, visible=True)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            stream(spark, source_dir, target=target, pace=ONE_FILE_PER_BATCH)
        source(**get_batch(2))
        assert_matches_sql(stream(spark, source_dir, target=target), stream, source_dir)

    return run


def room(seq, area, object_id=1):
    return make_change(seq, object_id=object_id, room_type_id=1, square=area)


def test_late_sale_supersedes_accepted_sale_and_clears_other_realtor_bonus(
    spark, source, target
):
    source_dir = source(
        listings=with_sequential_ids({"status": True}, {}),
        realtors=with_sequential_ids({}, {}),
        ratings=[],
        deal_changes=[
            make_deal_insert(2, realtor_id=1),
            make_deal_delete(3, object_id=2, cost=200.0),
        ],
    )
    initial_df = rules.stream_sale_rules(spark, source_dir, target=target)
    assert sorted(collect_rows(initial_df)) == [
        (2, "accepted", 1, 50),
        (3, "accepted", 1, 40),
    ]
    source(deal_changes=[make_deal_insert(1, realtor_id=2)])

    assert sorted(
        collect_rows(rules.stream_sale_rules(spark, source_dir, target=target))
    ) == [
        (1, "accepted", 2, 50),
        (2, "already_sold", 1, None),
        (3, "accepted", 1, None),
    ]
    balances = collect_rows(
        read_stored_table(spark, target, "bonuses"), "realtor_id", "bonus"
    )
    assert dict(balances) == {1: None, 2: 50}


def test_out_of_order_room_requests_match_replay(
    spark, awkward_rows, target, run_with_stops
):
    run_with_stops(rules.stream_room_capacity, "room_requests")

    model = AgencyModel(awkward_rows)
    ordered_requests = deduplicate_and_sort_by_seq(awkward_rows["room_requests"])
    outcomes = [
        (row["seq"], row["ts"], *model.request_room(row)) for row in ordered_requests
    ]
    assert_stored_rows(spark, target, "listing_rooms", model.table("listing_rooms"))
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, target, "rejected_room_requests"),
            "seq",
            "ts",
            "verdict",
            "excess",
        ),
        [outcome for outcome in outcomes if outcome[2] != "accepted"],
    )


@pytest.mark.parametrize("is_foreseen", [False, True])
def test_hot_listing_falls_back_from_state_store_to_ledger(
    request, spark, source, target, settings, monkeypatch, is_foreseen
):
    monkeypatch.setattr(room_state, "MAX_REQUESTS_HELD", 5)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    if is_foreseen:
        request.getfixturevalue("few_rows_are_hot")
    requests = [room(seq, 1.0 + seq % 7) for seq in range(40)] + [
        room(40, 1.0, object_id=2)
    ]
    listings = with_sequential_ids(*[{"square": 50.0}] * 2)
    source_dir = source(listings=listings, listing_rooms=[], room_requests=requests)

    totals_df = rules.stream_room_capacity(spark, source_dir, target=target)

    assert_matches_sql(totals_df, rules.stream_room_capacity, source_dir)
    state_df = spark.read.format("statestore").load(f"{target}/_streams/room_capacity")
    fallback_by_listing = dict(
        collect_rows(state_df, "key.object_id", "value.groupState.handed_over")
    )
    assert fallback_by_listing == ({2: False} if is_foreseen else {1: True, 2: False})


def test_as_of_join_handles_three_out_of_order_streams(
    run_with_stops, batches_are_small
):
    run_with_stops(
        rules.stream_sales_as_of, "deal_changes", "listing_changes", "ratings"
    )


def test_late_price_or_rating_updates_only_sales_at_or_after_it(spark, source, target):
    source_dir = source(
        listings=with_sequential_ids({"cost": 1000.0}),
        deal_changes=[
            make_deal_insert(1),
            make_deal_insert(5, new_date=date(2023, 6, 9)),
        ],
        listing_changes=[],
        ratings=[],
    )
    rules.stream_sales_as_of(spark, source_dir, target=target)
    late_arrivals = [
        (
            {"listing_changes": [make_change(5, "UPDATE", object_id=1, cost=500.0)]},
            None,
            False,
        ),
        (
            {
                "ratings": with_sequential_ids(
                    {"object_id": 1, "date": date(2023, 6, 9), "rate": 1.0}
                )
            },
            1.0,
            True,
        ),
    ]
    for batch, *expected_rating_fields in late_arrivals:
        result_df = rules.stream_sales_as_of(spark, source(**batch), target=target)
        assert sorted(collect_rows(result_df)) == [
            (1, 1, 1000.0, False, None, False),
            (5, 1, 500.0, True, *expected_rating_fields),
        ]
