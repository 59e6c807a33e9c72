"""Test the cascade job, with all rules enabled, against a row-by-row replay of interleaved feeds."""

from datetime import datetime

import pytest

from estate_analytics.catalog import load_reference_sql
from estate_analytics.functions.dates import MICROS_PER_MINUTE
from estate_analytics.jobs.cascade import cascade_all_rules
from estate_analytics.jobs.feeds import reject_resales
from estate_analytics.operators.cascade import FEEDS
from estate_analytics.streaming.swipes import stream_attendance_totals
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_same_rows,
    assert_stored_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.conftest import Stopped
from tests.replay import AgencyModel
from tests.tables import (
    make_change,
    with_sequential_ids,
    make_deal_insert,
    read_stored_table,
    make_deal_delete,
    write_tables,
)

EMPTY_TABLES = dict.fromkeys(generate_edge_case_tables(seed=0), [])


def assert_matches_replay(spark, target, tables, journal_df):
    model = AgencyModel(tables, cascading=True)
    expected = model.apply_feeds(tables)
    detail_columns = {
        "listing_changes": (),
        "room_requests": ("excess",),
        "deal_changes": ("price_warning",),
    }
    outcomes = [
        (
            (row.feed, row.seq),
            (row.verdict, *[row[name] for name in detail_columns[row.feed]]),
        )
        for row in journal_df.collect()
        if row.feed in detail_columns
    ]
    assert sorted(outcomes) == sorted(expected.items())

    for table in ("listings", "deals", "listing_rooms"):
        assert_stored_rows(spark, target, table, model.table(table))
    history_df = read_stored_table(spark, target, "price_history")
    assert_same_rows(
        collect_rows(history_df, "object_id", "new_price", "date_changed"),
        model.history,
    )
    bonuses_df = read_stored_table(spark, target, "bonuses").dropna(subset="bonus")
    assert dict(collect_rows(bonuses_df, "realtor_id", "bonus")) == model.bonuses
    assert (
        sorted(row.id for row in read_stored_table(spark, target, "deal_log").collect())
        == model.log
    )


@pytest.mark.parametrize(
    ("seed", "paths"), [(1, None), (2, "batches_are_small"), (3, "few_rows_are_hot")]
)
def test_edge_case_feeds_match_replay(spark, source, target, request, seed, paths):
    if paths:
        request.getfixturevalue(paths)
    tables = generate_edge_case_tables(seed)
    source_dir = source(**tables)

    assert_matches_replay(
        spark, target, tables, cascade_all_rules(spark, source_dir, target=target)
    )
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, target, "realtors"),
            "id",
            "late_micros",
            "overtime_micros",
        ),
        fetch_sql_rows(load_reference_sql(stream_attendance_totals), source_dir),
    )


def test_late_arriving_changes_match_single_batch_result(
    spark, awkward_rows, target, tmp_path
):
    for is_late in (False, True):
        batch = {
            feed: [
                row for row in awkward_rows[feed] if (row["seq"] % 11 == 0) == is_late
            ]
            for feed in FEEDS
        }
        source_dir = write_tables(tmp_path / f"late {is_late}", **awkward_rows | batch)
        reject_resales(spark, source_dir, target=target)
        journal_df = cascade_all_rules(spark, source_dir, target=target)

    assert_matches_replay(spark, target, awkward_rows, journal_df)


@pytest.mark.parametrize("first_credit", [None, "in time", "late"])
def test_rejection_propagates_through_realtor_chain(
    spark, source, target, first_credit
):
    first_has_balance = first_credit is not None
    # Each realtor's deal must be deleted before the next realtor can sell and open a bonus balance.
    chained_changes = [
        change
        for n in (1, 2, 3)
        for change in (
            make_deal_delete(10 * n, n, realtor_id=n),
            make_deal_insert(10 * n + 1, n, realtor_id=n + 1),
        )
    ]
    tables = EMPTY_TABLES | {
        "listings": with_sequential_ids(*[{"status": False}] * 3, {"status": True}),
        "realtors": with_sequential_ids({}, {}, {}, {}),
        "deal_changes": chained_changes + [make_deal_insert(1, 4)] * first_has_balance,
    }
    source_dir = source(**tables | {"deal_changes": chained_changes})
    if first_credit == "late":
        cascade_all_rules(spark, source_dir, target=target)

    journal_df = cascade_all_rules(
        spark, source(deal_changes=tables["deal_changes"]), target=target
    )

    verdicts = {row.verdict for row in journal_df.collect()}
    assert verdicts == (
        {"accepted"} if first_has_balance else {"no_balance", "already_sold"}
    )
    assert_matches_replay(spark, target, tables, journal_df)


def test_rerun_applies_only_new_changes(spark, source, target, stop_at_publish):
    late_check_in = {
        "realtor_id": 1,
        "action_time": datetime(2023, 5, 2, 9, 10),
        "action_type": 1,
    }
    # The phone numbers are synthetic.
    tables = EMPTY_TABLES | {
        "realtors": with_sequential_ids(
            {"contacts": "70001112233"}, {"contacts": "70004445566"}
        ),
        "listing_changes": [
            make_change(5, "INSERT", object_id=1, square=2.0, cost_per_m2=50.0)
        ],
        "badge_events": [{"id": 1, **late_check_in}],
    }
    source_dir = source(**tables)
    stop_at_publish(visible=True)
    with pytest.raises(Stopped):
        cascade_all_rules(spark, source_dir, target=target)

    source(
        badge_events=[{"id": 2, **late_check_in}],
        listing_changes=[make_change(4, "DELETE", object_id=1)],
    )
    journal_df = cascade_all_rules(spark, source_dir, target=target)

    assert dict(collect_rows(journal_df, "seq", "verdict")) == {
        1: "accepted",
        2: "accepted",
        4: "accepted",
        5: "accepted",
    }
    assert collect_rows(read_stored_table(spark, target, "listings"), "id", "cost") == [
        (1, 100.0)
    ]
    assert sorted(
        collect_rows(
            read_stored_table(spark, target, "realtors"),
            "id",
            "contacts",
            "late_micros",
        )
    ) == [
        (1, "+7 (000) 111 22 33 ", 20 * MICROS_PER_MINUTE),
        (2, "70004445566", 0),
    ]
