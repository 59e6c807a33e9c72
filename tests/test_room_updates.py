"""Test that room area updates match a sequential replay regardless of arrival order."""

import pytest

from estate_analytics.jobs.feeds import remeasure_rooms
from estate_analytics.operators import room_updates
from estate_analytics.sources.schemas import ROOM_VALUE_COLUMNS
from tests.compare import assert_same_rows, assert_stored_rows, collect_rows
from tests.replay import deduplicate_and_sort_by_seq
from tests.tables import (
    make_change,
    with_sequential_ids,
    read_stored_table,
    write_tables,
)


def replay_room_updates(tables):
    """Apply updates in sequence order and return the verdicts and final room rows."""
    rooms = sorted(
        map(dict, tables["listing_rooms"]),
        key=lambda room: (room["square"] is None, -(room["square"] or 0)),
    )
    listing_areas = {row["id"]: row["square"] for row in tables["listings"]}
    verdicts = []
    for update in deduplicate_and_sort_by_seq(tables["room_requests"]):
        listing_id, room_type_id, new_area = map(update.get, ROOM_VALUE_COLUMNS)
        listing_rooms = [
            room
            for room in rooms
            if listing_id is not None and room["object_id"] == listing_id
        ]
        room = next(
            (
                room
                for room in listing_rooms
                if room_type_id is not None and room["room_type_id"] == room_type_id
            ),
            None,
        )
        if room is None:
            verdicts.append((update["seq"], listing_id, None, None, "no_room"))
            continue
        room_areas = [
            row["square"] for row in listing_rooms if row["square"] is not None
        ]
        old_area = room["square"]
        excess = None
        if (
            room_areas
            and new_area is not None
            and listing_areas.get(listing_id) is not None
        ):
            excess = round(
                round(new_area + sum(room_areas) - listing_areas[listing_id], 6)
            )
        if excess is not None and excess > 0:
            verdict = "over_capacity"
        elif new_area is not None and new_area <= 0:
            verdict = "bad_room"
        else:
            verdict, room["square"] = "accepted", new_area
        verdicts.append((update["seq"], listing_id, old_area, excess, verdict))
    return verdicts, [tuple(map(room.get, ROOM_VALUE_COLUMNS)) for room in rooms]


def test_updates_always_target_initially_largest_room(spark, source, target):
    room = {"object_id": 1, "room_type_id": 2}
    source_dir = source(
        listings=with_sequential_ids({"square": 25.0}),
        listing_rooms=[{**room, "square": 10.0}] * 2,
        room_requests=[
            make_change(seq, **room, square=area)
            for seq, area in enumerate([6.0, 5.5, None, 0.0, 15.0])
        ],
    )

    verdicts_df = remeasure_rooms(spark, source_dir, target=target, increments=2)

    assert collect_rows(
        verdicts_df.orderBy("seq"), "old_square", "excess", "verdict"
    ) == [
        (10.0, 1, "over_capacity"),
        (10.0, 0, "accepted"),
        (5.5, None, "accepted"),
        (None, -15, "bad_room"),
        (None, 0, "accepted"),
    ]
    assert_stored_rows(spark, target, "listing_rooms", [(1, 2, 10.0), (1, 2, 15.0)])


@pytest.mark.parametrize("is_streamed", [False, True])
def test_replacing_huge_area_does_not_lose_precision(
    spark, source, monkeypatch, is_streamed
):
    if is_streamed:
        monkeypatch.setattr(room_updates, "BLOCK", 1)
    else:
        monkeypatch.delattr(room_updates, "_follow")
    room = {"object_id": 1, "room_type_id": 2}
    source_dir = source(
        listings=with_sequential_ids({"square": 50.0}),
        listing_rooms=[{**room, "square": 1e18}, {**room, "square": 40.0}],
        room_requests=[make_change(1, **room), make_change(2, **room, square=30.0)],
    )

    verdicts_df = remeasure_rooms(spark, source_dir).orderBy("seq")

    assert collect_rows(verdicts_df, "excess", "verdict") == [
        (None, "accepted"),
        (20, "over_capacity"),
    ]


@pytest.mark.parametrize(("late_every", "block"), [(1, 256), (7, 256), (1, 2)])
def test_edge_case_updates_in_two_batches_match_replay(
    spark, awkward_rows, target, tmp_path, monkeypatch, late_every, block
):
    monkeypatch.setattr(room_updates, "BLOCK", block)
    expected_verdicts, expected_rooms = replay_room_updates(awkward_rows)
    for is_late in (False, True):
        batch_rows = [
            row
            for row in awkward_rows["room_requests"]
            if (row["seq"] % late_every == 0) == is_late
        ]
        source_dir = write_tables(
            tmp_path / f"late {is_late}", **awkward_rows | {"room_requests": batch_rows}
        )
        verdicts_df = remeasure_rooms(spark, source_dir, target=target)

    assert_same_rows(collect_rows(verdicts_df), expected_verdicts)
    assert_stored_rows(spark, target, "listing_rooms", expected_rooms)
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, target, "rejected_room_updates"),
            "seq",
            "excess",
            "verdict",
        ),
        [
            (seq, excess, verdict)
            for seq, _, _, excess, verdict in expected_verdicts
            if verdict != "accepted"
        ],
    )
