"""Test room admission against a sequential replay, including listings with many requests."""

import random

from estate_analytics.jobs.feeds import admit_room_requests
from estate_analytics.operators import room_rules
from tests.compare import assert_same_rows, assert_stored_rows, collect_rows
from tests.replay import AgencyModel
from tests.tables import make_change, with_sequential_ids, read_stored_table


def make_room_requests(listing_id, room_areas, first_seq=1):
    return [
        make_change(seq, object_id=listing_id, room_type_id=1, square=area)
        for seq, area in enumerate(room_areas, first_seq)
    ]


def assert_matches_replay(spark, source, target, **tables):
    model = AgencyModel(tables)
    expected = [
        (row["seq"], *model.request_room(row)) for row in tables["room_requests"]
    ]

    verdicts_df = admit_room_requests(spark, source(**tables), target=target)

    assert_same_rows(collect_rows(verdicts_df, "seq", "verdict", "excess"), expected)
    assert_stored_rows(spark, target, "listing_rooms", model.table("listing_rooms"))
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, target, "rejected_room_requests"),
            "seq",
            "verdict",
            "excess",
        ),
        [row for row in expected if row[1] != "accepted"],
    )


def test_rejected_room_does_not_consume_capacity(spark, source):
    source_dir = source(
        listings=with_sequential_ids({"square": 30.0}, {"square": 5.0}),
        listing_rooms=[{"object_id": 1, "square": 20.0}],
        room_requests=make_room_requests(1, [15.0, 10.0, 0.5, 1.0])
        + make_room_requests(2, [99.0, 1.0], 5),
    )
    assert sorted(
        collect_rows(admit_room_requests(spark, source_dir), "seq", "excess", "verdict")
    ) == [
        (1, 5, "over_capacity"),
        (2, 0, "accepted"),
        (3, 0, "accepted"),
        (4, 2, "over_capacity"),
        (5, None, "accepted"),
        (6, 95, "over_capacity"),
    ]


def test_requests_spanning_multiple_blocks_match_replay(
    spark, source, target, few_rows_are_hot
):
    rng = random.Random(3)
    room_areas = [round(rng.uniform(0.1, 30), 1) for _ in range(4 * room_rules.BLOCK)]
    listing_areas = [60.0, 9_000.0, 1e9, None]
    requests = [
        request
        for listing_id in range(1, len(listing_areas) + 1)
        for request in make_room_requests(listing_id, room_areas, listing_id * 10_000)
    ]
    listings = with_sequential_ids(*[{"square": area} for area in listing_areas])
    assert_matches_replay(
        spark,
        source,
        target,
        listings=listings,
        listing_rooms=[],
        room_requests=requests,
    )


def test_alternating_verdicts_beyond_first_block_match_replay(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(room_rules, "BLOCK", 3)
    # Each large room exceeds capacity only because the preceding small room was accepted.
    room_areas = [
        area for free_area in range(100, 92, -1) for area in (1.0, float(free_area))
    ]
    assert_matches_replay(
        spark,
        source,
        target,
        listings=with_sequential_ids({"square": 100.0}),
        listing_rooms=[],
        room_requests=make_room_requests(1, room_areas),
    )


def test_spark_job_count_is_bounded_for_alternating_verdicts(spark, source):
    room_areas = [
        area
        for free_area in range(10**6, 10**6 - 50_000, -1)
        for area in (1.0, float(free_area))
    ]
    source_dir = source(
        listings=with_sequential_ids({"square": 1e6}),
        listing_rooms=[],
        room_requests=make_room_requests(1, room_areas),
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()

    verdicts_df = admit_room_requests(spark, source_dir)

    assert scheduler.numTotalJobs() - initial_job_count < 80
    ordered_verdicts = collect_rows(verdicts_df.orderBy("seq"), "verdict")
    assert ordered_verdicts == [("accepted",), ("over_capacity",)] * 50_000


def test_per_listing_block_limit_is_applied_before_shuffle(spark):
    columns = [
        "id % 3 AS object_id",
        "id AS seq",
        "1D AS square",
        "9D AS area",
        "0D AS held",
    ]
    pending_df = spark.range(10 * room_rules.BLOCK).selectExpr(*columns)
    blocks_df = room_rules._admit_first_block(pending_df)
    plan = blocks_df._jdf.queryExecution().executedPlan().toString()
    assert f"{room_rules.BLOCK}, Partial" in plan
