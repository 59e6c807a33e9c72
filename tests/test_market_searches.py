"""Tests for comparable sales and monthly inventory against brute-force implementations."""

import random
import re
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import DataFrameWriter

from estate_analytics.plans.market import monthly_inventory
from estate_analytics.plans.sales import comparable_sales
from tests.compare import assert_same_rows, collect_rows
from tests.tables import HOME_ID, LOOKUPS, OTHER_ID, with_sequential_ids

DAYS = [
    None,
    date(2021, 12, 31),
    date(2022, 5, 31),
    date(2022, 6, 1),
    date(2023, 2, 28),
    date(2023, 5, 31),
    date(2023, 6, 1),
]


@pytest.fixture(scope="module")
def tables():
    """Generate tables with many equal areas, and near-equal ones whose rounded differences tie."""
    rng = random.Random(1)

    def make_listing():
        near_tie = 50 + rng.randrange(200) * 1e-9
        return {
            "district_id": rng.choice([HOME_ID] * 8 + [OTHER_ID, 99, None]),
            "type_id": 1,
            "rooms": rng.choice([1] * 12 + [2, None]),
            "status": rng.choice([True, False, None]),
            "square": rng.choice(
                [None, 0.0, 40.0, near_tie, near_tie, rng.randrange(60, 140) / 2]
            ),
            "date": rng.choice(DAYS),
        }

    def make_deal():
        listing_id = rng.choice([1, rng.randrange(700), rng.randrange(700)])
        return {
            "object_id": listing_id,
            "date": rng.choice(DAYS),
            "cost": rng.choice([0.0, 5.0, 7.0, 9.0]),
        }

    hot_listing = {
        **make_listing(),
        "district_id": HOME_ID,
        "rooms": 1,
        "status": True,
        "square": 40.0,
    }
    listings = with_sequential_ids(hot_listing, *[make_listing() for _ in range(650)])
    return {
        "lookups": LOOKUPS,
        "listings": listings,
        "deals": with_sequential_ids(*[make_deal() for _ in range(2000)]),
    }


@pytest.mark.parametrize("paths", [None, "few_rows_are_hot"])
def test_comparable_sales_match_brute_force_ranking(
    spark, source, tables, settings, request, paths
):
    if paths:
        request.getfixturevalue(paths)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    valid_listings = {
        row["id"]: row
        for row in tables["listings"]
        if row["square"] and row["rooms"] and row["district_id"]
    }
    recent_deals = [
        deal
        for deal in tables["deals"]
        if deal["date"] in DAYS[3:6] and deal["cost"] > 0
    ]
    expected = []
    for listing in (row for row in valid_listings.values() if row["status"]):
        candidates = [
            (
                -round(abs(sold["square"] - listing["square"]), 6),
                deal["date"],
                deal["id"],
                deal["cost"],
                sold["square"],
            )
            for deal in recent_deals
            if (sold := valid_listings.get(deal["object_id"], listing)) is not listing
            and (sold["district_id"], sold["rooms"])
            == (listing["district_id"], listing["rooms"])
        ]
        for rank, (neg_area_diff, _, deal_id, cost, area) in enumerate(
            sorted(candidates)[:-6:-1], start=1
        ):
            expected.append(
                (
                    listing["id"],
                    rank,
                    deal_id,
                    -neg_area_diff,
                    cost,
                    cost / area * listing["square"],
                )
            )

    assert_same_rows(collect_rows(comparable_sales(spark, source(**tables))), expected)


def test_sales_arrays_are_not_broadcast_even_when_files_are_small(
    spark, source, tables, monkeypatch
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    captured_dfs.append(comparable_sales(spark, source(**tables)))

    for df in captured_dfs:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        assert not re.search(r"BroadcastExchange\nInput .*\b(sales|nearest)#", plan)


def test_monthly_inventory_matches_brute_force_counts(spark, source, tables):
    expected = []
    for district in (HOME_ID, OTHER_ID):
        intervals = []
        for row in tables["listings"]:
            if row["district_id"] == district and row["date"]:
                sale_dates = [
                    deal["date"]
                    for deal in tables["deals"]
                    if deal["object_id"] == row["id"]
                ]
                intervals.append(
                    (
                        row["date"],
                        min(
                            (day for day in sale_dates if day and day >= row["date"]),
                            default=date.max,
                        ),
                    )
                )
        month = min(intervals)[0].replace(day=1)
        while month < date(2023, 6, 1):
            next_month = (month + timedelta(31)).replace(day=1)
            posted, sold = (
                sum(month <= day < next_month for day in days)
                for days in zip(*intervals)
            )
            days_on_market = [
                (next_month - start).days - 1.0
                for start, end in intervals
                if start < next_month <= end
            ]
            expected.append(
                (
                    district,
                    month,
                    posted,
                    sold,
                    len(days_on_market),
                    mean(days_on_market) if days_on_market else None,
                )
            )
            month = next_month

    assert_same_rows(collect_rows(monthly_inventory(spark, source(**tables))), expected)
