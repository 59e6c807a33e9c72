"""Test the repeat-sales index against a least-squares fit over individual sale pairs."""

import math
from collections import defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from estate_analytics.plans.market import repeat_sales_index
from tests.compare import assert_same_rows, collect_rows
from tests.tables import HOME_ID, LOOKUPS, with_sequential_ids


def fit_reference_index(tables):
    district_ids = {row["id"] for row in tables["lookups"] if row["kind"] == "district"}
    valid_deals = [
        row for row in tables["deals"] if row["date"] and (row["cost"] or 0) > 0
    ]
    valid_deals.sort(key=lambda row: (row["date"], row["id"]))
    pairs_by_district = defaultdict(list)
    for listing in tables["listings"]:
        for sale, resale in pairwise(
            row for row in valid_deals if row["object_id"] == listing["id"]
        ):
            year_pair = sale["date"].year, resale["date"].year
            if listing["district_id"] in district_ids and year_pair[0] != year_pair[1]:
                log_growth = math.log(resale["cost"] / sale["cost"])
                pairs_by_district[listing["district_id"]].append(
                    (year_pair, log_growth)
                )
    for district_id, pairs in pairs_by_district.items():
        year_pairs, log_growth = zip(*pairs)
        years = sorted(set().union(*year_pairs))
        design_matrix = [
            [(year == end) - (year == start) for year in years]
            for start, end in year_pairs
        ]
        log_levels = dict(zip(years, np.linalg.lstsq(design_matrix, log_growth)[0]))
        for year in years:
            connected_years = {year}
            for _ in years:
                connected_years = connected_years.union(
                    *[pair for pair in year_pairs if connected_years & set(pair)]
                )
            price_index = 100 * math.exp(
                log_levels[year] - log_levels[min(connected_years)]
            )
            yield district_id, year, min(connected_years), sum(
                year in pair for pair in year_pairs
            ), price_index


@pytest.mark.parametrize("is_sliced", [False, True])
def test_index_matches_reference_fit_on_edge_cases(
    request, spark, awkward, awkward_rows, is_sliced
):
    if is_sliced:
        request.getfixturevalue("few_rows_are_hot")
    expected = list(fit_reference_index(awkward_rows))
    assert_same_rows(collect_rows(repeat_sales_index(spark, awkward)), expected)


def test_disconnected_year_groups_have_separate_base_years(spark, source):
    sales = [
        (1, 2010, 1),
        (1, 2012, 2),
        (2, 2011, 50),
        (2, 2012, 200),
        (3, 2015, 8),
        (3, 2016, 6),
    ]
    deals = [
        {"object_id": key, "date": date(year, 1, 1), "cost": cost}
        for key, year, cost in sales
    ]
    listings = with_sequential_ids(*[{"district_id": HOME_ID}] * 3)
    source_dir = source(lookups=LOOKUPS, listings=listings, deals=[])
    assert repeat_sales_index(spark, source_dir).isEmpty()

    assert_same_rows(
        collect_rows(
            repeat_sales_index(spark, source(deals=with_sequential_ids(*deals))).drop(
                "district_id"
            )
        ),
        [
            (2010, 2010, 1, 100.0),
            (2011, 2010, 1, 50.0),
            (2012, 2010, 2, 200.0),
            (2015, 2015, 1, 100.0),
            (2016, 2015, 1, 75.0),
        ],
    )
