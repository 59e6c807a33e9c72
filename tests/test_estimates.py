"""Tests for approximate report error bounds and price model accuracy against a flat unit price."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import median

import pytest

from estate_analytics.plans.asking_prices import unit_price_quantiles
from estate_analytics.plans.market import market_reach_estimates
from estate_analytics.plans.sales import estimate_sale_prices
from tests.compare import collect_rows, fetch_sql_rows
from tests.tables import with_sequential_ids, write_tables

KNOWN_DISTRICT_PREDICATE = (
    "district_id IN (SELECT id FROM lookups WHERE kind = 'district')"
)
VALID_SALES_SQL = """
    FROM deals s JOIN listings l ON l.id = s.object_id WHERE s.cost > 0 AND l.square > 0
"""


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    query = f"""
        SELECT district_id, list_sort(list(cost / square)) FROM listings
        WHERE cost > 0 AND square > 0 AND {KNOWN_DISTRICT_PREDICATE} GROUP BY ALL
    """
    exact = dict(fetch_sql_rows(query, folder))
    result = collect_rows(unit_price_quantiles(spark, folder))

    assert sorted(row[0] for row in result) == sorted(exact)
    for district, count, *estimates in result:
        prices = exact[district]
        tolerance = 0.01 * count + 1
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_market_reach_approximates_exact_distinct_counts(spark, folder):
    query = f"""
        SELECT district_id, year(s.date), count(*),
               count(DISTINCT object_id), count(DISTINCT realtor_id)
        FROM deals s JOIN listings l ON l.id = s.object_id
        WHERE s.date IS NOT NULL AND {KNOWN_DISTRICT_PREDICATE} GROUP BY district_id, ROLLUP (year(s.date))
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(query, folder)}
    result = collect_rows(market_reach_estimates(spark, folder))

    assert len(result) == len(exact)
    for district, year, deal_count, *estimates in result:
        exact_deal_count, *exact_distinct_counts = exact[district, year]
        assert deal_count == exact_deal_count
        assert estimates == pytest.approx(exact_distinct_counts, rel=0.1, abs=2)


def test_every_held_out_sale_has_finite_positive_estimate(spark, folder):
    result = collect_rows(estimate_sale_prices(spark, folder))
    held_out = fetch_sql_rows(
        f"SELECT s.id, s.cost {VALID_SALES_SQL} AND s.date >= '2022-01-01'", folder
    )
    assert sorted(row[:2] for row in result) == sorted(held_out)
    assert all(0 < estimate < math.inf for *_, estimate in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_error_is_under_half_of_baseline_error(spark, data_dir, scale):
    folder = data_dir / scale
    median_price_sql = (
        f"SELECT median(s.cost / square) {VALID_SALES_SQL} AND s.date < '2022-01-01'"
    )
    error_sql = f"SELECT median(abs(square * ({median_price_sql}) / s.cost - 1)) {VALID_SALES_SQL}"
    [(baseline,)] = fetch_sql_rows(f"{error_sql} AND s.date >= '2022-01-01'", folder)

    result = collect_rows(estimate_sale_prices(spark, folder))

    assert (
        median(abs(estimate / price - 1) for _, price, estimate in result)
        < 0.5 * baseline
    )


def test_model_recovers_true_prices_despite_outliers_without_data_leakage(
    spark, tmp_path
):
    rng = random.Random(5)
    listings = with_sequential_ids(
        *[{"district_id": key % 3, "square": rng.uniform(20, 90)} for key in range(900)]
    )
    deals, true_prices = [], {}
    for listing in listings:
        key, year = listing["id"], rng.randrange(2012, 2024)
        unit_price = 1000 * (1 + listing["district_id"]) * 1.1 ** (year - 2012)
        true_prices[key] = listing["square"] * unit_price
        recorded_price = true_prices[key] * (1000 if key % 25 == 0 else 1)
        deals.append(
            {
                "id": key,
                "object_id": key,
                "date": date(year, 7, 1),
                "cost": recorded_price if year < 2022 else 1.0,
            }
        )

    result = estimate_sale_prices(
        spark, write_tables(tmp_path, listings=listings, deals=deals)
    )

    estimates = dict(collect_rows(result, "deal_id", "estimate"))
    assert len(estimates) > 100
    assert estimates == pytest.approx(
        {key: true_prices[key] for key in estimates}, rel=0.02
    )


@pytest.mark.parametrize(
    ("earlier_sales", "expected"), [(0, None), (1, 400.0), (3, 400.0)]
)
def test_model_handles_small_or_empty_training_set(
    spark, source, earlier_sales, expected
):
    training_deals = [
        {"object_id": 1, "date": date(2015 + n, 1, 1), "cost": 100.0}
        for n in range(earlier_sales)
    ]
    folder = source(
        listings=with_sequential_ids(
            {"square": 10.0}, {"square": 40.0, "district_id": 7}
        ),
        deals=with_sequential_ids(
            {"object_id": 2, "date": date(2022, 1, 1), "cost": 5.0}, *training_deals
        ),
    )
    assert estimate_sale_prices(spark, folder).first().estimate == pytest.approx(
        expected
    )


@pytest.mark.parametrize("districts", [900, 3000])
def test_model_fits_per_district_prices_at_high_cardinality(spark, source, districts):
    rng = random.Random(6)
    prices = {key: 50 * rng.uniform(500, 4000) for key in range(1, districts + 1)}
    listings = with_sequential_ids(
        *[{"district_id": key, "square": 50.0} for key in prices]
    )
    deals = [
        {"object_id": key, "date": date(year, 7, 1), "cost": price}
        for key, price in prices.items()
        for year in range(2010, 2023)
    ]

    result = collect_rows(
        estimate_sale_prices(
            spark, source(listings=listings, deals=with_sequential_ids(*deals))
        )
    )

    assert len(result) == districts
    assert max(abs(estimate / price - 1) for _, price, estimate in result) < 0.12
