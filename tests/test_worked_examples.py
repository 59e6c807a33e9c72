"""Tests of reports against hand-computed results for a small dataset. All people are fictional."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from estate_analytics.catalog import QUERIES
from estate_analytics.defaults import CRITERION, MATERIAL, SURNAME
from estate_analytics.defaults import HOME_DISTRICT as HOME
from estate_analytics.defaults import OTHER_DISTRICT as OTHER
from estate_analytics.functions.dates import MICROS_PER_HOUR as HOUR
from estate_analytics.vocabulary import APARTMENTS, FLAT, HOUSE
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    APARTMENTS_ID,
    CRITERION_ID,
    FLAT_ID,
    HOME_ID,
    HOUSE_ID,
    LOOKUPS,
    MATERIAL_ID,
    OTHER_ID,
    make_change,
    with_sequential_ids,
    make_deal_insert,
    write_tables,
)

MILLION = 1e6
UNNAMED_DISTRICT_ID = 13
TIT = (SURNAME, "Тит", "Львович")
IYA = ("Ёлкина", "Ия", "Львовна")
YUDIN = ("Юдин", None, None)
# Monthly payment per rouble borrowed at 4% annual interest over 12 months.
ANNUITY_FACTOR = 0.0851499041956


def rows(columns, *values):
    return with_sequential_ids(*[dict(zip(columns.split(), row)) for row in values])


def may_timestamp(day, hour, minute=0):
    return datetime(2023, 5, day, hour, minute)


TABLES = {
    "lookups": [*LOOKUPS, {"id": UNNAMED_DISTRICT_ID, "kind": "district"}],
    "realtors": rows("s_name f_name t_name", TIT, IYA, YUDIN),
    "listings": rows(
        "address district_id type_id material_id floor rooms status cost square date",
        (
            "a",
            HOME_ID,
            FLAT_ID,
            MATERIAL_ID,
            2,
            2,
            True,
            1.6 * MILLION,
            40.0,
            date(2017, 1, 10),
        ),
        (
            "b",
            HOME_ID,
            FLAT_ID,
            MATERIAL_ID,
            2,
            2,
            False,
            6 * MILLION,
            30.0,
            date(2017, 7, 22),
        ),
        (
            "c",
            HOME_ID,
            HOUSE_ID,
            None,
            1,
            3,
            True,
            15 * MILLION,
            150.0,
            date(2016, 12, 1),
        ),
        (
            "d",
            OTHER_ID,
            APARTMENTS_ID,
            None,
            2,
            1,
            True,
            4 * MILLION,
            32.0,
            date(2018, 3, 1),
        ),
        (
            "e",
            UNNAMED_DISTRICT_ID,
            HOUSE_ID,
            None,
            None,
            2,
            None,
            3 * MILLION,
            30.0,
            None,
        ),
    ),
    "deals": rows(
        "object_id date realtor_id cost",
        (1, date(2017, 10, 20), 1, 1 * MILLION),
        (2, date(2017, 10, 22), 1, 3 * MILLION),
        (3, date(2017, 12, 1), 1, 12 * MILLION),
        (4, date(2018, 2, 10), 1, 4 * MILLION),
        (5, date(2020, 3, 1), 1, 6 * MILLION),
        (1, date(2019, 5, 31), 2, 2 * MILLION),
        (2, date(2021, 1, 1), 2, 6 * MILLION),
        (2, date(2022, 1, 1), 2, None),
        (3, date(2022, 12, 31), 2, 9 * MILLION),
        (1, date(2023, 5, 1), 2, 2 * MILLION),
    ),
    "ratings": rows(
        "object_id parameter_id rate date",
        (1, CRITERION_ID, 3.0, date(2023, 4, 1)),
        (1, CRITERION_ID, 4.5, date(2023, 5, 15)),
        (2, CRITERION_ID, 9.0, None),
        (4, None, 7.0, None),
    ),
    "listing_rooms": rows(
        "object_id room_type_id square", (1, 1, 16.0), (1, 1, 25.0), (2, 4, 48.0)
    ),
    "badge_events": rows(
        "realtor_id action_time action_type",
        *[
            (1, may_timestamp(2, 9), 1),
            (1, may_timestamp(2, 17), 2),
            (1, may_timestamp(9, 10), 1),
            (1, may_timestamp(9, 12), 2),
        ],
        *[
            (1, may_timestamp(15, 9), 1),
            (1, may_timestamp(15, 10), 2),
            (2, may_timestamp(15, 8, 30), 1),
        ],
    ),
    "salary_postings": rows(
        "realtor_id month year salary",
        (1, 5, 2023, 100.0),
        (1, 5, 2023, 300.0),
        (2, 13, 2022, None),
    ),
    "listing_changes": [
        make_change(1, "UPDATE", object_id=1, cost=2 * MILLION, square=40.0),
        make_change(3, "UPDATE", object_id=1, cost=1.6 * MILLION, square=40.0),
    ],
    "deal_changes": [
        make_deal_insert(2, object_id=1, cost=1 * MILLION),
        make_deal_insert(4, object_id=2, cost=3 * MILLION),
    ],
}

EXPECTED = {
    "active_listings_on_floor": [
        (1, "a", None, date(2017, 1, 10), HOME),
        (4, "d", None, date(2018, 3, 1), OTHER),
    ],
    "annual_sales_mix": [(FLAT, 1, 50.0, None), (HOUSE, 1, 50.0, 9 * MILLION)],
    "apartment_revenue_per_realtor": [(1, *TIT, 4 * MILLION)],
    "apartment_value_per_district": [(OTHER, 4 * MILLION)],
    "asking_price_at_sale": [
        (2, 1, 1 * MILLION, 1, 2 * MILLION, 0.5),
        (4, 2, 3 * MILLION, None, 6 * MILLION, 0.5),
    ],
    "avg_area_per_district": [(HOME, 73.33), (OTHER, 32.0), (None, 30.0)],
    "avg_house_price": [(3 * MILLION,)],
    "avg_price_change": [(-100 / 9, 100.0)],
    "avg_price_per_material": [(MATERIAL, 3.8 * MILLION)],
    "avg_price_per_type": [(FLAT, 1.6 * MILLION), (APARTMENTS, 4 * MILLION)],
    "avg_rating_for_type": [(5.5,)],
    "avg_rating_per_district": [(HOME, 5.5), (OTHER, 7.0)],
    "avg_rating_sold_by": [("Тит", 3, 5.5), ("Ия", 6, 5.5)],
    "avg_sale_unit_price": [(100_000.0,)],
    "below_district_unit_price": [(1, "a"), (3, "c")],
    "busy_districts": [(HOME, 8)],
    "buyer_shortlist": [
        (1, HOME_ID, "a", 40_000.0, 120_000.0, 3.75, 1.4 * MILLION * ANNUITY_FACTOR)
    ],
    "cheap_flats": [(1, "a", None, 2)],
    "commission_pay": [(SURNAME, 615_000.0), ("Ёлкина", None), ("Юдин", None)],
    "convert_prices": [
        (key, currency, amount)
        for key, dollars in enumerate(
            (20_000.0, 75_000.0, 187_500.0, 50_000.0, 37_500.0), 1
        )
        for currency, amount in (("USD", dollars), ("EUR", dollars * 8 / 9))
    ],
    "count_sales_by": [("Тит", 5), ("Ия", 5)],
    "daily_timesheets": [
        (
            1,
            date(2023, 5, 2),
            may_timestamp(2, 9),
            may_timestamp(2, 17),
            1,
            8 * HOUR,
            0,
        ),
        (
            1,
            date(2023, 5, 9),
            may_timestamp(9, 10),
            may_timestamp(9, 12),
            1,
            2 * HOUR,
            0,
        ),
        (1, date(2023, 5, 15), may_timestamp(15, 9), may_timestamp(15, 10), 1, HOUR, 0),
        (2, date(2023, 5, 15), may_timestamp(15, 8, 30), None, 0, 0, 1),
    ],
    "district_average": [(HOME, 22.6 * MILLION / 3), (OTHER, 4 * MILLION)],
    "district_market_report": [
        (HOME_ID, HOME, 3, 2, 340_000 / 3, 8, 35 * MILLION, 2, 5.5),
        (OTHER_ID, OTHER, 1, 1, 125_000.0, 1, 4 * MILLION, 1, 7.0),
        (UNNAMED_DISTRICT_ID, None, 1, 0, 100_000.0, 1, 6 * MILLION, 1, None),
    ],
    "district_price_trend": [
        (HOME_ID, 2017, 3, 205_000 / 3, None),
        (HOME_ID, 2019, 1, 50_000.0, None),
        (HOME_ID, 2021, 1, 200_000.0, None),
        (HOME_ID, 2022, 1, 60_000.0, 30.0),
        (HOME_ID, 2023, 1, 50_000.0, 250 / 3),
        (OTHER_ID, 2018, 1, 125_000.0, None),
        (UNNAMED_DISTRICT_ID, 2020, 1, 200_000.0, None),
    ],
    "district_sales_yoy": [(HOME_ID, HOME, 1, 2, 50)],
    "earned_bonuses": [(1, 5, Decimal("1300000.0000")), (2, 4, Decimal("950000.0000"))],
    "flat_average": [(3.8 * MILLION,)],
    "flat_sales_per_realtor": [(1, "Тит", 2), (2, "Ия", 4)],
    "flats_below_district_unit_price": [(1, "a")],
    "flats_sold_above": [("b", 2, 2)],
    "hours_worked": [(1, 3 * HOUR, HOUR), (2, None, None), (3, None, None)],
    "houses_by_rooms": [(3, "c", 1, 3)],
    "idle_realtors": [(1, *TIT), (3, *YUDIN)],
    "large_flats_in_district": [(1, "a", None)],
    "large_layouts_per_district": [(HOME, 2)],
    "list_rows": [
        (5, 3 * MILLION, 30.0, None, 1),
        (4, 4 * MILLION, 32.0, None, 2),
        (3, 15 * MILLION, 150.0, None, 3),
        (2, 6 * MILLION, 30.0, None, 4),
        (1, 1.6 * MILLION, 40.0, None, 5),
    ],
    "listing_profiles": [
        (1, HOME, FLAT, MATERIAL, 2, 3.75, 41.0, 3, date(2023, 5, 1), 2 * MILLION),
        (2, HOME, FLAT, MATERIAL, 1, 9.0, 48.0, 3, date(2022, 1, 1), None),
        (3, HOME, HOUSE, None, 0, None, None, 2, date(2022, 12, 31), 9 * MILLION),
        (4, OTHER, APARTMENTS, None, 1, 7.0, None, 1, date(2018, 2, 10), 4 * MILLION),
        (5, None, HOUSE, None, 0, None, None, 1, date(2020, 3, 1), 6 * MILLION),
    ],
    "listing_scorecards": [(1, CRITERION, 3.75), (2, CRITERION, 9.0)],
    "listings_in_unit_price_band": [(2, "b", HOME, 2)],
    "listings_per_district": [(HOME, 3), (OTHER, 1), (None, 1)],
    "listings_per_floor": [(2, 3), (1, 1), (None, 1)],
    "listings_per_type": [(FLAT, 2), (HOUSE, 1)],
    "listings_rated_on": [("a", HOME, FLAT), ("b", HOME, FLAT)],
    "low_volume_realtors": [(*TIT, 5), (*IYA, 5)],
    "max_area_sold_above": [(150.0,)],
    "max_flat_price_gap": [(2, 2, "b", 3 * MILLION)],
    "max_flat_price_per_district": [(HOME, 6 * MILLION)],
    "max_sale_by_realtor": [(SURNAME, 12 * MILLION), ("Ёлкина", 9 * MILLION)],
    "max_sale_unit_price": [(HOME, 200_000.0, 400_000.0)],
    "min_flat_sale": [(3 * MILLION,)],
    "monthly_premiums": [(2, *IYA, 300_000.0)],
    "mortgage_payments": [
        (key, loan * MILLION * ANNUITY_FACTOR)
        for key, loan in enumerate((1.4, 5.8, 14.8, 3.8, 2.8), 1)
    ],
    "multi_district_realtors": [("Вельмиров Т. Л.",)],
    "overfull_listings": [(1, 41.0, 40.0, 1), (2, 48.0, 30.0, 18)],
    "pay_range": [(2023, 5, 100.0, 300.0), (2022, 13, None, None)],
    "price_gap_counts": [(2, 5), (3, 2)],
    "price_gaps": [
        (1, "a", 1.6 * MILLION, 1 * MILLION, 0.6 * MILLION, *TIT),
        (2, "b", 6 * MILLION, 3 * MILLION, 3 * MILLION, *TIT),
        (4, "d", 4 * MILLION, 4 * MILLION, 0.0, *TIT),
        (6, "a", 1.6 * MILLION, 2 * MILLION, -0.4 * MILLION, *IYA),
        (7, "b", 6 * MILLION, 6 * MILLION, 0.0, *IYA),
        (8, "b", 6 * MILLION, None, None, *IYA),
        (10, "a", 1.6 * MILLION, 2 * MILLION, -0.4 * MILLION, *IYA),
    ],
    "price_history_report": [
        (1, 1, datetime(2023, 6, 1, 0, 1), 50_000.0, 10_000.0, 25.0, "Увеличение цены"),
        (3, 1, datetime(2023, 6, 1, 0, 3), 40_000.0, 0.0, 0.0, "Цена не изменилась"),
    ],
    "productive_years": [(*TIT, 2017, 3)],
    "property_tax": [(1, 208e3), (2, 780e3), (3, 1950e3), (4, 520e3), (5, 390e3)],
    "quickly_sold_flats": [(2, "b")],
    "rating_grades": [
        (1, CRITERION, "1 из 5", "неудовлетворительно"),
        (2, CRITERION, "5 из 5", "превосходно"),
    ],
    "rating_range_per_listing": [
        (1, HOME, "a", CRITERION, 4.5, 3.0),
        (2, HOME, "b", CRITERION, 9.0, 9.0),
    ],
    "realtor_month_statement": [
        (1, 0, None, None, None, 400.0, 3),
        (2, 1, 2 * MILLION, 75_000.0, 300_000.0, None, 1),
        (3, 0, None, None, None, None, 0),
    ],
    "realtors_who_sold": [TIT, IYA],
    "recent_bargains": [(10, "a", "в продаже")],
    "repeated_markdowns": [
        (1, 2, 1.024 * MILLION),
        (2, 0, 6 * MILLION),
        (3, 0, 15 * MILLION),
        (4, 0, 4 * MILLION),
        (5, 0, 3 * MILLION),
    ],
    "room_area_ratio": [(1, 1, 2.5, 102.5), (1, 1, 1.6, 102.5), (2, 4, 0.63, 160.0)],
    "room_breakdown": [(1, "Кухня", 16.0), (1, "Кухня", 25.0), (2, "Спальня", 48.0)],
    "room_mix": [("Двухкомнатная", 2)],
    "sale_amounts_in_words": [
        (1, "один миллион рублей", "один  миллион рублей"),
        (2, "три миллиона рублей", "три  миллион а рублей"),
        (3, "двенадцать миллионов рублей", "двенадцать  миллион ов рублей"),
        (4, "четыре миллиона рублей", "четыре  миллион а рублей"),
        *[
            (key, "шесть миллионов рублей", "шесть  миллион ов рублей")
            for key in (5, 7)
        ],
        *[(key, "два миллиона рублей", "два  миллион а рублей") for key in (6, 10)],
        (8, None, None),
        (9, "девять миллионов рублей", "девять  миллион ов рублей"),
    ],
    "sale_outcomes": [
        (1, 1, -37.5, 9),
        (2, 2, -50.0, 3),
        (3, 3, -20.0, 12),
        (4, 4, 0.0, 0),
        (5, 5, 100.0, None),
        (6, 1, 25.0, 28),
        (7, 2, 0.0, 41),
        (8, 2, None, 53),
        (9, 3, -40.0, 72),
        (10, 1, 25.0, 75),
    ],
    "sale_speed": [
        (1, "Долго", 9),
        (2, "Очень быстро", 3),
        (3, "Очень долго", 12),
        (4, "Очень быстро", 0),
        (5, None, None),
    ],
    "sold_here_not_there": [("Ёлкина Ия Львовна",)],
    "spacious_districts": [(HOME_ID, HOME)],
    "status_conflicts": [
        *[
            (key, True, count, "sold_but_on_offer")
            for key, count in ((1, 3), (3, 2), (4, 1))
        ],
        (5, None, 1, "no_status"),
    ],
    "stream_attendance_totals": [(1, HOUR, 0), (2, 0, HOUR // 2), (3, 0, 0)],
    "under_hours": [(1, SURNAME, 8 * HOUR)],
    "unit_price_vs_district": [
        (1, 40_000.0, "Меньше средней"),
        (2, 200_000.0, "Больше средней"),
        (3, 100_000.0, "Меньше средней"),
        (4, 125_000.0, "Меньше средней"),
        (5, 100_000.0, "Меньше средней"),
    ],
    "well_rated_flats": [(HOME, "a", 3.75), (HOME, "b", 9.0)],
    "years_by_listing_count": [
        (2016, 1, False),
        (2017, 2, False),
        (2018, 1, False),
        (None, 1, False),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since no single report uses all cores."""
    source_dir = write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, source_dir)), QUERIES[name]
            )
            for name in [item.callspec.params["name"] for item in selected_tests]
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_time_to_sale_at_whole_month_boundaries(spark, source):
    days = [(2, 9), (2, 10), (4, 10), (4, 11), (6, 9), (6, 10), (7, 10)]
    source_dir = source(
        lookups=LOOKUPS,
        listings=rows("type_id date", *[(FLAT_ID, date(2021, 1, 10))] * len(days)),
        deals=rows(
            "object_id date",
            *[(key, date(2021, *day)) for key, day in enumerate(days, 1)],
        ),
    )
    quick_sales = collect_rows(
        QUERIES["quickly_sold_flats"](spark, source_dir), "deal_id"
    )
    assert sorted(quick_sales) == [(2,), (3,), (4,), (5,)]
    speed_labels = collect_rows(
        QUERIES["sale_speed"](spark, source_dir).orderBy("id"), "message"
    )
    assert speed_labels == [("Очень быстро",)] * 3 + [("Быстро",)] * 3 + [("Долго",)]


def test_boundary_values_are_excluded(spark, source):
    listing_specs = [(FLAT_ID, 3, 100.0), (HOUSE_ID, 2, 200.0), (HOUSE_ID, 3, 300.0)]
    sale_dates = [
        date(2017, 10, 20),
        date(2017, 10, 25),
        *[date(2021, 12, 31)] * 4,
        *[date(2022, 1, 1)] * 5,
    ]
    source_dir = source(
        lookups=LOOKUPS,
        listings=rows(
            "district_id square type_id rooms cost",
            *[(HOME_ID, 1.0, *spec) for spec in listing_specs],
        ),
        deals=rows("object_id cost date", *[(1, 5.0, day) for day in sale_dates]),
    )
    assert collect_rows(
        QUERIES["below_district_unit_price"](spark, source_dir), "id"
    ) == [(1,)]
    assert collect_rows(QUERIES["houses_by_rooms"](spark, source_dir)) == [
        (3, None, None, 3)
    ]
    assert collect_rows(QUERIES["min_flat_sale"](spark, source_dir)) == [(None,)]
    assert collect_rows(QUERIES["district_sales_yoy"](spark, source_dir), "delta") == [
        (20,)
    ]


def test_financial_calculations_with_non_round_prices(spark, source):
    source_dir = source(
        listings=rows(
            "cost date", (2_259_384.0, date(2018, 4, 10)), (16_293_154.0, None)
        ),
        deals=rows("object_id cost date", (1, 35_212_000.0, date(2022, 12, 17))),
    )
    assert collect_rows(QUERIES["sale_outcomes"](spark, source_dir)) == [
        (1, 1, 1458.48, 56)
    ]
    assert (
        round(dict(collect_rows(QUERIES["property_tax"](spark, source_dir)))[1], 2)
        == 293_719.92
    )
    assert (
        round(dict(collect_rows(QUERIES["mortgage_payments"](spark, source_dir)))[2], 2)
        == 1_370_330.52
    )
