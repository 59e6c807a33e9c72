"""Test report parameters against equivalent edits to the reference SQL."""

from datetime import date, datetime, time

import pytest

from estate_analytics.catalog import QUERIES, load_reference_sql
from estate_analytics.operators.attendance import Schedule
from estate_analytics.plans.finance import ExchangeRates
from estate_analytics.vocabulary import HOUSE
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.tables import (
    FLAT_ID,
    HOME_ID,
    HOUSE_ID,
    LOOKUPS,
    OTHER_ID,
    with_sequential_ids,
)

HOUSES_ONLY_FILTER = {"listings": f"type_id = {HOUSE_ID}"}

# Each case is (report name, parameters, equivalent filters on the input tables).
FILTER_CASES = [
    *[
        (name, {"type_name": HOUSE}, HOUSES_ONLY_FILTER)
        for name in (
            "avg_area_per_district",
            "below_district_unit_price",
            "busy_districts",
            "multi_district_realtors",
            "room_mix",
        )
    ],
    *[
        (name, {"object_id": 2}, {"listings": "id = 2"})
        for name in (
            "convert_prices",
            "listing_scorecards",
            "mortgage_payments",
            "property_tax",
            "rating_grades",
            "room_breakdown",
            "sale_outcomes",
            "sale_speed",
        )
    ],
    (
        "active_listings_on_floor",
        {"material": "панель"},
        {"listings": "material_id = 21"},
    ),
    ("avg_rating_sold_by", {"first_name": "Тимур"}, {"realtors": "f_name = 'Тимур'"}),
    ("commission_pay", {"surname": "Ёлкина"}, {"realtors": "s_name = 'Ёлкина'"}),
    ("count_sales_by", {"first_name": "Тимур"}, {"realtors": "f_name = 'Тимур'"}),
    ("district_average", {"district": "Ольхомье"}, {"listings": "district_id = 12"}),
    ("idle_realtors", {"ignore_unassigned": True}, {"deals": "realtor_id IS NOT NULL"}),
    ("max_sale_by_realtor", {"surname": "Ёлкина"}, {"realtors": "s_name = 'Ёлкина'"}),
    ("max_sale_unit_price", {"district": "Ольхомье"}, {"listings": "district_id = 12"}),
    (
        "monthly_premiums",
        {"type_name": HOUSE},
        {"deals": f"object_id IN (SELECT id FROM listings WHERE type_id = {HOUSE_ID})"},
    ),
    (
        "pay_range",
        {"year": 2017, "month": 1},
        {"salary_postings": "year = 2017 AND month = 1"},
    ),
    ("price_history_report", {"object_id": 2}, {"listing_changes": "object_id = 2"}),
    (
        "room_area_ratio",
        {"address": "ул. Вторая, 2"},
        {"listings": "address = 'ул. Вторая, 2'"},
    ),
    ("spacious_districts", {"for_sale": True}, {"listings": "status"}),
]

# Each case is (report name, parameters, equivalent substitutions in the reference SQL).
SQL_SUBSTITUTION_CASES = [
    (
        "avg_price_change",
        {"year": 2023, "base_year": 2022},
        {"2017": "2023", "2020": "2022"},
    ),
    ("avg_rating_for_type", {"type_name": HOUSE}, {"Квартира": HOUSE}),
    ("convert_prices", {"rates": ExchangeRates(USD=50)}, {"/ 80": "/ 50"}),
    (
        "district_average",
        {"measure": "rate"},
        {"l.cost": "rate", "listings l": "listings l JOIN ratings ON object_id = l.id"},
    ),
    (
        "district_sales_yoy",
        {"base": "previous"},
        {"+ n_cur) // (2 * n_cur)": "+ n_prev) // (2 * n_prev)"},
    ),
    (
        "flat_average",
        {"measure": "rate"},
        {
            "avg(cost)": "avg(rate)",
            "FROM listings": "FROM listings l JOIN ratings ON object_id = l.id",
        },
    ),
    (
        "list_rows",
        {"table": "deals", "columns": ["cost"], "descending": False},
        {"square, cost_per_m2, ": "", " DESC": "", "listings": "deals"},
    ),
    (
        "max_area_sold_above",
        {"min_price": 3e6, "exact": True},
        {"> 10000000": "= 3000000"},
    ),
    (
        "max_flat_price_gap",
        {"with_rows": False},
        {"s.id AS deal_id, s.object_id, l.address,": "DISTINCT"},
    ),
    (
        "price_gaps",
        {"floor": None, "object_id": 1, "name_realtor": False},
        {
            "l.floor = 2": "l.id = 1",
            "JOIN realtors": "LEFT JOIN realtors",
            ", r.s_name, r.f_name, r.t_name": "",
        },
    ),
    ("monthly_payroll", {"team_goal": "no_lateness"}, {"max(overtime)": "max(late)"}),
    (
        "room_breakdown",
        {"labels": ["Кухня", "Гостиная", "Спальня", "Спальня"]},
        {"Туалет": "Спальня"},
    ),
    ("quickly_sold_flats", {"min_months": 0, "max_months": 3}, {"1 AND 4": "0 AND 3"}),
    (
        "recent_bargains",
        {"date_of": "listing", "baseline_type": HOUSE, "as_of": date(2023, 3, 31)},
        {
            "s.date": "l.date",
            "Квартира": HOUSE,
            "2023-01-02": "2022-11-01",
            "2023-05-01": "2023-02-28",
        },
    ),
    ("repeated_markdowns", {"runs": 2}, {"2022-07-01": "2023-05-01"}),
    (
        "stream_attendance_totals",
        {"schedule": Schedule(start=time(7, 30))},
        {"09:00": "07:30"},
    ),
    ("under_hours", {"forward_only": True}, {"2023-04-25": "2023-05-01"}),
    (
        "unit_price_vs_district",
        {"same_type": True},
        {
            "BY district_id": "BY district_id, type_id",
            "id, district_id,": "id, district_id + type_id AS district_id,",
        },
    ),
]


def assert_matches_statement(result_df, statement, source_dir):
    expected = fetch_sql_rows(statement, source_dir)
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(("name", "parameters", "edits"), SQL_SUBSTITUTION_CASES)
def test_parameterized_report_matches_edited_sql(
    spark, awkward, name, parameters, edits
):
    statement = load_reference_sql(QUERIES[name])
    for old, new in edits.items():
        assert old in statement
        statement = statement.replace(old, new)
    assert_matches_statement(
        QUERIES[name](spark, awkward, **parameters), statement, awkward
    )


@pytest.mark.parametrize(
    ("name", "sorted_by"),
    [
        ("list_rows", ["id"]),
        ("listing_scorecards", ["object_id"]),
        ("rating_range_per_listing", ["object_id", "criterion"]),
        ("years_by_listing_count", ["year"]),
    ],
)
def test_sorted_reports_preserve_order_across_partitions(
    spark, awkward, settings, name, sorted_by
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = fetch_sql_rows(
        f"SELECT {', '.join(sorted_by)} FROM ({load_reference_sql(QUERIES[name])})",
        awkward,
    )
    assert collect_rows(QUERIES[name](spark, awkward), *sorted_by) == expected


@pytest.mark.parametrize(
    ("prices", "expected"), [((100.0, 1000.0), (20, 50)), ((-100.0, -1000.0), (-5, -2))]
)
def test_unit_price_upper_bound_covers_all_sale_and_flat_combinations(
    spark, source, prices, expected
):
    flats = [
        {"type_id": FLAT_ID, "district_id": HOME_ID, "square": area}
        for area in (20.0, 50.0)
    ]
    deals = [{"object_id": key, "cost": price} for key, price in enumerate(prices, 1)]
    source_dir = source(
        lookups=LOOKUPS,
        listings=with_sequential_ids(*flats),
        deals=with_sequential_ids(*deals),
    )
    assert QUERIES["max_sale_unit_price"](spark, source_dir).first()[1:] == expected


def test_type_filter_applies_to_same_name_realtor_sales_in_other_district(
    spark, source
):
    source_dir = source(
        lookups=LOOKUPS,
        realtors=with_sequential_ids({"s_name": "A"}, {"s_name": "A", "f_name": ""}),
        listings=with_sequential_ids(
            {"district_id": HOME_ID, "type_id": HOUSE_ID},
            {"district_id": OTHER_ID, "type_id": FLAT_ID},
        ),
        deals=with_sequential_ids(
            {"object_id": 1, "realtor_id": 1}, {"object_id": 2, "realtor_id": 2}
        ),
    )
    assert QUERIES["sold_here_not_there"](spark, source_dir).isEmpty()
    assert collect_rows(
        QUERIES["sold_here_not_there"](spark, source_dir, type_name=HOUSE)
    ) == [("A  ",)]


def test_early_exits_count_as_lateness_when_enabled(spark, source):
    exit_times = [time(12, 50), time(13), time(17, 55)]
    badge_events = [
        {
            "realtor_id": 1,
            "action_type": 2,
            "action_time": datetime.combine(date(2023, 5, 2), exit_time),
        }
        for exit_time in exit_times
    ]
    source_dir = source(
        realtors=with_sequential_ids({"base_salary": 1000}),
        badge_events=with_sequential_ids(*badge_events),
    )

    def calculate_pay(schedule):
        return (
            QUERIES["monthly_payroll"](
                spark, source_dir, schedule=schedule, team_goal="no_lateness"
            )
            .first()
            .pay
        )

    assert calculate_pay(Schedule()) == 1000 + 1000 + 200 + 300 + 250
    assert calculate_pay(Schedule(early_exits_count=True)) == 1000 + 950 + 200 + 250


def test_pay_range_is_null_for_month_without_postings(spark, awkward):
    assert collect_rows(QUERIES["pay_range"](spark, awkward, year=1990, month=1)) == [
        (1990, 1, None, None)
    ]


def test_identical_prices_are_not_below_mean_despite_rounding_error(spark):
    listings_df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "id", "1 AS district_id", "1 AS cost", "10 AS square"
    )
    lookups_df = spark.range(1, 2).selectExpr("id", "'district' AS kind")
    assert QUERIES["below_district_unit_price"](
        spark, {"listings": listings_df, "lookups": lookups_df}
    ).isEmpty()
