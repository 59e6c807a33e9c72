"""Tests that SQL functions match the reports and per-row calls are decorrelated into joins."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from estate_analytics.plans import finance, ratings, sales
from estate_analytics.plans.sql_functions import (
    quote_listings,
    register_functions,
    run_sql,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import CRITERION_ID, LOOKUPS, frame, with_sequential_ids

EQUIVALENT_SQL_CALLS = {
    finance.convert_prices: """
        SELECT id, currency, convert_price(cost, currency) AS amount
        FROM listings LATERAL VIEW explode(array('USD', 'EUR')) AS currency""",
    finance.mortgage_payments: """
        SELECT id, mortgage_payment(cost, 4, 12, 2e5) AS payment FROM listings""",
    finance.property_tax: "SELECT id, property_tax(cost) AS tax FROM listings",
    ratings.listing_scorecards: """
        SELECT id AS object_id, criterion, mean_rate
        FROM listings, LATERAL listing_scorecard(id)""",
    sales.sale_speed: "SELECT id, message, months FROM listings, LATERAL sale_speed(id)",
    finance.pay_range: """
        SELECT DISTINCT year, month, min_salary, max_salary
        FROM salary_postings, LATERAL pay_range(month, year)""",
}


@pytest.mark.parametrize("report", EQUIVALENT_SQL_CALLS)
def test_per_row_call_matches_report_without_nested_loop_join(
    spark, awkward, settings, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sql_df = run_sql(spark, awkward, EQUIVALENT_SQL_CALLS[report])

    assert_same_rows(
        collect_rows(sql_df), collect_rows(report(spark, awkward), *sql_df.columns)
    )
    plan = sql_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_quote_listings_uses_per_listing_terms(spark, source):
    scores = [
        {"object_id": 1, "parameter_id": CRITERION_ID, "rate": rate}
        for rate in (2.0, 5.0)
    ]
    listings = with_sequential_ids({"cost": 8000.0}, {"cost": 900.0}, {})
    source_dir = source(
        lookups=LOOKUPS, listings=listings, ratings=with_sequential_ids(*scores)
    )
    schema = "id int, currency string, percent int, months int, down_payment int, owned_percent int"
    rows = (1, "USD", 12, 1, 1000, 50), (2, "EUR", 0, 3, 0, 100), (3, "USD", 1, 1, 0, 1)

    quotes = quote_listings(spark, source_dir, frame(spark, schema, *rows))

    assert_same_rows(
        collect_rows(quotes.drop("criterion")),
        [
            (1, 3.5, "USD", 100.0, 7070.0, 520.0),
            (2, None, "EUR", 10.0, 300.0, 117.0),
            (3, None, "USD", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "call",
    [
        "convert_price(cost, 'usd')",
        "convert_price(1, NULL)",
        "mortgage_payment(1, 4, 0, 0)",
    ],
)
def test_unknown_currency_or_zero_month_term_raises(spark, source, call):
    register_functions(
        spark,
        source(listings=with_sequential_ids({})),
        rates=finance.ExchangeRates(USD=2),
    )
    assert collect_rows(spark.sql("SELECT convert_price(5, 'USD')")) == [(2.5,)]
    with pytest.raises(SparkRuntimeException, match="no rate|one month"):
        spark.sql(f"SELECT {call} FROM listings").collect()
