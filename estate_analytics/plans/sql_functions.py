"""Spark SQL UDFs for the agency's calculations, accepting per-row arguments.

The functions are defined in SQL, so Spark inlines and optimises them with the calling query and no
Python code runs. A table function called per row with ``LATERAL`` is planned as a single join. Each
table function reads a view pre-aggregated by its arguments, so hot keys do not cause join skew.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.lookups import with_lookup_names
from estate_analytics.plans.finance import DEFAULT_EXCHANGE_RATES, ExchangeRates
from estate_analytics.plans.sales import sale_speed
from estate_analytics.sources.schemas import STATE_TABLES
from estate_analytics.sources.tables import Source, Tables, open_tables

CONVERT_PRICE = """
convert_price(price DOUBLE, currency STRING) RETURNS DOUBLE
COMMENT 'A price in another currency. A code without a rate is an error.'
RETURN CASE currency {cases}
  ELSE raise_error(concat('There is no rate for the currency ', coalesce(currency, 'NULL'))) END
"""
MORTGAGE_PAYMENT = """
mortgage_payment(price DOUBLE, annual_percent DOUBLE, term_months INT, down_payment DOUBLE)
RETURNS DOUBLE
COMMENT 'The equal monthly payment that repays the rest of a price with interest.'
RETURN CASE
  WHEN term_months < 1 THEN raise_error('A loan runs for at least one month')
  WHEN annual_percent = 0 THEN (price - down_payment) / term_months
  ELSE (price - down_payment) * (annual_percent / 1200)
       / (1 - power(1 + annual_percent / 1200, -term_months)) END
"""
PROPERTY_TAX = """
property_tax(price DOUBLE, tax_percent DOUBLE DEFAULT 13, owned_percent DOUBLE DEFAULT 100)
RETURNS DOUBLE
COMMENT 'The tax on a share of a property.'
RETURN price * owned_percent / 100 * tax_percent / 100
"""
LISTING_SCORECARD = """
listing_scorecard(listing BIGINT) RETURNS TABLE (criterion STRING, mean_rate DOUBLE)
COMMENT 'The mean rating of a listing under each criterion name that it has been rated on.'
RETURN SELECT criterion, mean_rate FROM listing_scorecards WHERE object_id = listing
"""
MONTHLY_PAY_RANGE = """
pay_range(pay_month INT, pay_year INT) RETURNS TABLE (min_salary DOUBLE, max_salary DOUBLE)
COMMENT 'The lowest and the highest pay posted for a month; no row without any.'
RETURN SELECT min_salary, max_salary FROM pay_ranges WHERE month = pay_month AND year = pay_year
"""
SALE_SPEED = """
sale_speed(listing BIGINT) RETURNS TABLE (message STRING, months INT)
COMMENT 'How fast a listing was first sold; nulls if it never was.'
RETURN SELECT message, months FROM sale_speeds WHERE id = listing
"""

# Temporary views and functions are session-scoped, so a query must be analysed before another
# thread replaces them.
_REGISTRATION_LOCK = Lock()


def _build_scorecards(spark: SparkSession, tables: Tables) -> DataFrame:
    ratings = with_lookup_names(tables.ratings, tables.lookups, "criterion")
    return ratings.groupBy("object_id", "criterion").agg(
        F.avg("rate").alias("mean_rate")
    )


def _build_pay_ranges(spark: SparkSession, tables: Tables) -> DataFrame:
    period_cols = [F.col(name).cast("int").alias(name) for name in ("month", "year")]
    return tables.salary_postings.groupBy(*period_cols).agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")
    )


# Each entry is (function definition, backing view name, view builder, required tables).
TABLE_FUNCTIONS: list[
    tuple[str, str, Callable[[SparkSession, Tables], DataFrame], list[str]]
] = [
    (
        LISTING_SCORECARD,
        "listing_scorecards",
        _build_scorecards,
        ["ratings", "lookups"],
    ),
    (MONTHLY_PAY_RANGE, "pay_ranges", _build_pay_ranges, ["salary_postings"]),
    (SALE_SPEED, "sale_speeds", sale_speed, ["listings", "deals"]),
]


def register_functions(
    spark: SparkSession,
    source: Source,
    *,
    rates: ExchangeRates = DEFAULT_EXCHANGE_RATES,
) -> None:
    """Register the SQL functions and expose the source's state tables as views of the same name.

    All functions and views are temporary and replace earlier registrations. A table function is
    skipped if any of its required tables is missing from the source.
    """
    tables = open_tables(spark, source)
    cases = [
        f"WHEN '{code}' THEN price / {float(rate)}D"
        for code, rate in rates._asdict().items()
    ]
    definitions = [
        CONVERT_PRICE.format(cases=" ".join(cases)),
        MORTGAGE_PAYMENT,
        PROPERTY_TAX,
    ]
    for name in filter(tables.has, STATE_TABLES):
        tables.table(name).createOrReplaceTempView(name)
    for definition, view_name, build_view, required_tables in TABLE_FUNCTIONS:
        if all(map(tables.has, required_tables)):
            build_view(spark, tables).createOrReplaceTempView(view_name)
            definitions.append(definition)
        else:
            spark.catalog.dropTempView(view_name)
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_sql(
    spark: SparkSession, source: Source, statement: str, **dataframes: DataFrame
) -> DataFrame:
    """Register the source's tables and the SQL functions, then run ``statement``.

    A ``{name}`` placeholder refers to the DataFrame passed as that keyword argument.
    """
    with _REGISTRATION_LOCK:
        register_functions(spark, source)
        return spark.sql(statement, **dataframes)


LISTING_QUOTES_SQL = """
SELECT terms.id, card.criterion, card.mean_rate, terms.currency,
       convert_price(listing.cost, terms.currency) AS amount,
       mortgage_payment(listing.cost, terms.percent, terms.months, terms.down_payment) AS payment,
       property_tax(listing.cost, owned_percent => terms.owned_percent) AS tax
FROM {terms} terms
JOIN listings listing ON listing.id = terms.id
LEFT JOIN LATERAL listing_scorecard(terms.id) card
"""


def quote_listings(spark: SparkSession, source: Source, terms: DataFrame) -> DataFrame:
    """Return quotes using per-listing terms, with one row per rated criterion.

    ``terms`` contains the listing ``id``, the target ``currency``, the mortgage's annual
    ``percent``, ``months`` and ``down_payment``, and the taxable ``owned_percent``. An unrated
    listing produces one row with a null criterion.
    """
    return run_sql(spark, source, LISTING_QUOTES_SQL, terms=terms)
