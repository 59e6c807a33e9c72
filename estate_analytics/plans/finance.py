"""Financial reports: buyer costs and realtor earnings."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given
from estate_analytics.functions.dates import DateRange
from estate_analytics.functions.money import annuity_payment, commission
from estate_analytics.functions.numeric import count_distinct_below_64
from estate_analytics.functions.people import NAME_PARTS
from estate_analytics.functions.words import (
    amount_in_legacy_words,
    amount_in_words,
    round_to_roubles,
)
from estate_analytics.operators.attendance import is_entry
from estate_analytics.operators.joins import (
    skew_join_listings,
    select_with_key,
    join_realtors,
)
from estate_analytics.operators.lookups import filter_by_lookup_names
from estate_analytics.operators.summaries import deal_totals, pay_per_surname
from estate_analytics.sources.tables import Source, open_tables


class ExchangeRates(NamedTuple):
    """Roubles per unit of each currency."""

    USD: float = 80.0
    EUR: float = 90.0


DEFAULT_EXCHANGE_RATES = ExchangeRates()


def convert_prices(
    spark: SparkSession,
    source: Source,
    *,
    currencies: Sequence[str] = ("USD", "EUR"),
    rates: ExchangeRates = DEFAULT_EXCHANGE_RATES,
    object_id: int | None = None,
) -> DataFrame:
    """Convert asking prices to the given currencies. Raise ``ValueError`` if one has no rate."""
    if not currencies or not set(currencies) <= set(rates._fields):
        raise ValueError(
            f"Currencies must be among {rates._fields}, not {currencies!r}"
        )
    listings = open_tables(spark, source).listings.where(equals_if_given(id=object_id))
    amounts = {
        currency: F.col("cost") / getattr(rates, currency) for currency in currencies
    }
    return listings.withColumns(amounts).unpivot(
        "id", list(amounts), "currency", "amount"
    )


def mortgage_payments(
    spark: SparkSession,
    source: Source,
    *,
    percent: float = defaults.MORTGAGE_PERCENT,
    months: int = defaults.MORTGAGE_MONTHS,
    down_payment: float = defaults.DOWN_PAYMENT,
    object_id: int | None = None,
) -> DataFrame:
    """Compute the monthly mortgage payment for each listing.

    The payment is negative if the down payment exceeds the asking price.
    """
    listings = open_tables(spark, source).listings.where(equals_if_given(id=object_id))
    payment = annuity_payment(F.col("cost") - down_payment, percent, months)
    return listings.select("id", payment.alias("payment"))


def property_tax(
    spark: SparkSession,
    source: Source,
    *,
    percent: float = 13,
    owned_percent: float = 100,
    object_id: int | None = None,
) -> DataFrame:
    """Compute the tax on an owner's share of each listing."""
    listings = open_tables(spark, source).listings.where(equals_if_given(id=object_id))
    return listings.select(
        "id", (F.col("cost") * owned_percent / 100 * percent / 100).alias("tax")
    )


def sale_amounts_in_words(spark: SparkSession, source: Source) -> DataFrame:
    """Spell out each sale price in Russian, in both standard grammar and the legacy wording."""
    amounts = open_tables(spark, source).deals.withColumn(
        "amount", round_to_roubles(F.col("cost"))
    )
    return amounts.select(
        "id",
        amount_in_words(F.col("amount")).alias("words"),
        amount_in_legacy_words(F.col("amount")).alias("source_words"),
    )


def monthly_premiums(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2019,
    month: int = 5,
    rate: float = defaults.PREMIUM_RATE,
    limit: float = 40_000,
    type_name: str | None = None,
) -> DataFrame:
    """Return realtors whose premium on a month's sales exceeds ``limit``."""
    tables = open_tables(spark, source)
    deals = tables.during("deals", DateRange.month(year, month))
    if type_name is not None:
        deals = skew_join_listings(
            deals,
            filter_by_lookup_names(tables.listings, tables.lookups, type=type_name),
        )
    premiums = deal_totals(deals, "realtor_id").withColumn(
        "premium", F.col("revenue") * rate
    )
    above_limit = join_realtors(
        premiums.where(F.col("premium") > limit), tables.realtors, *NAME_PARTS
    )
    return above_limit.select("realtor_id", *NAME_PARTS, "premium")


def commission_pay(
    spark: SparkSession,
    source: Source,
    *,
    rate: float = defaults.COMMISSION_RATE,
    fixed: float = defaults.COMMISSION_FIXED,
    start: date = defaults.COMMISSION_START,
    end: date = defaults.COMMISSION_END,
    surname: str | None = None,
) -> DataFrame:
    """Compute commission pay per surname for a period; null for a surname with no priced sales."""
    tables = open_tables(spark, source)
    realtors = tables.realtors.where(equals_if_given(s_name=surname))
    return pay_per_surname(
        tables.during("deals", DateRange(start, end)), realtors, rate, fixed
    )


def pay_range(
    spark: SparkSession,
    source: Source,
    *,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the minimum and maximum individual salary posting per month.

    Passing both ``year`` and ``month`` always returns one row, with nulls if nothing was posted.
    """
    postings = open_tables(spark, source).salary_postings.dropna(
        subset=["year", "month"]
    )
    filtered = postings.where(equals_if_given(year=year, month=month))
    min_max_aggs = [
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ]
    if year is None or month is None:
        return filtered.groupBy("year", "month").agg(*min_max_aggs)
    period_cols = [
        F.lit(year).cast("short").alias("year"),
        F.lit(month).cast("short").alias("month"),
    ]
    return filtered.agg(*period_cols, *min_max_aggs)


def realtor_month_statement(
    spark: SparkSession, source: Source, *, year: int = 2023, month: int = 5
) -> DataFrame:
    """Return each realtor's sales, commission, premium, posted pay and days present for a month."""
    tables = open_tables(spark, source)
    period = DateRange.month(year, month)
    sales = deal_totals(tables.during("deals", period), "realtor_id")
    posted_pay = (
        tables.salary_postings.where(
            (F.col("year") == year) & (F.col("month") == month)
        )
        .groupBy("realtor_id")
        .agg(F.sum("salary").alias("posted_pay"))
    )
    day_of_month = F.day(F.col("action_time").cast("date"))
    attendance = (
        tables.during("badge_events", period)
        .where(is_entry())
        .groupBy("realtor_id")
        .agg(count_distinct_below_64(day_of_month).alias("days_present"))
    )
    statements = select_with_key(tables.realtors, "realtor_id")
    for metrics in (sales, posted_pay, attendance):
        statements = statements.join(metrics, "realtor_id", "left")
    revenue = F.col("revenue")
    return statements.fillna(0, ["deal_count", "days_present"]).select(
        "realtor_id",
        "deal_count",
        revenue,
        commission(revenue, defaults.COMMISSION_RATE, defaults.COMMISSION_FIXED).alias(
            "commission"
        ),
        (revenue * defaults.PREMIUM_RATE).alias("premium"),
        "posted_pay",
        "days_present",
    )
