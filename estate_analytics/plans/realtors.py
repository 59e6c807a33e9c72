"""Realtor sales reports: volume, revenue and district coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given
from estate_analytics.functions.dates import DateRange
from estate_analytics.functions.people import NAME_PARTS, full_name, name_with_initials
from estate_analytics.operators.joins import skew_join_listings, join_realtors
from estate_analytics.operators.lookups import (
    filter_known_lookup,
    filter_by_lookup_names,
    with_lookup_names,
)
from estate_analytics.operators.summaries import deal_totals, summed
from estate_analytics.sources.tables import Source, open_tables
from estate_analytics.vocabulary import APARTMENTS, FLAT


def _deal_totals_by_realtor(listings: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate the deals for the given listings by realtor."""
    return deal_totals(skew_join_listings(deals, listings), "realtor_id")


def realtors_who_sold(
    spark: SparkSession, source: Source, *, rooms: int = 2
) -> DataFrame:
    """Return the distinct names of realtors who sold a listing with the given room count."""
    tables = open_tables(spark, source)
    totals = _deal_totals_by_realtor(
        tables.listings.where(F.col("rooms") == rooms), tables.deals
    )
    return (
        join_realtors(totals, tables.realtors, *NAME_PARTS)
        .select(*NAME_PARTS)
        .distinct()
    )


def max_sale_by_realtor(
    spark: SparkSession, source: Source, *, surname: str | None = None
) -> DataFrame:
    """Return the maximum sale price per realtor surname, optionally filtered to ``surname``."""
    tables = open_tables(spark, source)
    realtors = tables.realtors.where(
        F.col("s_name").isNotNull() & equals_if_given(s_name=surname)
    )
    totals = join_realtors(deal_totals(tables.deals, "realtor_id"), realtors, "s_name")
    return totals.groupBy("s_name").agg(F.max("max_price").alias("max_price"))


def count_sales_by(
    spark: SparkSession, source: Source, *, first_name: str | None = None
) -> DataFrame:
    """Count sales of known listings per realtor first name, optionally filtered to one name."""
    tables = open_tables(spark, source)
    realtors = tables.realtors.where(
        F.col("f_name").isNotNull() & equals_if_given(f_name=first_name)
    )
    totals = join_realtors(
        _deal_totals_by_realtor(tables.listings, tables.deals), realtors, "f_name"
    )
    return totals.groupBy("f_name").agg(summed("deal_count"))


def flat_sales_per_realtor(spark: SparkSession, source: Source) -> DataFrame:
    """Count flat sales per realtor."""
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(tables.listings, tables.lookups, type=FLAT)
    totals = join_realtors(
        _deal_totals_by_realtor(flats, tables.deals), tables.realtors, "f_name"
    )
    return totals.select("realtor_id", "f_name", "deal_count")


def apartment_revenue_per_realtor(
    spark: SparkSession,
    source: Source,
    *,
    after: date = date(2010, 9, 20),
    before: date = date(2018, 9, 20),
) -> DataFrame:
    """Return each realtor's revenue from apartments sold between two dates (exclusive)."""
    tables = open_tables(spark, source)
    apartments = filter_by_lookup_names(
        tables.listings, tables.lookups, type=APARTMENTS
    )
    deals = tables.during("deals", DateRange.strictly_between(after, before))
    totals = join_realtors(
        _deal_totals_by_realtor(apartments, deals), tables.realtors, *NAME_PARTS
    )
    return totals.select("realtor_id", *NAME_PARTS, F.col("revenue").alias("total"))


def low_volume_realtors(
    spark: SparkSession, source: Source, *, limit: int = 120
) -> DataFrame:
    """Return realtors with at least one sale but fewer than ``limit``, grouped by full name."""
    tables = open_tables(spark, source)
    totals = join_realtors(
        deal_totals(tables.deals, "realtor_id"), tables.realtors, *NAME_PARTS
    )
    return (
        totals.groupBy(*NAME_PARTS)
        .agg(summed("deal_count"))
        .where(F.col("deal_count") < limit)
    )


def idle_realtors(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.AS_OF,
    ignore_unassigned: bool = False,
) -> DataFrame:
    """Return realtors with no sales in the calendar year of ``as_of``.

    A sale with a null ``realtor_id`` could belong to any realtor, so it makes the result empty
    unless ``ignore_unassigned`` is set. This matches SQL ``NOT IN`` semantics, but Spark can only
    execute ``NOT IN`` by broadcasting all the active realtor IDs.
    """
    tables = open_tables(spark, source)
    deals = tables.during("deals", DateRange.year(as_of.year))
    active_ids = deals.select(F.col("realtor_id").alias("id")).distinct()
    inactive_realtors = tables.realtors.join(active_ids, "id", "left_anti").select(
        "id", *NAME_PARTS
    )
    if ignore_unassigned:
        return inactive_realtors
    return inactive_realtors.where(~deals.where(F.col("realtor_id").isNull()).exists())


def productive_years(
    spark: SparkSession, source: Source, *, name: str | None = None, min_sales: int = 2
) -> DataFrame:
    """Return the years with more than ``min_sales`` sales for each realtor full name.

    Realtors with a null name part are excluded. Pass ``name`` to filter to one full name.
    """
    tables = open_tables(spark, source)
    realtors = tables.realtors.dropna(subset=NAME_PARTS).withColumn("name", full_name())
    yearly_totals = deal_totals(
        tables.deals, "realtor_id", F.year("date").alias("year")
    )
    return (
        join_realtors(
            yearly_totals, realtors.where(equals_if_given(name=name)), *NAME_PARTS
        )
        .groupBy(*NAME_PARTS, "year")
        .agg(summed("deal_count"))
        .where(F.col("deal_count") > min_sales)
    )


def multi_district_realtors(
    spark: SparkSession,
    source: Source,
    *,
    min_districts: int = 2,
    type_name: str | None = None,
) -> DataFrame:
    """Return distinct short names of realtors who sold in more than ``min_districts`` districts."""
    tables = open_tables(spark, source)
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    known_district_listings = filter_known_lookup(listings, tables.lookups, "district")
    district_counts = (
        skew_join_listings(tables.deals, known_district_listings, "district_id")
        .groupBy("realtor_id")
        .agg(F.count_distinct("district_id").alias("districts"))
        .where(F.col("districts") > min_districts)
    )
    realtors = join_realtors(district_counts, tables.realtors, *NAME_PARTS)
    return realtors.select(name_with_initials().alias("name")).distinct()


def sold_here_not_there(
    spark: SparkSession,
    source: Source,
    *,
    here: str = defaults.HOME_DISTRICT,
    there: str = defaults.OTHER_DISTRICT,
    type_name: str | None = None,
) -> DataFrame:
    """Return the full names of realtors with sales in district ``here`` but none in ``there``.

    Realtors who share a full name are grouped together.
    """
    tables = open_tables(spark, source)
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    flagged_listings = (
        with_lookup_names(listings, tables.lookups, "district")
        .where(F.col("district").isin(here, there))
        .withColumn("is_there", F.col("district") == there)
    )
    has_excluded_sale = F.bool_or("is_there").alias("is_there")
    realtor_flags = (
        skew_join_listings(tables.deals, flagged_listings, "is_there")
        .groupBy("realtor_id")
        .agg(has_excluded_sale)
    )
    return (
        join_realtors(realtor_flags, tables.realtors, *NAME_PARTS)
        .groupBy(full_name().alias("name"))
        .agg(has_excluded_sale)
        .where(~F.col("is_there"))
        .select("name")
    )
