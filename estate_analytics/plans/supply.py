"""Inventory reports: listing counts, locations and areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given, map_code_to_label
from estate_analytics.functions.numeric import round_to_hundredths, round_float_error
from estate_analytics.operators.joins import skew_join_listings, join_listings
from estate_analytics.operators.lookups import filter_by_lookup_names, with_lookup_names
from estate_analytics.operators.summaries import room_totals, with_areas
from estate_analytics.sources.tables import Source, open_tables
from estate_analytics.vocabulary import ROOM_COUNT_LABELS, ROOM_TYPES


def _count_listings_by(listings: DataFrame, group_col: str | Column) -> DataFrame:
    return listings.groupBy(group_col).agg(F.count("*").alias("listing_count"))


def listings_per_floor(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings by floor."""
    return _count_listings_by(open_tables(spark, source).listings, "floor")


def listings_per_district(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings by district name."""
    tables = open_tables(spark, source)
    return _count_listings_by(
        with_lookup_names(tables.listings, tables.lookups, "district"), "district"
    )


def listings_per_type(
    spark: SparkSession, source: Source, *, rooms: int = 2
) -> DataFrame:
    """Count listings with the given room count by type name."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(F.col("rooms") == rooms)
    return _count_listings_by(
        with_lookup_names(listings, tables.lookups, "type"), "type_name"
    )


def years_by_listing_count(
    spark: SparkSession, source: Source, *, low: int = 5, high: int = 10
) -> DataFrame:
    """Count listings by year, in order, flagging counts strictly between ``low`` and ``high``."""
    yearly_counts = _count_listings_by(
        open_tables(spark, source).listings, F.year("date").alias("year")
    )
    in_band = (F.col("listing_count") > low) & (F.col("listing_count") < high)
    return yearly_counts.withColumn("in_band", in_band).orderBy(
        F.asc_nulls_last("year")
    )


def room_mix(
    spark: SparkSession,
    source: Source,
    *,
    district: str = defaults.HOME_DISTRICT,
    type_name: str | None = None,
) -> DataFrame:
    """Count the one-room and two-room listings in ``district``."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(F.col("rooms").isin(*ROOM_COUNT_LABELS))
    filtered = filter_by_lookup_names(
        listings, tables.lookups, district=district, type=type_name
    )
    return _count_listings_by(
        filtered, map_code_to_label("rooms", ROOM_COUNT_LABELS).alias("label")
    )


def avg_area_per_district(
    spark: SparkSession, source: Source, *, type_name: str | None = None
) -> DataFrame:
    """Return the mean listing area by district name, rounded to two decimal places."""
    tables = open_tables(spark, source)
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    enriched = with_lookup_names(listings, tables.lookups, "district")
    return enriched.groupBy("district").agg(
        round_to_hundredths(F.avg("square")).alias("mean_area")
    )


def spacious_districts(
    spark: SparkSession,
    source: Source,
    *,
    min_mean_area: float = 65,
    type_name: str | None = None,
    for_sale: bool | None = None,
) -> DataFrame:
    """Return districts whose mean listing area exceeds ``min_mean_area``."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(equals_if_given(status=for_sale))
    filtered = filter_by_lookup_names(listings, tables.lookups, type=type_name)
    mean_areas = filtered.groupBy("district_id").agg(
        round_float_error(F.avg("square")).alias("mean_area")
    )
    districts = mean_areas.where(F.col("mean_area") > min_mean_area)
    return with_lookup_names(districts, tables.lookups, "district").select(
        "district_id", "district"
    )


def large_layouts_per_district(
    spark: SparkSession, source: Source, *, min_area: float = 40
) -> DataFrame:
    """Count listings whose total room area exceeds ``min_area``, by district name."""
    tables = open_tables(spark, source)
    large_layouts = room_totals(tables.listing_rooms).where(
        round_float_error(F.col("room_area"), 6) > min_area
    )
    listings = join_listings(large_layouts, tables.listings, "district_id")
    return _count_listings_by(
        with_lookup_names(listings, tables.lookups, "district"), "district"
    )


def room_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    object_id: int | None = None,
    labels: Sequence[str] = tuple(ROOM_TYPES.values()),
) -> DataFrame:
    """Return each room's type label and area, optionally filtered to one listing.

    ``labels`` lists the room type names in code order, starting at code 1.
    """
    tables = open_tables(spark, source)
    listings = tables.listings.where(equals_if_given(id=object_id))
    return skew_join_listings(tables.listing_rooms, listings).select(
        "object_id",
        map_code_to_label("room_type_id", dict(enumerate(labels, 1))).alias("room"),
        F.col("square").alias("area"),
    )


def room_area_ratio(
    spark: SparkSession, source: Source, *, address: str | None = None
) -> DataFrame:
    """Return each room's listing-to-room area ratio and its type's percentage of the total area."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(equals_if_given(address=address))
    return with_areas(tables.listing_rooms, listings).select(
        "object_id",
        "room_type_id",
        round_to_hundredths(F.try_divide("whole_area", "square")).alias("ratio"),
        F.try_divide(100 * F.col("type_area"), "whole_area").alias("type_share"),
    )
