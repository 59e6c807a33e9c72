"""Listing search and export queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given
from estate_analytics.functions.money import annuity_payment, unit_price
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    left_join_summaries,
    join_listings,
)
from estate_analytics.operators.lookups import filter_by_lookup_names, with_lookup_names
from estate_analytics.operators.ordering import number_rows
from estate_analytics.operators.summaries import (
    filter_below_district_mean,
    rating_totals,
    room_totals,
)
from estate_analytics.sources.tables import Source, open_tables
from estate_analytics.vocabulary import FLAT, HOUSE


def active_listings_on_floor(
    spark: SparkSession, source: Source, *, floor: int = 2, material: str | None = None
) -> DataFrame:
    """Return active listings on the given floor, with their district names."""
    tables = open_tables(spark, source)
    active_listings = tables.listings.where(F.col("status") & (F.col("floor") == floor))
    filtered = filter_by_lookup_names(
        active_listings, tables.lookups, material=material
    )
    enriched = with_lookup_names(filtered, tables.lookups, "district")
    return enriched.select("id", "address", "description", "date", "district")


def large_flats_in_district(
    spark: SparkSession,
    source: Source,
    *,
    district: str = defaults.HOME_DISTRICT,
    min_area: float = 30,
) -> DataFrame:
    """Return flats in ``district`` that are larger than ``min_area``."""
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(
        tables.listings, tables.lookups, district=district, type=FLAT
    )
    return flats.where(F.col("square") > min_area).select(
        "id", "address", "description"
    )


def houses_by_rooms(
    spark: SparkSession,
    source: Source,
    *,
    district: str = defaults.HOME_DISTRICT,
    min_rooms: int = 2,
) -> DataFrame:
    """Return houses in ``district`` with more than ``min_rooms`` rooms."""
    tables = open_tables(spark, source)
    houses = filter_by_lookup_names(
        tables.listings, tables.lookups, district=district, type=HOUSE
    )
    return houses.where(F.col("rooms") > min_rooms).select(
        "id", "address", "floor", "rooms"
    )


def cheap_flats(
    spark: SparkSession,
    source: Source,
    *,
    material: str = defaults.MATERIAL,
    floor: int = 2,
    max_cost: float = 2_000_000,
) -> DataFrame:
    """Return flats with the given material and floor, and an asking price below ``max_cost``."""
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(
        tables.listings, tables.lookups, type=FLAT, material=material
    )
    filtered = flats.where((F.col("floor") == floor) & (F.col("cost") < max_cost))
    return filtered.select("id", "address", "description", "rooms")


def flats_sold_above(
    spark: SparkSession,
    source: Source,
    *,
    surname: str = defaults.SURNAME,
    min_price: float = 2_000_000,
) -> DataFrame:
    """Return distinct flats sold above ``min_price`` by realtors with the given surname."""
    tables = open_tables(spark, source)
    realtor_ids = select_with_key(
        tables.realtors.where(equals_if_given(s_name=surname)), "realtor_id"
    )
    deals = skew_join(
        tables.deals.where(F.col("cost") > min_price),
        realtor_ids,
        ["realtor_id"],
        "inner",
    )
    flats = filter_by_lookup_names(tables.listings, tables.lookups, type=FLAT)
    sold_flats = join_listings(
        deals.select("object_id").distinct(), flats, "address", "floor", "rooms"
    )
    return sold_flats.drop("object_id").distinct()


def listings_rated_on(
    spark: SparkSession,
    source: Source,
    *,
    criterion: str = defaults.CRITERION,
    rooms: int = 2,
) -> DataFrame:
    """Return distinct listings with the given room count that have a rating for ``criterion``."""
    tables = open_tables(spark, source)
    ratings = filter_by_lookup_names(
        tables.ratings, tables.lookups, criterion=criterion
    )
    listings = tables.listings.where(F.col("rooms") == rooms)
    rated_listings = join_listings(
        ratings.select("object_id").distinct(),
        listings,
        "address",
        "district_id",
        "type_id",
    )
    enriched = with_lookup_names(rated_listings, tables.lookups, "district", "type")
    return enriched.select("address", "district", "type_name").distinct()


def listings_in_unit_price_band(
    spark: SparkSession,
    source: Source,
    *,
    low: float = 100_000,
    high: float = 500_000,
    type_name: str = FLAT,
) -> DataFrame:
    """Return listings of the given type with an asking price per square metre in [low, high]."""
    tables = open_tables(spark, source)
    listings_in_range = tables.listings.where(unit_price().between(low, high))
    filtered = filter_by_lookup_names(listings_in_range, tables.lookups, type=type_name)
    enriched = with_lookup_names(filtered, tables.lookups, "district")
    return enriched.select("id", "address", "district", "rooms")


def buyer_shortlist(
    spark: SparkSession,
    source: Source,
    *,
    min_mean_rate: float = defaults.GOOD_MEAN_RATE,
    percent: float = defaults.MORTGAGE_PERCENT,
    months: int = defaults.MORTGAGE_MONTHS,
    down_payment: float = defaults.DOWN_PAYMENT,
) -> DataFrame:
    """Return active, well-rated flats below their district's mean price per square metre.

    Each row includes the monthly mortgage payment. Unrated flats and flats with any rating below
    ``defaults.MIN_SELLABLE_RATE`` are excluded.
    """
    tables = open_tables(spark, source)
    valid_listings = tables.listings.where((F.col("cost") > 0) & (F.col("square") > 0))
    flats = filter_by_lookup_names(valid_listings, tables.lookups, type=FLAT)
    below_mean_flats = filter_below_district_mean(
        flats.where("status"), flats, tables.lookups
    )
    well_rated = rating_totals(tables.ratings).where(
        (F.col("mean_rate") > min_mean_rate)
        & (F.col("lowest_rate") >= defaults.MIN_SELLABLE_RATE)
    )
    return below_mean_flats.join(well_rated, F.col("id") == F.col("object_id")).select(
        "id",
        "district_id",
        "address",
        "unit_price",
        "district_mean",
        "mean_rate",
        annuity_payment(F.col("cost") - down_payment, percent, months).alias("payment"),
    )


def listing_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalise each listing into one row with lookup names, ratings, room area and last sale."""
    tables = open_tables(spark, source)
    sale_stats = tables.deals.groupBy("object_id").agg(
        F.count("*").alias("deal_count"),
        F.max(F.when(F.col("date").isNotNull(), F.struct("date", "id", "cost"))).alias(
            "last_sale"
        ),
    )
    profiles = left_join_summaries(
        tables.listings,
        rating_totals(tables.ratings),
        room_totals(tables.listing_rooms),
        sale_stats,
    )
    enriched = with_lookup_names(
        profiles, tables.lookups, "district", "type", "material", how="left"
    )
    return enriched.fillna(0, ["rating_count", "deal_count"]).select(
        "id",
        "district",
        "type_name",
        "material",
        "rating_count",
        "mean_rate",
        "room_area",
        "deal_count",
        F.col("last_sale.date").alias("last_sale_date"),
        F.col("last_sale.cost").alias("last_sale_price"),
    )


def list_rows(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "listings",
    columns: Sequence[str] = ("cost", "square", "cost_per_m2"),
    descending: bool = True,
) -> DataFrame:
    """Return ``id`` and ``columns`` with 1-based row numbers by ``id``, descending by default."""
    df = open_tables(spark, source).table(table).select("id", *columns)
    return number_rows(df, [F.desc("id") if descending else F.asc("id")], "row_no")
