"""Aggregate fact tables to one row per listing, realtor or district.

Reports aggregate before joining. Each task then shuffles a single row for a hot listing or realtor,
however many fact rows it has, and joins between fact tables never fan out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.money import commission, unit_price
from estate_analytics.functions.numeric import add_present, below_mean, stable_mean
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_few_rows,
    broadcast_if_small,
    find_hot_keys,
    select_with_key,
    prefilter_by_batch_keys,
    join_listings,
)
from estate_analytics.operators.lookups import filter_known_lookup


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count``, ``rate_sum``, ``lowest_rate`` and ``mean_rate`` per ``object_id``."""
    listing_ratings = ratings.where(F.col("object_id").isNotNull())
    totals = listing_ratings.groupBy("object_id").agg(
        F.count("rate").alias("rating_count"),
        F.sum("rate").alias("rate_sum"),
        F.min("rate").alias("lowest_rate"),
    )
    return totals.withColumn("mean_rate", F.try_divide("rate_sum", "rating_count"))


def pooled_mean_rate() -> Column:
    """Aggregate ``rating_totals`` rows into a mean that weights every rating equally."""
    return F.try_divide(F.sum("rate_sum"), F.sum("rating_count")).alias("mean_rate")


def deal_totals(deals: DataFrame, *group_by: str | Column) -> DataFrame:
    """Compute the deal count, priced deal count, revenue and price range per group."""
    return deals.groupBy(*group_by).agg(
        F.count("*").alias("deal_count"),
        F.count("cost").alias("priced_count"),
        F.sum("cost").alias("revenue"),
        F.min("cost").alias("min_price"),
        F.max("cost").alias("max_price"),
    )


def summed(name: str) -> Column:
    """Sum a column and keep its name, for rolling up totals."""
    return F.sum(name).alias(name)


def add_stored_totals(
    totals: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the stored totals with matching keys to a batch's totals."""
    metric_columns = [name for name in totals.columns if name not in key_columns]
    for name in key_columns:
        stored = prefilter_by_batch_keys(totals, stored, name)
    previous_totals = stored.select(
        *key_columns, F.struct(*metric_columns).alias("_stored")
    )
    sums = [
        add_present(F.col(name), F.col("_stored")[name]).alias(name)
        for name in metric_columns
    ]
    return totals.join(previous_totals, list(key_columns), "left").select(
        *key_columns, *sums
    )


def room_totals(rooms: DataFrame) -> DataFrame:
    """Compute the total ``room_area`` per ``object_id``."""
    listing_rooms = rooms.where(F.col("object_id").isNotNull())
    return listing_rooms.groupBy("object_id").agg(F.sum("square").alias("room_area"))


def with_areas(rooms: DataFrame, listings: DataFrame) -> DataFrame:
    """Join rooms to their listing's ``whole_area`` and its total ``type_area`` for the room type.

    The join and the window share one shuffle. Hot listings, which have too many rooms for a window,
    get their totals from an aggregation instead.
    """
    room_type_key = ["object_id", "room_type_id"]
    is_hot = find_hot_keys(rooms, ["object_id"])
    regular_rooms = rooms if is_hot is None else rooms.where(~is_hot)
    joined = join_listings(regular_rooms, listings, whole_area="square")
    regular_with_areas = joined.withColumn(
        "type_area", F.sum("square").over(Window.partitionBy(*room_type_key))
    )
    if is_hot is None:
        return regular_with_areas
    hot_rooms = rooms.where(is_hot)
    hot_totals = hot_rooms.groupBy(*room_type_key).agg(
        F.sum("square").alias("type_area")
    )
    hot_areas = broadcast_if_few_rows(
        join_listings(hot_totals, listings, whole_area="square")
    )
    return regular_with_areas.unionByName(
        skew_join(hot_rooms, hot_areas, room_type_key, "inner", nulls_match=True)
    )


def mean_unit_prices(
    listings: DataFrame, group_by: Sequence[str] = ("district_id",)
) -> DataFrame:
    """Compute ``district_mean``, the mean asking price per square metre, by district by default."""
    with_unit_price = listings.dropna(subset=list(group_by)).withColumn(
        "unit_price", unit_price()
    )
    return with_unit_price.groupBy(*group_by).agg(
        stable_mean("unit_price").alias("district_mean")
    )


def filter_below_district_mean(
    candidates: DataFrame, comparables: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return candidates below the mean unit price of the comparables in the same known district.

    Adds ``unit_price`` and ``district_mean``. There is at most one mean per lookup row, so the
    means can be broadcast to avoid shuffling listings by district.
    """
    means = filter_known_lookup(mean_unit_prices(comparables), lookups, "district")
    with_unit_price = candidates.withColumn("unit_price", unit_price())
    joined = skew_join(
        with_unit_price, broadcast_if_small(means, lookups), ["district_id"], "inner"
    )
    return joined.where(below_mean("unit_price", "district_mean"))


def pay_per_surname(
    deals: DataFrame, realtors: DataFrame, rate: float, fixed_fee: float
) -> DataFrame:
    """Compute the commission ``pay`` on the combined deals of all realtors with each surname."""
    surnames = select_with_key(realtors, "realtor_id", "s_name").dropna(subset="s_name")
    revenues = surnames.join(deal_totals(deals, "realtor_id"), "realtor_id", "left")
    return revenues.groupBy("s_name").agg(
        commission(F.sum("revenue"), rate, fixed_fee).alias("pay")
    )
