"""Listing rating reports. Ratings are weighted equally, and out-of-range scores are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given, first_matching_label
from estate_analytics.operators.joins import skew_join, join_listings, join_realtors
from estate_analytics.operators.lookups import filter_by_lookup_names, with_lookup_names
from estate_analytics.operators.summaries import pooled_mean_rate, rating_totals, summed
from estate_analytics.sources.tables import Source, Tables, open_tables
from estate_analytics.vocabulary import FAILING_INDEX, FAILING_LABEL, FLAT, GRADES


def _rating_totals_for_criterion(
    criterion: str, type_name: str, tables: Tables
) -> DataFrame:
    """Return the rating totals on one criterion for each listing of the given type."""
    ratings = filter_by_lookup_names(
        tables.ratings, tables.lookups, criterion=criterion
    )
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    return join_listings(
        rating_totals(ratings.where(F.col("rate").isNotNull())), listings
    )


def _rating_stats_by_criterion(
    tables: Tables, listings: DataFrame, *columns: str
) -> DataFrame:
    """Return the mean, maximum and minimum rating per listing and criterion name."""
    rating_stats = (
        with_lookup_names(tables.ratings, tables.lookups, "criterion")
        .groupBy("object_id", "criterion")
        .agg(
            F.avg("rate").alias("mean_rate"),
            F.max("rate").alias("max_rate"),
            F.min("rate").alias("min_rate"),
        )
    )
    return join_listings(rating_stats, listings, *columns)


def avg_rating_for_type(
    spark: SparkSession,
    source: Source,
    *,
    criterion: str = defaults.CRITERION,
    type_name: str = FLAT,
) -> DataFrame:
    """Return the mean rating on one criterion for listings of the given type."""
    return _rating_totals_for_criterion(
        criterion, type_name, open_tables(spark, source)
    ).agg(pooled_mean_rate())


def avg_rating_sold_by(
    spark: SparkSession,
    source: Source,
    *,
    first_name: str | None = None,
    criterion: str = defaults.CRITERION,
    type_name: str = FLAT,
) -> DataFrame:
    """Return the mean rating of sold listings on one criterion, per realtor first name.

    A rating counts once per sale of its listing. Sales are joined to pre-aggregated listing totals,
    so sale-rating pairs are counted without a many-to-many join.
    """
    tables = open_tables(spark, source)
    rated_deals = skew_join(
        tables.deals,
        _rating_totals_for_criterion(criterion, type_name, tables),
        ["object_id"],
        "inner",
    )
    realtor_totals = rated_deals.groupBy("realtor_id").agg(
        summed("rating_count"), summed("rate_sum")
    )
    realtors = tables.realtors.where(
        F.col("f_name").isNotNull() & equals_if_given(f_name=first_name)
    )
    return (
        join_realtors(realtor_totals, realtors, "f_name")
        .groupBy("f_name")
        .agg(F.sum("rating_count").alias("pair_count"), pooled_mean_rate())
    )


def avg_rating_per_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean of all ratings per district name."""
    tables = open_tables(spark, source)
    listing_ratings = join_listings(
        rating_totals(tables.ratings), tables.listings, "district_id"
    )
    return (
        with_lookup_names(listing_ratings, tables.lookups, "district")
        .groupBy("district")
        .agg(pooled_mean_rate())
    )


def well_rated_flats(
    spark: SparkSession,
    source: Source,
    *,
    min_mean_rate: float = defaults.GOOD_MEAN_RATE,
) -> DataFrame:
    """Return addresses of flats whose mean rating exceeds ``min_mean_rate``.

    Ratings of flats at the same address are aggregated together.
    """
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(tables.listings, tables.lookups, type=FLAT)
    flat_ratings = join_listings(
        rating_totals(tables.ratings), flats, "district_id", "address"
    )
    return (
        with_lookup_names(flat_ratings, tables.lookups, "district")
        .groupBy("district", "address")
        .agg(pooled_mean_rate())
        .where(F.col("mean_rate") > min_mean_rate)
    )


def listing_scorecards(
    spark: SparkSession, source: Source, *, object_id: int | None = None
) -> DataFrame:
    """Return the mean rating per criterion for each listing, or a single one, sorted by listing."""
    tables = open_tables(spark, source)
    rating_stats = _rating_stats_by_criterion(
        tables, tables.listings.where(equals_if_given(id=object_id))
    )
    return rating_stats.select("object_id", "criterion", "mean_rate").orderBy(
        "object_id"
    )


def rating_range_per_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum and minimum rating per listing and criterion, sorted by those keys."""
    tables = open_tables(spark, source)
    rating_stats = _rating_stats_by_criterion(
        tables, tables.listings, "district_id", "address"
    )
    return (
        with_lookup_names(rating_stats, tables.lookups, "district")
        .select("object_id", "district", "address", "criterion", "max_rate", "min_rate")
        .orderBy("object_id", F.asc_nulls_last("criterion"))
    )


def rating_grades(
    spark: SparkSession, source: Source, *, object_id: int | None = None
) -> DataFrame:
    """Return a grade index and label per criterion for each listing, or a single one."""
    tables = open_tables(spark, source)
    mean_rate = F.col("mean_rate")
    index_conditions = {index: mean_rate >= threshold for threshold, index, _ in GRADES}
    label_conditions = {label: mean_rate >= threshold for threshold, _, label in GRADES}
    return _rating_stats_by_criterion(
        tables, tables.listings.where(equals_if_given(id=object_id))
    ).select(
        "object_id",
        "criterion",
        first_matching_label(index_conditions, FAILING_INDEX).alias("grade"),
        first_matching_label(label_conditions, FAILING_LABEL).alias("verdict"),
    )
