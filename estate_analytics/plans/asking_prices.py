"""Asking price reports: price levels, district comparisons, and changes over time."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults, vocabulary
from estate_analytics.functions.conditions import equals_if_given, first_matching_label
from estate_analytics.functions.dates import subtract_months
from estate_analytics.functions.money import unit_price
from estate_analytics.functions.numeric import above_mean, round_to_hundredths
from estate_analytics.operators.feeds import (
    DELETE,
    INSERT,
    UPDATE,
    deduplicate_changes,
    op_is,
)
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_few_rows,
    join_listings,
)
from estate_analytics.operators.lookups import (
    filter_known_lookup,
    filter_by_lookup_names,
    with_lookup_names,
)
from estate_analytics.operators.pricing import capture_price_history, compound_markdowns
from estate_analytics.operators.summaries import (
    filter_below_district_mean,
    mean_unit_prices,
    pooled_mean_rate,
    rating_totals,
)
from estate_analytics.sources.tables import Source, Tables, open_tables
from estate_analytics.vocabulary import APARTMENTS, FLAT, HOUSE

Measure = Literal["cost", "rate"]

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _mean_by_group(
    measure: Measure, listings: DataFrame, tables: Tables, *group_cols: str
) -> DataFrame:
    if measure == "cost":
        return listings.groupBy(*group_cols).agg(F.avg("cost").alias("mean_price"))
    if measure == "rate":
        listing_ratings = join_listings(
            rating_totals(tables.ratings), listings, *group_cols
        )
        return listing_ratings.groupBy(*group_cols).agg(pooled_mean_rate())
    raise ValueError(f"The measure is 'cost' or 'rate', not {measure!r}")


def avg_house_price(
    spark: SparkSession, source: Source, *, rooms: int = 2, area: float = 30
) -> DataFrame:
    """Return the mean asking price of houses with exactly the given room count and area."""
    tables = open_tables(spark, source)
    matching_listings = tables.listings.where(
        (F.col("rooms") == rooms) & (F.col("square") == area)
    )
    return _mean_by_group(
        "cost",
        filter_by_lookup_names(matching_listings, tables.lookups, type=HOUSE),
        tables,
    )


def district_average(
    spark: SparkSession,
    source: Source,
    *,
    district: str | None = None,
    measure: Measure = "cost",
) -> DataFrame:
    """Return the mean asking price or rating per district name, optionally for one district."""
    tables = open_tables(spark, source)
    with_district = with_lookup_names(tables.listings, tables.lookups, "district")
    filtered = with_district.where(
        F.col("district").isNotNull() & equals_if_given(district=district)
    )
    return _mean_by_group(measure, filtered, tables, "district")


def flat_average(
    spark: SparkSession,
    source: Source,
    *,
    material: str = defaults.MATERIAL,
    rooms: int = 2,
    measure: Measure = "cost",
) -> DataFrame:
    """Return the mean asking price or rating of flats with the given material and room count."""
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(
        tables.listings, tables.lookups, type=FLAT, material=material
    )
    return _mean_by_group(measure, flats.where(F.col("rooms") == rooms), tables)


def avg_price_per_material(
    spark: SparkSession, source: Source, *, floor: int = 2
) -> DataFrame:
    """Return the mean asking price per material name on one floor, rounded to two decimals."""
    tables = open_tables(spark, source)
    with_material = with_lookup_names(
        tables.listings.where(F.col("floor") == floor), tables.lookups, "material"
    )
    return with_material.groupBy("material").agg(
        F.round(F.avg("cost"), 2).alias("mean_price")
    )


def avg_price_per_type(
    spark: SparkSession, source: Source, *, min_area: float = 30, max_area: float = 50
) -> DataFrame:
    """Return the mean asking price per type name, for areas strictly between the two bounds."""
    tables = open_tables(spark, source)
    in_area_range = tables.listings.where(
        (F.col("square") > min_area) & (F.col("square") < max_area)
    )
    return _mean_by_group(
        "cost",
        with_lookup_names(in_area_range, tables.lookups, "type"),
        tables,
        "type_name",
    )


def max_flat_price_per_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest asking price of a flat per district name."""
    tables = open_tables(spark, source)
    flats = filter_by_lookup_names(tables.listings, tables.lookups, type=FLAT)
    with_district = with_lookup_names(flats, tables.lookups, "district")
    return with_district.groupBy("district").agg(F.max("cost").alias("max_price"))


def apartment_value_per_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total asking price of apartments per district name."""
    tables = open_tables(spark, source)
    apartments = filter_by_lookup_names(
        tables.listings, tables.lookups, type=APARTMENTS
    )
    with_district = with_lookup_names(apartments, tables.lookups, "district")
    return with_district.groupBy("district").agg(F.sum("cost").alias("total_price"))


def below_district_unit_price(
    spark: SparkSession, source: Source, *, type_name: str | None = None
) -> DataFrame:
    """Return listings whose price per square metre is below their district's mean."""
    tables = open_tables(spark, source)
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    return filter_below_district_mean(listings, listings, tables.lookups).select(
        "id", "address"
    )


def flats_below_district_unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return flats whose price per square metre is below the mean for flats in their district."""
    return below_district_unit_price(spark, source, type_name=FLAT)


def unit_price_vs_district(
    spark: SparkSession,
    source: Source,
    *,
    object_id: int | None = None,
    same_type: bool = False,
) -> DataFrame:
    """Label each listing, or a single one, as above or below its district's mean unit price.

    An equal or null price is labelled as below. ``same_type`` restricts the comparison to listings
    of the same type.
    """
    listings = open_tables(spark, source).listings
    group_cols = ["district_id", "type_id"] if same_type else ["district_id"]
    means = broadcast_if_few_rows(mean_unit_prices(listings, group_cols))
    with_unit_price = listings.where(equals_if_given(id=object_id)).withColumn(
        "sqm_price", unit_price()
    )
    label = first_matching_label(
        {vocabulary.ABOVE_MEAN: above_mean("sqm_price", "district_mean")},
        vocabulary.BELOW_MEAN,
    )
    return skew_join(with_unit_price, means, group_cols).select(
        "id", "sqm_price", label.alias("label")
    )


def unit_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate unit price quantiles per district, which are robust to mistyped prices."""
    tables = open_tables(spark, source)
    valid_listings = tables.listings.where((F.col("cost") > 0) & (F.col("square") > 0))
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    approx_quantiles = F.percentile_approx(
        unit_price(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_known_lookup(valid_listings, tables.lookups, "district")
        .groupBy("district_id")
        .agg(
            F.count("*").alias("listing_count"),
            *[
                approx_quantiles[position].alias(name)
                for position, name in enumerate(quantiles)
            ],
        )
    )


def price_history_report(
    spark: SparkSession, source: Source, *, object_id: int | None = None
) -> DataFrame:
    """Compare each historical unit price of a listing with its current one.

    Listings whose latest change is a delete are excluded.
    """
    changes = open_tables(spark, source).listing_changes.where(
        equals_if_given(object_id=object_id)
    )
    current_prices = (
        changes.where(op_is(INSERT, UPDATE, DELETE))
        .groupBy("object_id")
        .agg(
            F.max_by(unit_price(), "seq").alias("current_price"),
            F.max_by(op_is(DELETE), "seq").alias("deleted"),
        )
        .where(~F.col("deleted"))
    )
    history = skew_join(
        capture_price_history(changes), current_prices, ["object_id"], "inner"
    )
    historical_price = F.col("new_price")
    current_price = F.col("current_price")
    difference = historical_price - current_price
    label = first_matching_label(
        {
            vocabulary.PRICE_HIGHER: historical_price > current_price,
            vocabulary.PRICE_LOWER: historical_price < current_price,
        },
        vocabulary.PRICE_SAME,
    )
    return deduplicate_changes(history).select(
        "seq",
        "object_id",
        "date_changed",
        "new_price",
        round_to_hundredths(difference).alias("diff"),
        round_to_hundredths(F.try_divide(difference, current_price) * 100).alias(
            "diff_percent"
        ),
        label.alias("label"),
    )


def repeated_markdowns(
    spark: SparkSession, source: Source, *, as_of: date = defaults.AS_OF, runs: int = 12
) -> DataFrame:
    """Return each listing's price after a series of compounding monthly markdown runs."""
    if runs < 1:
        raise ValueError(f"At least one run is needed, not {runs}")
    tables = open_tables(spark, source)
    run_dates = [subtract_months(as_of, months) for months in reversed(range(runs))]
    return compound_markdowns(tables.listings, tables.ratings, run_dates)
