"""Sales reports: sale price versus asking price, time on market and valuation."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults, vocabulary
from estate_analytics.functions.conditions import (
    equals_if_given,
    first_matching_label,
    map_code_to_label,
)
from estate_analytics.functions.dates import (
    ONE_DAY,
    DateRange,
    calendar_age_days,
    subtract_months,
    whole_months_between,
)
from estate_analytics.functions.numeric import percent_change, round_to_hundredths
from estate_analytics.functions.people import NAME_PARTS
from estate_analytics.operators.comparables import SEGMENT_KEY, find_nearest_sales
from estate_analytics.operators.feeds import INSERT, op_is
from estate_analytics.operators.joins import (
    skew_join,
    skew_join_listings,
    broadcast_if_few_rows,
    select_with_key,
    left_join_summaries,
    join_listings,
)
from estate_analytics.operators.lookups import filter_by_lookup_names, with_lookup_names
from estate_analytics.operators.pricing import with_effective_price
from estate_analytics.operators.summaries import filter_below_district_mean, deal_totals
from estate_analytics.operators.valuation import FACTORS, fit_price_model
from estate_analytics.sources.tables import Source, Tables, open_tables
from estate_analytics.vocabulary import FLAT

SOLD_AFTER = date(2017, 10, 20)
SOLD_BEFORE = date(2017, 10, 25)


def _get_flats(tables: Tables) -> DataFrame:
    return filter_by_lookup_names(tables.listings, tables.lookups, type=FLAT)


def price_gaps(
    spark: SparkSession,
    source: Source,
    *,
    floor: int | None = 2,
    object_id: int | None = None,
    name_realtor: bool = True,
) -> DataFrame:
    """Return each sale's asking price, sale price and difference, filtered by floor or listing.

    If ``name_realtor`` is false, the realtor join is skipped, so sales with no matching realtor
    are included.
    """
    tables = open_tables(spark, source)
    listings = tables.listings.where(equals_if_given(floor=floor, id=object_id))
    sales = skew_join_listings(tables.deals, listings, "address", asking_price="cost")
    name_cols = NAME_PARTS if name_realtor else ()
    if name_realtor:
        realtors = select_with_key(tables.realtors, "realtor_id", *name_cols)
        sales = skew_join(
            sales, realtors, ["realtor_id"], "inner", sample_from=tables.deals
        )
    return sales.select(
        F.col("id").alias("deal_id"),
        "address",
        "asking_price",
        F.col("cost").alias("sale_price"),
        (F.col("asking_price") - F.col("cost")).alias("gap"),
        *name_cols,
    )


def price_gap_counts(
    spark: SparkSession, source: Source, *, min_gap: float = 10_000
) -> DataFrame:
    """Count sales that differ from the asking price by more than ``min_gap``, per room count."""
    tables = open_tables(spark, source)
    sales = skew_join_listings(
        tables.deals, tables.listings, "rooms", asking_price="cost"
    )
    large_gap_sales = sales.where(
        F.abs(F.col("cost") - F.col("asking_price")) > min_gap
    )
    return large_gap_sales.groupBy("rooms").agg(F.count("*").alias("deal_count"))


def max_flat_price_gap(
    spark: SparkSession, source: Source, *, with_rows: bool = True
) -> DataFrame:
    """Return the flat sales with the largest discount from the asking price.

    If ``with_rows`` is false, return only the size of that discount.
    """
    tables = open_tables(spark, source)
    totals = deal_totals(tables.deals, "object_id")
    flats = join_listings(totals, _get_flats(tables), "address", asking_price="cost")
    gap = (F.col("asking_price") - F.col("min_price")).alias("gap")
    gaps = flats.select("object_id", "address", "asking_price", gap)
    max_gap = gaps.agg(F.max("gap").alias("gap"))
    if not with_rows:
        return max_gap
    max_gap_flats = broadcast_if_few_rows(gaps.where(F.col("gap") == max_gap.scalar()))
    sales = skew_join(tables.deals, max_gap_flats, ["object_id"], "inner")
    max_gap_sales = sales.where(F.col("asking_price") - F.col("cost") == F.col("gap"))
    return max_gap_sales.select(
        F.col("id").alias("deal_id"), "object_id", "address", "gap"
    )


def min_flat_sale(
    spark: SparkSession,
    source: Source,
    *,
    after: date = SOLD_AFTER,
    before: date = SOLD_BEFORE,
) -> DataFrame:
    """Return the minimum price of flats sold between two dates (exclusive)."""
    tables = open_tables(spark, source)
    totals = deal_totals(
        tables.during("deals", DateRange.strictly_between(after, before)), "object_id"
    )
    return join_listings(totals, _get_flats(tables)).agg(
        F.min("min_price").alias("min_price")
    )


def avg_sale_unit_price(
    spark: SparkSession,
    source: Source,
    *,
    after: date = SOLD_AFTER,
    before: date = SOLD_BEFORE,
) -> DataFrame:
    """Return the mean price per square metre of flat sales between two dates (exclusive)."""
    tables = open_tables(spark, source)
    totals = deal_totals(
        tables.during("deals", DateRange.strictly_between(after, before)), "object_id"
    )
    flats = join_listings(
        totals, _get_flats(tables).where(F.col("square") != 0), "square"
    )
    mean_unit_price = F.try_divide(
        F.sum(F.try_divide("revenue", "square")), F.sum("priced_count")
    )
    return flats.agg(mean_unit_price.alias("mean_unit_price"))


def max_sale_unit_price(
    spark: SparkSession, source: Source, *, district: str | None = None
) -> DataFrame:
    """Return the maximum sale price per square metre of flats by district name.

    ``max_own_sale`` uses each flat's own sales. ``max_any_sale`` is the upper bound from applying
    the highest price across all deals to any flat in the district. Pass ``district`` to filter to
    one district.
    """
    tables = open_tables(spark, source)
    flats = left_join_summaries(
        _get_flats(tables).where(F.col("square") > 0),
        deal_totals(tables.deals, "object_id"),
    )
    district_stats = (
        with_lookup_names(flats, tables.lookups, "district")
        .where(F.col("district").isNotNull() & equals_if_given(district=district))
        .groupBy("district")
        .agg(
            F.max(F.try_divide("max_price", "square")).alias("max_own_sale"),
            F.min("square").alias("smallest"),
            F.max("square").alias("largest"),
        )
        .withColumn("dearest", tables.deals.agg(F.max("cost")).scalar())
    )
    # The smallest area gives the highest ratio, unless the maximum price is negative.
    upper_bound = F.greatest(
        F.try_divide("dearest", "smallest"), F.try_divide("dearest", "largest")
    )
    return district_stats.select(
        "district", "max_own_sale", upper_bound.alias("max_any_sale")
    )


def max_area_sold_above(
    spark: SparkSession,
    source: Source,
    *,
    min_price: float = 10_000_000,
    exact: bool = False,
) -> DataFrame:
    """Return the largest area sold above ``min_price``, or at that price if ``exact`` is set."""
    tables = open_tables(spark, source)
    deals = tables.deals.where(
        F.col("cost") == min_price if exact else F.col("cost") > min_price
    )
    sold_listings = join_listings(
        deals.select("object_id").distinct(), tables.listings, "square"
    )
    return sold_listings.agg(F.max("square").alias("max_area"))


def quickly_sold_flats(
    spark: SparkSession, source: Source, *, min_months: int = 1, max_months: int = 4
) -> DataFrame:
    """Return flat sales made ``min_months`` to ``max_months`` whole months after listing."""
    tables = open_tables(spark, source)
    listing_date = F.col("posted")
    sale_date = F.col("date")
    sales = skew_join_listings(
        tables.deals, _get_flats(tables), "address", posted="date"
    )
    quick_sales = sales.where(
        (sale_date >= listing_date)
        & whole_months_between(listing_date, sale_date).between(min_months, max_months)
    )
    return quick_sales.select(F.col("id").alias("deal_id"), "address")


def recent_bargains(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.AS_OF,
    min_months: int = 1,
    max_months: int = 4,
    date_of: Literal["sale", "listing"] = "sale",
    baseline_type: str | None = FLAT,
) -> DataFrame:
    """Return recent sales of listings priced below their district's mean per square metre.

    The mean is computed from the asking prices of ``baseline_type`` listings. A sale is recent if
    the date selected by ``date_of`` is ``min_months`` to ``max_months`` whole months before
    ``as_of``.
    """
    tables = open_tables(spark, source)
    date_range = DateRange(
        subtract_months(as_of, max_months + 1) + ONE_DAY,
        subtract_months(as_of, min_months),
    )
    if date_of == "sale":
        deals = tables.during("deals", date_range)
        listings = tables.listings
    elif date_of == "listing":
        deals = tables.deals
        listings = tables.during("listings", date_range)
    else:
        raise ValueError(
            f"The date is that of the 'sale' or the 'listing', not {date_of!r}"
        )
    comparables = filter_by_lookup_names(
        tables.listings, tables.lookups, type=baseline_type
    )
    below_mean_listings = filter_below_district_mean(
        listings, comparables, tables.lookups
    )
    return skew_join_listings(deals, below_mean_listings, "address", "status").select(
        F.col("id").alias("deal_id"),
        "address",
        map_code_to_label("status", vocabulary.STATUS_LABELS).alias("status_label"),
    )


def sale_outcomes(
    spark: SparkSession, source: Source, *, object_id: int | None = None
) -> DataFrame:
    """Return each sale's percent change from the asking price and its months on the market."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(equals_if_given(id=object_id))
    return skew_join_listings(
        tables.deals, listings, asking_price="cost", posted="date"
    ).select(
        F.col("id").alias("deal_id"),
        "object_id",
        round_to_hundredths(percent_change(F.col("cost"), F.col("asking_price"))).alias(
            "diff_percent"
        ),
        whole_months_between(F.col("posted"), F.col("date")).alias("months"),
    )


def sale_speed(
    spark: SparkSession, source: Source, *, object_id: int | None = None
) -> DataFrame:
    """Bucket listings by time to first sale, optionally filtered to ``object_id``."""
    tables = open_tables(spark, source)
    first_sales = tables.deals.groupBy("object_id").agg(
        F.min("date").alias("first_sold")
    )
    listings = left_join_summaries(
        tables.listings.where(equals_if_given(id=object_id)), first_sales
    )
    listing_date = F.col("date")
    sale_date = F.col("first_sold")
    age_days = F.col("age")
    speed_buckets = {
        vocabulary.VERY_FAST: age_days <= 90,
        vocabulary.FAST: age_days < 180,
        vocabulary.SLOW: age_days < 360,
        vocabulary.VERY_SLOW: age_days >= 360,
    }
    return listings.withColumn(
        "age", calendar_age_days(listing_date, sale_date)
    ).select(
        "id",
        first_matching_label(speed_buckets).alias("message"),
        whole_months_between(listing_date, sale_date).alias("months"),
    )


def asking_price_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sale inserted in the change feed with the asking price as of that event."""
    tables = open_tables(spark, source)
    sales = tables.deal_changes.where(op_is(INSERT)).select(
        "seq",
        "ts",
        F.col("new_object_id").alias("object_id"),
        F.col("new_cost").alias("sale_price"),
    )
    return with_effective_price(sales, tables.listing_changes, tables.listings).select(
        "seq",
        "object_id",
        "sale_price",
        "listing_seq",
        "asking_price",
        F.try_divide("sale_price", "asking_price").alias("ratio"),
    )


def estimate_sale_prices(
    spark: SparkSession, source: Source, *, learn_before: date = date(2022, 1, 1)
) -> DataFrame:
    """Train a price model on sales before ``learn_before`` and score the remaining holdout set."""
    tables = open_tables(spark, source)
    listings = tables.listings.where(F.col("square") > 0)
    sales = skew_join_listings(
        tables.deals.where(F.col("cost") > 0), listings, "square", *FACTORS
    )
    model = fit_price_model(sales.where(F.col("date") < learn_before))
    holdout = sales.where(F.col("date") >= learn_before)
    null_estimate = F.lit(None).cast("double")
    predictions = (
        model.with_estimate(holdout)
        if model
        else holdout.withColumn("estimate", null_estimate)
    )
    return predictions.select(
        F.col("id").alias("deal_id"), F.col("cost").alias("sale_price"), "estimate"
    )


def comparable_sales(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.AS_OF,
    months: int = 12,
    count: int = 5,
) -> DataFrame:
    """Return the top recent comparable sales for each active listing, with their implied prices.

    Comparables are sales of other listings with the same district, type and room count. They are
    ranked by smallest area difference, then by most recent sale.
    """
    tables = open_tables(spark, source)
    listings = tables.listings.where(F.col("square") > 0).dropna(
        subset=list(SEGMENT_KEY)
    )
    recent_deals = tables.during(
        "deals", DateRange(subtract_months(as_of, months), as_of - ONE_DAY)
    )
    comparables = find_nearest_sales(
        listings.where("status"), recent_deals.where("cost > 0"), listings, count
    )
    implied_price = F.col("sale_price") / F.col("sold_square") * F.col("square")
    return comparables.select(
        "object_id",
        "rank",
        "deal_id",
        "area_gap",
        "sale_price",
        implied_price.alias("implied_price"),
    )
