"""Market reports by district, property type and year."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.dates import ONE_DAY, DateRange
from estate_analytics.functions.money import unit_price
from estate_analytics.functions.numeric import percent_change
from estate_analytics.operators.joins import (
    skew_join,
    skew_join_listings,
    select_with_key,
    left_join_summaries,
    join_listings,
)
from estate_analytics.operators.lookups import (
    get_lookup_names,
    filter_known_lookup,
    filter_by_lookup_names,
    with_lookup_names,
)
from estate_analytics.operators.repeat_sales import fit_price_index, build_resale_pairs
from estate_analytics.operators.summaries import (
    deal_totals,
    pooled_mean_rate,
    rating_totals,
    summed,
)
from estate_analytics.sources.tables import Source, Tables, open_tables
from estate_analytics.vocabulary import HOUSE

# Each HyperLogLog sketch has 2 ** 13 buckets, for a standard error of about 1%.
SKETCH_BITS = 13


def _year() -> Column:
    return F.year("date").alias("year")


def _get_deals_in_years(tables: Tables, *years: int) -> DataFrame:
    date_range = DateRange(
        DateRange.year(min(years)).first, DateRange.year(max(years)).last
    )
    return tables.during("deals", date_range).where(F.year("date").isin(*years))


def busy_districts(
    spark: SparkSession,
    source: Source,
    *,
    min_sales: int = 5,
    type_name: str | None = None,
) -> DataFrame:
    """Return district names with more than ``min_sales`` sales."""
    tables = open_tables(spark, source)
    listings = filter_by_lookup_names(tables.listings, tables.lookups, type=type_name)
    listing_sales = join_listings(
        deal_totals(tables.deals, "object_id"), listings, "district_id"
    )
    with_district = with_lookup_names(listing_sales, tables.lookups, "district")
    counts = with_district.groupBy("district").agg(summed("deal_count"))
    return counts.where(F.col("deal_count") > min_sales)


def district_sales_yoy(
    spark: SparkSession,
    source: Source,
    *,
    previous: int = 2021,
    current: int = 2022,
    base: Literal["current", "previous"] = "current",
) -> DataFrame:
    """Return sales counts per district for two years, and the change in percent of the base year."""
    if base not in ("current", "previous"):
        raise ValueError(f"The base is 'current' or 'previous', not {base!r}")
    tables = open_tables(spark, source)
    listing_sales = (
        _get_deals_in_years(tables, previous, current)
        .groupBy("object_id")
        .agg(
            F.count_if(F.year("date") == previous).alias("n_prev"),
            F.count_if(F.year("date") == current).alias("n_cur"),
        )
    )
    n_prev, n_cur = F.col("n_prev"), F.col("n_cur")
    district_sales = (
        join_listings(listing_sales, tables.listings, "district_id")
        .groupBy("district_id")
        .agg(summed("n_prev"), summed("n_cur"))
        .where((n_prev > 0) & (n_cur > 0))
    )
    base_count = n_cur if base == "current" else n_prev
    pct_change = ((n_cur - n_prev) * 100).cast("decimal(20, 0)") / base_count
    return with_lookup_names(district_sales, tables.lookups, "district").select(
        "district_id",
        "district",
        n_prev,
        n_cur,
        F.round(pct_change).cast("long").alias("delta"),
    )


def avg_price_change(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2017,
    base_year: int = 2020,
    type_name: str = HOUSE,
) -> DataFrame:
    """Return the percentage change in mean sale price in ``year`` relative to ``base_year``.

    ``delta_all`` covers every listing that has a type, and ``delta_houses`` only ``type_name``.
    """
    tables = open_tables(spark, source)
    years = {"compared": year, "base": base_year}
    prices = {
        period: F.when(F.year("date") == period_year, F.col("cost"))
        for period, period_year in years.items()
    }
    listing_sales = (
        _get_deals_in_years(tables, year, base_year)
        .groupBy("object_id")
        .agg(
            *[
                F.sum(price).alias(f"{period}_revenue")
                for period, price in prices.items()
            ],
            *[
                F.count(price).alias(f"{period}_count")
                for period, price in prices.items()
            ],
        )
    )
    sales_with_type = join_listings(
        listing_sales, tables.listings.where(F.col("type_id").isNotNull()), "type_id"
    )

    def compute_price_change(condition: Column) -> Column:
        compared_mean, base_mean = (
            F.try_divide(
                F.sum(F.when(condition, F.col(f"{period}_revenue"))),
                F.sum(F.when(condition, F.col(f"{period}_count"))),
            )
            for period in years
        )
        return percent_change(compared_mean, base_mean)

    return with_lookup_names(sales_with_type, tables.lookups, "type", how="left").agg(
        compute_price_change(F.lit(True)).alias("delta_all"),
        compute_price_change(F.col("type_name") == type_name).alias("delta_houses"),
    )


def annual_sales_mix(
    spark: SparkSession, source: Source, *, year: int = 2022
) -> DataFrame:
    """Return a year's sales count, share of all sales, and revenue per type name."""
    tables = open_tables(spark, source)
    deals = tables.during("deals", DateRange.year(year))
    sales_with_type = join_listings(
        deal_totals(deals, "object_id"), tables.listings, "type_id"
    )
    sales_by_type = (
        with_lookup_names(sales_with_type, tables.lookups, "type")
        .groupBy("type_name")
        .agg(F.sum("deal_count").alias("quantity"), F.sum("revenue").alias("total"))
    )
    share = 100 * F.col("quantity") / deals.agg(F.count("*")).scalar()
    return sales_by_type.select("type_name", "quantity", share.alias("share"), "total")


def district_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly sales and mean unit price per district, with a year-over-year price index."""
    tables = open_tables(spark, source)
    deals = tables.deals.where(F.col("date").isNotNull() & (F.col("cost") > 0))
    listings = filter_known_lookup(
        tables.listings.where(F.col("square") > 0), tables.lookups, "district"
    )
    yearly_stats = (
        skew_join_listings(deals, listings, "district_id", "square")
        .groupBy("district_id", _year())
        .agg(
            F.count("*").alias("deal_count"),
            F.avg(unit_price()).alias("mean_unit_price"),
        )
    )
    previous_year_window = (
        Window.partitionBy("district_id").orderBy("year").rangeBetween(-1, -1)
    )
    price_index = F.try_divide(
        100 * F.col("mean_unit_price"),
        F.max("mean_unit_price").over(previous_year_window),
    )
    return yearly_stats.withColumn("price_index", price_index)


def market_reach_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of sold listings and active realtors per district and year.

    A row with a null year is the district's rollup across all years. It is computed by merging the
    yearly HyperLogLog sketches, so the sales are scanned only once.
    """
    tables = open_tables(spark, source)
    listings = filter_known_lookup(tables.listings, tables.lookups, "district")
    distinct_count_keys = {
        "listings_sold": "object_id",
        "realtors_active": "realtor_id",
    }
    yearly_sketches = (
        skew_join_listings(
            tables.deals.where(F.col("date").isNotNull()), listings, "district_id"
        )
        .groupBy("district_id", _year())
        .agg(
            F.count("*").alias("deal_count"),
            *[
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in distinct_count_keys.items()
            ],
        )
    )
    grouping_sets = [["district_id", "year"], ["district_id"]]
    return yearly_sketches.groupingSets(grouping_sets, "district_id", "year").agg(
        summed("deal_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_count_keys
        ],
    )


def district_market_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise supply, prices, sales and ratings per district, including those with no listings."""
    tables = open_tables(spark, source)
    listings = tables.listings
    supply = listings.groupBy("district_id").agg(
        F.count("*").alias("listing_count"),
        F.count_if("status").alias("for_sale_count"),
        F.avg(unit_price()).alias("mean_unit_price"),
    )
    deals_with_district = skew_join_listings(tables.deals, listings, "district_id")
    sales = (
        deal_totals(deals_with_district, "district_id", "realtor_id")
        .groupBy("district_id")
        .agg(
            summed("deal_count"),
            summed("revenue"),
            F.count("realtor_id").alias("realtor_count"),
        )
    )
    ratings = (
        join_listings(rating_totals(tables.ratings), listings, "district_id")
        .groupBy("district_id")
        .agg(pooled_mean_rate())
    )
    report = get_lookup_names(tables.lookups, "district")
    for metrics in (supply, sales, ratings):
        report = report.join(metrics, "district_id", "left")
    return report.fillna(
        0, ["listing_count", "for_sale_count", "deal_count", "realtor_count"]
    )


def monthly_inventory(
    spark: SparkSession, source: Source, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return month-end inventory and its mean age per district, for full months before ``as_of``.

    A listing is on the market from its posting date until its first sale on or after that date.
    Only posting and sale events are aggregated per month; the inventory and its mean age are
    derived from their running sums.
    """
    tables = open_tables(spark, source)
    cutoff_date = as_of.replace(day=1) - ONE_DAY
    within_cutoff = F.col("date") <= cutoff_date
    month = F.col("month_start")
    listings = filter_known_lookup(
        tables.listings.where(within_cutoff), tables.lookups, "district"
    )
    sales = skew_join_listings(
        tables.deals.where(within_cutoff), listings, posted_on="date"
    )
    first_sales = (
        sales.where("date >= posted_on")
        .groupBy("object_id")
        .agg(F.min("date").alias("sold_on"))
    )

    def build_event(date_col: str, delta: int) -> Column:
        return F.struct(
            F.trunc(date_col, "month").alias("month_start"), F.lit(delta).alias("step")
        )

    exploded_events = F.inline(
        F.array(build_event("date", 1), build_event("sold_on", -1))
    )
    events = (
        left_join_summaries(listings, first_sales)
        .select("district_id", "date", exploded_events)
        .where(month.isNotNull())
    )
    running_window = Window.partitionBy("district_id").orderBy(month)
    active_months = events.groupBy("district_id", month).agg(
        F.count_if(F.col("step") > 0).alias("posted"),
        F.count_if(F.col("step") < 0).alias("sold"),
        F.sum(F.sum("step")).over(running_window).alias("on_market"),
        F.sum(F.sum(F.col("step") * F.unix_date("date")))
        .over(running_window)
        .alias("entry_days"),
        F.coalesce(F.lead(month).over(running_window) - 1, F.lit(cutoff_date)).alias(
            "quiet_until"
        ),
    )
    exploded_months = F.posexplode(
        F.sequence(month, "quiet_until", F.expr("INTERVAL 1 MONTH"))
    )
    forward_filled = active_months.select(
        *active_months.drop("month_start").columns,
        exploded_months.alias("later", "month_start"),
    )
    total_days_on_market = F.col("on_market") * F.unix_date(F.last_day(month)) - F.col(
        "entry_days"
    )
    is_active_month = F.col("later") == 0
    return forward_filled.select(
        "district_id",
        month,
        *[
            F.when(is_active_month, F.col(name)).otherwise(0).alias(name)
            for name in ("posted", "sold")
        ],
        "on_market",
        F.try_divide(total_days_on_market, "on_market").alias("mean_days_waiting"),
    )


def repeat_sales_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a yearly price index per district using only repeat sales of the same listings.

    Unlike a mean price, it is unaffected by changes in the mix of properties sold. The index is
    100 in the ``base_year``, and ``pair_count`` is the number of resale pairs behind a year's value.
    """
    tables = open_tables(spark, source)
    listings = filter_known_lookup(tables.listings, tables.lookups, "district")
    listing_districts = select_with_key(listings, "object_id", "district_id")
    pairs = build_resale_pairs(tables.deals)
    return fit_price_index(
        skew_join(
            pairs, listing_districts, ["object_id"], "inner", sample_from=tables.deals
        )
    )
