"""Check sales against the asking price and ratings in effect at the time of sale.

Sales have an ``object_id``, a ``ts`` and a ``date``. They are as-of joined to two history tables,
``offers`` and ``daily_min_ratings``. Duplicate rows in either table do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.defaults import MIN_SELLABLE_RATE
from estate_analytics.functions.conditions import is_true
from estate_analytics.operators.as_of import as_of
from estate_analytics.operators.deal_rules import is_price_outlier, price_ratio
from estate_analytics.operators.feeds import DELETE, INSERT, UPDATE, op_is
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.ordering import last_before, min_before
from estate_analytics.sources.scratch import Materializer


def extract_sales(deal_changes: DataFrame) -> DataFrame:
    """Return the deduplicated sale inserts and updates from a change feed."""
    sales = deal_changes.where(op_is(INSERT, UPDATE))
    renamed = sales.withColumnsRenamed(
        {"new_object_id": "object_id", "new_date": "date"}
    )
    return renamed.select("seq", "op", "ts", "object_id", "date", "new_cost").distinct()


def extract_offers(listing_changes: DataFrame) -> DataFrame:
    """Return the asking price set by each listing change as ``offered``, or null for deletes."""
    offered = F.when(~op_is(DELETE), F.col("cost")).alias("offered")
    return listing_changes.select("object_id", "ts", "seq", offered)


def get_daily_min_ratings(ratings: DataFrame) -> DataFrame:
    """Return the minimum ``rate`` per listing and day."""
    valid_ratings = ratings.select("object_id", "date", "rate").dropna()
    return valid_ratings.groupBy("object_id", "date").agg(F.min("rate").alias("rate"))


def check_sales(
    sales: DataFrame,
    offers: DataFrame,
    daily_min_ratings: DataFrame,
    listings: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Add the ``asking_price`` and ``lowest_rate`` as of each sale, and the resulting warning flags.

    ``offer`` is the change that set the price. Sales before a listing's first change fall back to
    its stored price.
    """
    stored_prices = prefilter_by_batch_keys(
        sales, select_with_key(listings, "object_id", stored_price="cost"), "object_id"
    )
    latest_offer = last_before(F.struct("ts", "seq", "offered"))
    min_rate = min_before(F.col("rate"))
    with_prices = as_of(
        sales, offers, "object_id", "ts", materialize, offer=latest_offer
    )
    with_prices = materialize(
        skew_join(with_prices, stored_prices, ["object_id"], sample_from=sales)
    )
    with_ratings = as_of(
        with_prices,
        daily_min_ratings,
        "object_id",
        "date",
        materialize,
        lowest_rate=min_rate,
    )
    asking_price = F.when(F.isnull("offer"), F.col("stored_price")).otherwise(
        F.col("offer.offered")
    )
    check_columns = {
        "asking_price": asking_price,
        "price_warning": is_price_outlier(price_ratio(asking_price)),
        "low_rated": is_true(
            op_is(INSERT) & (F.col("lowest_rate") < MIN_SELLABLE_RATE)
        ),
    }
    return with_ratings.withColumns(check_columns).drop("stored_price")


def find_sales_to_recheck(
    checked_sales: DataFrame,
    offers: DataFrame,
    daily_min_ratings: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Return a superset of the checked sales whose results change with new offers or ratings."""
    events_by_listing = offers.unionByName(
        daily_min_ratings, allowMissingColumns=True
    ).groupBy("object_id")
    event_bounds = materialize(
        events_by_listing.agg(
            F.min("ts").alias("_first_ts"),
            F.max("ts").alias("_last_ts"),
            F.min("date").alias("_first_date"),
            F.min("rate").alias("_low"),
        )
    )
    price_may_change = (F.col("_first_ts") <= F.col("ts")) & ~is_true(
        F.col("_last_ts") < F.col("offer.ts")
    )
    is_lower = ~is_true(F.col("_low") >= F.col("lowest_rate"))
    rating_may_change = (F.col("_first_date") <= F.col("date")) & is_lower
    joined = skew_join(checked_sales, event_bounds, ["object_id"], "inner")
    return joined.where(price_may_change | rating_may_change).select(
        *checked_sales.columns
    )
