"""Asking price operators: markdowns, price history and point-in-time price lookups."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics import vocabulary
from estate_analytics.functions.conditions import first_matching_label
from estate_analytics.functions.dates import subtract_months
from estate_analytics.functions.money import cost_from_unit_price, unit_price
from estate_analytics.functions.numeric import above_mean, below_mean, round_float_error
from estate_analytics.operators.feeds import (
    DELETE,
    INSERT,
    UPDATE,
    deduplicate_changes,
    op_is,
)
from estate_analytics.operators.joins import (
    skew_join,
    skew_join_listings,
    select_with_key,
    left_join_summaries,
)
from estate_analytics.operators.ordering import last_before, with_running_aggregates
from estate_analytics.sources.scratch import checkpointed

# (months on the market, exclusive upper bound on mean rating, price factor), largest markdown first.
MARKDOWN_TIERS = ((12, 4, 0.8), (9, 5, 0.9), (6, 6, 0.95))


def markdown_factor(mean_rate: Column, as_of: date) -> Column:
    """Return the price factor of the largest markdown for a listing's age and mean rating, or 1."""
    tier_conditions = {
        factor: (mean_rate < rate_threshold)
        & (F.col("date") < subtract_months(as_of, months))
        for months, rate_threshold, factor in MARKDOWN_TIERS
    }
    return first_matching_label(tier_conditions, 1.0)


def with_markdown(listings: DataFrame, mean_rates: DataFrame, as_of: date) -> DataFrame:
    """Add ``mean_rate``, ``factor`` and ``new_cost`` to every listing.

    The markdown applies to the unit price, so ``new_cost`` is null without a valid area.
    """
    rated_df = left_join_summaries(listings, mean_rates)
    markdown_df = rated_df.withColumn(
        "factor", markdown_factor(F.col("mean_rate"), as_of)
    )
    return markdown_df.withColumn(
        "new_cost", unit_price() * F.col("factor") * F.col("square")
    )


def compound_markdowns(
    listings: DataFrame, ratings: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each listing's markdown count and final price after a series of markdown runs.

    Markdown factors do not depend on the price, so one pass over the ratings covers every run.
    """
    mean_exprs = {
        f"mean_before_{run_date:%Y%m%d}": F.avg(
            F.when(F.col("date") < run_date, F.col("rate"))
        )
        for run_date in run_dates
    }
    mean_rates = (
        ratings.where(F.col("date") < max(run_dates))
        .groupBy("object_id")
        .agg(*[expr.alias(name) for name, expr in mean_exprs.items()])
    )
    factors_df = left_join_summaries(listings, mean_rates).withColumns(
        {
            name: markdown_factor(F.col(name), run_date)
            for name, run_date in zip(mean_exprs, run_dates)
        }
    )
    factors = [F.col(name) for name in mean_exprs]
    return factors_df.select(
        "id",
        reduce(add, [(factor < 1).cast("int") for factor in factors]).alias(
            "markdowns"
        ),
        F.when(F.col("square") != 0, reduce(mul, factors, F.col("cost"))).alias(
            "final_cost"
        ),
    )


def derive_listing_cost(listings: DataFrame) -> DataFrame:
    """Overwrite ``cost`` with the value derived from the area and manually entered unit price."""
    return listings.withColumn("cost", cost_from_unit_price())


def capture_price_history(listing_changes: DataFrame) -> DataFrame:
    """Return a unit price history entry for each insert or update, even if the price is unchanged."""
    return listing_changes.where(op_is(INSERT, UPDATE)).select(
        "seq",
        "object_id",
        unit_price().alias("new_price"),
        F.col("ts").alias("date_changed"),
    )


def build_price_history_entries(
    listings: DataFrame, cause: str, changed_at: date
) -> DataFrame:
    """Build one price history entry per listing with the given ``cause`` and date or timestamp."""
    return listings.select(
        F.col("id").alias("object_id"),
        unit_price().alias("new_price"),
        F.lit(changed_at.isoformat()).cast("timestamp_ntz").alias("date_changed"),
        F.lit(cause).alias("cause"),
    )


def compare_to_current_price(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each history entry with the current unit price, skipping deleted listings."""
    joined_df = skew_join_listings(
        history, listings.withColumn("current", unit_price()), "current"
    )
    price_diff = F.col("new_price") - F.col("current")
    metrics = {
        "diff": price_diff,
        "diff_percent": F.try_divide(price_diff, "current") * 100,
    }
    label_conditions = {
        vocabulary.PRICE_HIGHER: above_mean("new_price", "current"),
        vocabulary.PRICE_LOWER: below_mean("new_price", "current"),
    }
    return joined_df.select(
        "object_id",
        F.col("cause").alias("step"),
        "new_price",
        *[
            F.round(round_float_error(value, 6), 2).alias(name)
            for name, value in metrics.items()
        ],
        first_matching_label(label_conditions, vocabulary.PRICE_SAME).alias("label"),
    )


def with_effective_price(
    events: DataFrame, listing_changes: DataFrame, listings: DataFrame
) -> DataFrame:
    """Deduplicate events and add the ``asking_price`` as of ``ts`` and that price's ``listing_seq``.

    Events and changes are sorted into one timeline per listing, which avoids joining each event to
    every earlier change. Events with no earlier change fall back to the stored price.
    """
    offered_price = F.when(~op_is(DELETE), F.col("cost")).alias("offered")
    price_changes = deduplicate_changes(
        listing_changes.select("object_id", "ts", "seq", offered_price)
    )
    priced_events = skew_join(
        events,
        select_with_key(listings, "object_id", stored_cost="cost"),
        ["object_id"],
    )
    timeline_df = deduplicate_changes(
        priced_events.withColumn("is_event", F.lit(True))
    ).unionByName(
        price_changes.withColumn("is_event", F.lit(False)), allowMissingColumns=True
    )
    forward_filled_df = with_running_aggregates(
        checkpointed(timeline_df),
        ["object_id"],
        ["ts", "is_event", "seq"],
        offer=last_before(F.when(~F.col("is_event"), F.struct("seq", "offered"))),
    )
    latest_offer = F.col("offer")
    effective_price = F.when(latest_offer.isNull(), F.col("stored_cost")).otherwise(
        latest_offer["offered"]
    )
    return forward_filled_df.where("is_event").select(
        *events.columns,
        latest_offer["seq"].alias("listing_seq"),
        effective_price.alias("asking_price"),
    )
