"""Audit the stored tables against the rules that the feed jobs apply only to new changes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import first_matching_label
from estate_analytics.operators.bonuses import BONUS_RATE, bonus_share
from estate_analytics.operators.joins import (
    left_join_summaries,
    join_listings,
    join_realtors,
)
from estate_analytics.operators.room_rules import excess_area
from estate_analytics.operators.summaries import deal_totals, room_totals
from estate_analytics.sources.schemas import DEAL_VALUE_COLUMNS
from estate_analytics.sources.tables import Source, open_tables


def status_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings whose status is inconsistent with their sales.

    The resale rule relies on the status, so each conflict would wrongly accept or reject a sale.
    """
    tables = open_tables(spark, source)
    listings = left_join_summaries(
        tables.listings, deal_totals(tables.deals, "object_id")
    )
    status = F.col("status")
    was_sold = F.col("deal_count") > 0
    conflicts = {
        "no_status": status.isNull(),
        "sold_but_on_offer": status & was_sold,
        "sold_without_a_deal": ~status & ~was_sold,
    }
    return (
        listings.fillna(0, "deal_count")
        .select(
            "id",
            "status",
            "deal_count",
            first_matching_label(conflicts).alias("conflict"),
        )
        .dropna(subset="conflict")
    )


def overfull_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings whose stored rooms already exceed their area, so no new room can fit."""
    tables = open_tables(spark, source)
    listing_areas = join_listings(
        room_totals(tables.listing_rooms), tables.listings, "square"
    )
    excess = excess_area(F.col("room_area"), F.col("square"))
    return listing_areas.where(excess > 0).withColumn("excess", excess.try_cast("long"))


def earned_bonuses(
    spark: SparkSession, source: Source, *, rate: Decimal = BONUS_RATE
) -> DataFrame:
    """Compute each realtor's bonus on stored sales that have no missing values.

    Balances only accrue from the feed, so this gives the amount for sales that predate it.
    """
    tables = open_tables(spark, source)
    bonus_totals = (
        tables.deals.dropna(subset=list(DEAL_VALUE_COLUMNS))
        .groupBy("realtor_id")
        .agg(
            F.count("*").alias("deal_count"),
            F.sum(bonus_share("cost", rate)).alias("bonus"),
        )
    )
    return join_realtors(bonus_totals, tables.realtors)
