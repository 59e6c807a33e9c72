"""Streaming jobs for sale and listing change feeds and for new ratings.

A change may be redelivered weeks later, beyond any practical watermark. Duplicates are therefore
detected against the stored table, which avoids unbounded streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import deal_rules
from estate_analytics.operators.integrity import check_rating_range
from estate_analytics.operators.pricing import capture_price_history
from estate_analytics.operators.screening import ACCEPTED, split_by_verdict
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Upsert, WriteOperation
from estate_analytics.sources.warehouse import Warehouse
from estate_analytics.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    FolderPath,
    StreamRunner,
    TriggerConfig,
)


def _make_deduplicating_append(table: str, key: str = "seq") -> BatchHandler:
    """Return a handler that deduplicates each batch and appends the rows not already stored."""

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        return [Append(table, warehouse.not_yet_in(table, batch_df.distinct(), key))]

    return build_writes


def stream_listing_status(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Mark listings as sold or for sale as sales are recorded and withdrawn, in any order."""

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        updated_df = deal_rules.sync_listing_status(
            warehouse.listings, batch_df, newer_only=True
        )
        return [Upsert("listings", updated_df)]

    runner = StreamRunner(spark, source, target, pace)
    changes_df = runner.read("deal_changes").select(
        "seq", "op", "old_object_id", "new_object_id"
    )
    listings_df = runner.run("listing_status", changes_df, build_writes).listings
    return listings_df.select("id", "status", F.col("status_seq").alias("last_seq"))


def stream_price_deviation_alerts(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    low: float = deal_rules.LOWEST_RATIO,
    high: float = deal_rules.HIGHEST_RATIO,
) -> DataFrame:
    """Write an alert for each incoming sale whose price deviates too far from the asking price."""
    table = "price_alerts"

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        new_changes_df = warehouse.not_yet_in(table, batch_df)
        alerts_df = deal_rules.price_deviation_alerts(
            new_changes_df, warehouse.listings, low, high
        )
        return [Append(table, alerts_df)]

    runner = StreamRunner(spark, source, target, pace)
    changes_df = runner.read("deal_changes").select(
        "seq", "op", "deal_id", "new_object_id", "new_cost"
    )
    return runner.run(table, changes_df, build_writes).table(table)


def stream_deal_audit(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write one audit record per sale change, recording who submitted it and when."""
    table = "deal_audit"
    runner = StreamRunner(spark, source, target, pace)
    audit_df = deal_rules.audit_sales(runner.read("deal_changes"))
    return runner.run(table, audit_df, _make_deduplicating_append(table, "id")).table(
        table
    )


def stream_price_history(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record a listing's submitted unit price whenever the listing is inserted or updated."""
    table = "submitted_price_history"
    runner = StreamRunner(spark, source, target, pace)
    history_df = capture_price_history(runner.read("listing_changes"))
    return runner.run(table, history_df, _make_deduplicating_append(table)).table(table)


def stream_rating_intake(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    low: float = 0,
    high: float = 5,
) -> DataFrame:
    """Validate incoming ratings and route each to the accepted or rejected table."""

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        validated_df = scratch.keep(check_rating_range(batch_df, warehouse, low, high))
        accepted_df, rejected_df = split_by_verdict(validated_df)
        return [
            Append("accepted_ratings", accepted_df.drop("verdict")),
            Append("rejected_ratings", rejected_df),
        ]

    runner = StreamRunner(spark, source, target, pace)
    output_tables = runner.run("rating_intake", runner.read("ratings"), build_writes)
    accepted_df = output_tables.table("accepted_ratings").withColumn(
        "verdict", F.lit(ACCEPTED)
    )
    validated_df = accepted_df.unionByName(output_tables.table("rejected_ratings"))
    return validated_df.select("id", "object_id", "rate", "verdict")
