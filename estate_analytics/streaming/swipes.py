"""Streaming jobs for badge swipes. Late events always count, so neither job uses a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.dates import week_start
from estate_analytics.operators import attendance
from estate_analytics.operators.joins import join_realtors
from estate_analytics.operators.summaries import add_stored_totals
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Upsert, WriteOperation
from estate_analytics.sources.warehouse import Warehouse
from estate_analytics.streaming.runner import (
    AVAILABLE_NOW,
    FolderPath,
    StreamRunner,
    TriggerConfig,
)


def stream_attendance_totals(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    schedule: attendance.Schedule = attendance.OFFICE_HOURS,
) -> DataFrame:
    """Maintain running lateness and overtime totals per realtor, with one state row per badge."""

    def build_writes(
        updated_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        return [Upsert("attendance_totals", updated_df, ["realtor_id"])]

    runner = StreamRunner(spark, source, target, pace)
    totals_df = attendance.attendance_totals(runner.read("badge_events"), schedule)
    output_tables = runner.run("attendance_totals", totals_df, build_writes)
    realtors_df = attendance.with_attendance(
        output_tables.realtors, output_tables.table("attendance_totals")
    )
    return realtors_df.select(
        F.col("id").alias("realtor_id"), *attendance.TOTAL_COLUMNS
    )


def stream_weekly_hours(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hours: float = attendance.FULL_WEEK_HOURS,
) -> DataFrame:
    """Maintain each realtor's time worked per calendar week and flag weeks below ``hours``.

    Weeks are never finalized, so streaming state would grow without bound. Each batch's totals are
    added to the stored rows instead, and a late swipe updates the week it belongs to.
    """
    key_columns = ["realtor_id", "week_start"]

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        batch_totals_df = attendance.presence_totals(
            batch_df, week_start(F.col("action_time")).alias("week_start")
        )
        totals_df = add_stored_totals(
            batch_totals_df,
            warehouse.stored_or_empty("weekly_hours", batch_totals_df.schema),
            key_columns,
        )
        worked_micros = attendance.time_worked(
            F.col("entries"), F.col("exits"), F.col("balance_micros")
        )
        metrics = {
            "worked_micros": worked_micros,
            "under_hours": attendance.is_under_hours(hours, worked_micros),
        }
        return [Upsert("weekly_hours", totals_df.withColumns(metrics), key_columns)]

    runner = StreamRunner(spark, source, target, pace)
    output_tables = runner.run(
        "weekly_hours", runner.read("badge_events").drop("id"), build_writes
    )
    return join_realtors(
        output_tables.table("weekly_hours"), output_tables.realtors
    ).drop("balance_micros")
