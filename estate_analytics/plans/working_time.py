"""Working time reports derived from badge swipe events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.dates import DateRange
from estate_analytics.operators.attendance import (
    FULL_WEEK_HOURS,
    is_under_hours,
    pair_swipes,
    presence_totals,
    time_worked,
)
from estate_analytics.operators.joins import select_with_key, join_realtors
from estate_analytics.sources.tables import Source, Tables, open_tables

WEEK_END_OFFSET = timedelta(days=6)


def _aggregate_time_worked(week_start: date, tables: Tables) -> DataFrame:
    """Sum time worked per realtor with swipes, for the week alone and with the prior six days."""
    date_range = DateRange(week_start - WEEK_END_OFFSET, week_start + WEEK_END_OFFSET)
    in_week = (F.col("action_time").cast("date") >= week_start).alias("in_week")

    def sum_time_worked(condition: Column) -> Column:
        metric_cols = ("entries", "exits", "balance_micros")
        return time_worked(
            *[F.sum(F.when(condition, F.col(name))) for name in metric_cols]
        )

    return (
        presence_totals(tables.during("badge_events", date_range), in_week)
        .groupBy("realtor_id")
        .agg(
            sum_time_worked(F.lit(True)).alias("window_micros"),
            sum_time_worked(F.col("in_week")).alias("week_micros"),
        )
    )


def hours_worked(
    spark: SparkSession, source: Source, *, week_start: date = date(2023, 5, 15)
) -> DataFrame:
    """Return each realtor's time worked in the week and in the 13 days centred on ``week_start``.

    Time worked is the sum of exit times minus the sum of entry times, so missing or duplicate
    swipes distort it. ``daily_timesheets`` pairs the swipes instead.
    """
    tables = open_tables(spark, source)
    realtor_ids = select_with_key(tables.realtors, "realtor_id")
    return realtor_ids.join(
        _aggregate_time_worked(week_start, tables), "realtor_id", "left"
    )


def under_hours(
    spark: SparkSession,
    source: Source,
    *,
    week_start: date = date(2023, 5, 1),
    hours: float = FULL_WEEK_HOURS,
    forward_only: bool = False,
) -> DataFrame:
    """Return realtors who worked less than ``hours`` in the 13 days centred on ``week_start``.

    If ``forward_only`` is set, only the week itself is counted. Realtors with no entries or no
    exits are excluded.
    """
    tables = open_tables(spark, source)
    worked_micros = F.col("week_micros" if forward_only else "window_micros")
    below_threshold = _aggregate_time_worked(week_start, tables).where(
        is_under_hours(hours, worked_micros)
    )
    realtors = join_realtors(below_threshold, tables.realtors, "s_name")
    return realtors.select("realtor_id", "s_name", worked_micros.alias("worked_micros"))


def daily_timesheets(spark: SparkSession, source: Source) -> DataFrame:
    """Pair entries with exits per realtor and day, reporting missing and duplicate swipes."""
    tables = open_tables(spark, source)
    return join_realtors(pair_swipes(tables.badge_events), tables.realtors)
