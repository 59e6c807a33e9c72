"""Compute lateness, overtime, hours worked and timesheets from door swipe events."""

from datetime import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.functions.dates import (
    MICROS_PER_HOUR,
    micros_of,
    micros_since_midnight,
)
from estate_analytics.operators.ordering import last_before, with_running_aggregates

ENTRY, EXIT = 1, 2
FULL_WEEK_HOURS = 40.0
TOTAL_COLUMNS = ("late_micros", "overtime_micros")


class Schedule(NamedTuple):
    """Working hours, and whether leaving before lunch or the end of the day counts as lateness."""

    start: time = time(9)
    lunch_start: time = time(13)
    lunch_end: time = time(14)
    end: time = time(18)
    early_exits_count: bool = False


OFFICE_HOURS = Schedule()


def is_entry() -> Column:
    """Return whether the swipe is an entry."""
    return F.col("action_type") == ENTRY


def is_exit() -> Column:
    """Return whether the swipe is an exit."""
    return F.col("action_type") == EXIT


def filter_valid_swipes(events: DataFrame) -> DataFrame:
    """Return the entries and exits with a non-null ``realtor_id`` and ``action_time``."""
    has_required_fields = (
        F.col("realtor_id").isNotNull() & F.col("action_time").isNotNull()
    )
    return events.where(has_required_fields & (is_entry() | is_exit()))


def with_lateness_and_overtime(
    events: DataFrame, schedule: Schedule = OFFICE_HOURS
) -> DataFrame:
    """Add lateness and overtime columns, computed independently for each swipe.

    A swipe exactly on a schedule boundary contributes zero.
    """
    start, lunch_start, lunch_end, end = map(micros_of, schedule[:4])
    time_of_day = F.col("_clock")

    def elapsed_in(lower: int, upper: int) -> Column:
        return F.when(
            (time_of_day > lower) & (time_of_day < upper), time_of_day - lower
        ).otherwise(0)

    def remaining_in(lower: int, upper: int) -> Column:
        return F.when(
            (time_of_day > lower) & (time_of_day < upper), upper - time_of_day
        ).otherwise(0)

    lateness = F.when(
        is_entry(), elapsed_in(start, lunch_start) + elapsed_in(lunch_end, end)
    )
    if schedule.early_exits_count:
        lateness = lateness.when(
            is_exit(), remaining_in(start, lunch_start) + remaining_in(lunch_end, end)
        )
    exit_overtime = elapsed_in(lunch_start, lunch_end) + elapsed_in(
        end, 24 * MICROS_PER_HOUR
    )
    overtime = F.when(is_entry(), start - time_of_day).when(is_exit(), exit_overtime)
    with_time_of_day = events.withColumn(
        "_clock", micros_since_midnight(F.col("action_time"))
    )
    metrics = {"late_micros": lateness, "overtime_micros": overtime}
    clamped_metrics = {
        name: F.greatest(value, F.lit(0)) for name, value in metrics.items()
    }
    return with_time_of_day.withColumns(clamped_metrics).drop("_clock")


def attendance_totals(
    events: DataFrame, schedule: Schedule = OFFICE_HOURS
) -> DataFrame:
    """Sum lateness and overtime per ``realtor_id`` with a swipe, for batch or streaming input."""
    swipes = with_lateness_and_overtime(filter_valid_swipes(events), schedule)
    return swipes.groupBy("realtor_id").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def with_attendance(realtors: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join ``attendance_totals`` onto realtors, filling in zero for those with no swipes."""
    totals_by_id = totals.withColumnRenamed("realtor_id", "id")
    return (
        realtors.drop(*TOTAL_COLUMNS)
        .join(totals_by_id, "id", "left")
        .fillna(0, TOTAL_COLUMNS)
    )


def presence_totals(events: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate ``entries``, ``exits`` and ``balance_micros`` per realtor.

    The balance is the sum of exit times minus the sum of entry times. Swipes are not paired, so
    these totals are additive across days, batches and tasks.
    """
    time_of_day = micros_since_midnight(F.col("action_time"))
    return (
        filter_valid_swipes(events)
        .groupBy("realtor_id", *extra_group_cols)
        .agg(
            F.count_if(is_entry()).alias("entries"),
            F.count_if(is_exit()).alias("exits"),
            F.sum(F.when(is_exit(), time_of_day).otherwise(-time_of_day)).alias(
                "balance_micros"
            ),
        )
    )


def time_worked(entries: Column, exits: Column, balance_micros: Column) -> Column:
    """Return the ``presence_totals`` balance, or null unless there are both entries and exits."""
    return F.when((entries > 0) & (exits > 0), balance_micros)


def is_under_hours(hours: float, worked_micros: Column) -> Column:
    """Return whether the time worked is less than ``hours``, or false if it is null."""
    return is_true(worked_micros < round(hours * MICROS_PER_HOUR))


def pair_swipes(events: DataFrame) -> DataFrame:
    """Build one timesheet row per realtor and day.

    An entry immediately followed by an exit counts as one stay.
    """
    action_time = F.col("action_time")
    time_of_day = F.col("clock")
    group_keys = ["realtor_id", "work_date"]
    valid_swipes = filter_valid_swipes(events).withColumns(
        {
            "work_date": action_time.cast("date"),
            "clock": micros_since_midnight(action_time),
        }
    )
    swipes = with_running_aggregates(
        valid_swipes,
        group_keys,
        ["clock", "id"],
        since=last_before(time_of_day),
        was_inside=last_before(is_entry()),
    )
    stay_micros = F.when(is_exit() & F.col("was_inside"), time_of_day - F.col("since"))
    stays = swipes.withColumn("stay", stay_micros)
    return stays.groupBy(*group_keys).agg(
        F.min(F.when(is_entry(), action_time)).alias("first_entry"),
        F.max(F.when(is_exit(), action_time)).alias("last_exit"),
        F.count("stay").alias("stays"),
        F.coalesce(F.sum("stay"), F.lit(0)).alias("worked_micros"),
        (F.count("*") - 2 * F.count("stay")).alias("unpaired"),
    )
