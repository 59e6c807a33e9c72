"""Date and time arithmetic that is independent of the session time zone."""

import calendar
from datetime import date, time, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
ONE_DAY = timedelta(days=1)


class DateRange(NamedTuple):
    """A date range, inclusive at both ends."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> Self:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> Self:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def strictly_between(cls, after: date, before: date) -> Self:
        return cls(after + ONE_DAY, before - ONE_DAY)


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month_end = DateRange.month(year, month_index + 1).last
    return month_end.replace(day=min(day.day, month_end.day))


def _whole_months_ordered(earlier: Column, later: Column) -> Column:
    months = 12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)
    return months - (F.day(later) < F.day(earlier)).cast("int")


def _calendar_age_ordered(earlier: Column, later: Column) -> Column:
    days = F.day(later) - F.day(earlier)
    remaining_days = F.when(days < 0, days + F.day(F.last_day(earlier))).otherwise(days)
    return 30 * _whole_months_ordered(earlier, later) + remaining_days


def whole_months_between(start: Column, end: Column) -> Column:
    """Count the complete months from start to end, negative if end precedes start.

    A month is complete once the same day of month is reached, so 31 January to 28 February is 0.
    """
    return F.when(start <= end, _whole_months_ordered(start, end)).otherwise(
        -_whole_months_ordered(end, start)
    )


def calendar_age_days(start: Column, end: Column) -> Column:
    """Count the days from start to end at 30 per whole month, negative if end precedes start."""
    return F.when(start <= end, _calendar_age_ordered(start, end)).otherwise(
        -_calendar_age_ordered(end, start)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week that contains the timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def micros_of(clock: time) -> int:
    """Convert a time of day to microseconds since midnight."""
    seconds = (clock.hour * 60 + clock.minute) * 60 + clock.second
    return seconds * MICROS_PER_SECOND + clock.microsecond


def micros_since_midnight(timestamp: Column) -> Column:
    """Return the time of day of a local timestamp, in microseconds."""
    since_midnight = timestamp - timestamp.cast("date").cast("timestamp_ntz")
    # Casting an interval to long truncates to whole seconds, so scale it up first.
    return (since_midnight * MICROS_PER_SECOND).cast("long")


def format_time_of_day(timestamp: Column) -> Column:
    """Format the time of day of a local timestamp as HH:mm:ss.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    parts = (F.hour(timestamp), F.minute(timestamp), F.second(timestamp))
    return F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])
