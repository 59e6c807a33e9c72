"""Floating-point helpers whose results do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which a value is considered equal to a mean.
MEAN_TOLERANCE = 1e-12


def round_float_error(value: Column, decimals: int = 9) -> Column:
    """Round off trailing digits that only reflect floating-point error."""
    return F.round(value, decimals)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals, ties away from zero, including ties masked by floating-point error."""
    scaled = value * 100
    nearest = F.rint(scaled)
    # Spark's ``round`` converts through a decimal, so reserve it for the few values close to a tie.
    use_fast_path = (
        (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12) & (nearest != 0)
    )
    return F.when(use_fast_path, nearest / 100).otherwise(
        F.round(round_float_error(value), 2)
    )


def stable_mean(col_name: str) -> Column:
    """Return a column's mean clamped to its min and max, so it is exact for identical values."""
    return F.least(F.greatest(F.avg(col_name), F.min(col_name)), F.max(col_name))


def below_mean(value_col: str, mean_col: str) -> Column:
    """Check whether the value is below the mean by more than the tolerance."""
    return F.col(mean_col) - F.col(value_col) > MEAN_TOLERANCE * F.abs(mean_col)


def above_mean(value_col: str, mean_col: str) -> Column:
    """Check whether the value is above the mean by more than the tolerance."""
    return F.col(value_col) - F.col(mean_col) > MEAN_TOLERANCE * F.abs(mean_col)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from base to value, or null if the base is zero."""
    return (F.try_divide(value, base) - 1) * 100


def add_present(left: Column, right: Column) -> Column:
    """Add two values with ``sum`` semantics: skip a null, and return null if both are null."""
    return F.coalesce(left + right, left, right)


def count_distinct_below_64(value: Column) -> Column:
    """Count distinct integers from 0 to 63 with a bitmask, which avoids shuffling the values."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.cast("int"))
    return F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).cast("long")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact over the whole bigint range."""
    return F.call_function("div", dividend, F.lit(divisor))
