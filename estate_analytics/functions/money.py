"""Price, commission and loan calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(cost_col: str = "cost", area_col: str = "square") -> Column:
    """Return the price per square metre, or null if either input is null or the area is zero."""
    return F.try_divide(cost_col, area_col)


def cost_from_unit_price() -> Column:
    """Derive a listing's asking price from its area and manually entered unit price."""
    return F.col("square") * F.col("cost_per_m2")


def commission(revenue: Column, rate: float, fixed_fee: float) -> Column:
    """Return a share of the revenue plus a fixed fee, or null if the revenue is null."""
    return revenue * rate + fixed_fee


def annuity_payment(principal: Column, annual_percent: float, months: int) -> Column:
    """Return the fixed monthly payment that repays the principal with interest."""
    if months < 1:
        raise ValueError(f"A loan runs for at least one month, not {months}")
    if annual_percent == 0:
        return principal / months
    monthly_rate = annual_percent / 1200
    return principal * (monthly_rate / (1 - (1 + monthly_rate) ** -months))
