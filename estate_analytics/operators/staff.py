"""New-hire validation and payroll for realtors."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import all_matching_labels
from estate_analytics.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE
from estate_analytics.functions.numeric import integer_divide
from estate_analytics.functions.people import (
    format_phone,
    name_is_valid,
    passport_is_valid,
)
from estate_analytics.operators.attendance import TOTAL_COLUMNS
from estate_analytics.operators.ordering import number_rows
from estate_analytics.operators.screening import ACCEPTED
from estate_analytics.sources.schemas import MONEY

TeamGoal = Literal["no_overtime", "no_lateness"]
TOTAL_COLUMN_BY_GOAL = {"no_overtime": "overtime_micros", "no_lateness": "late_micros"}

# Payroll parameters. Percentages apply to the base salary; allowances are in roubles.
LATENESS_INTERVAL_MICROS = 10 * MICROS_PER_MINUTE
MILD_LATENESS_MICROS = MICROS_PER_HOUR
MILD_PERCENT_PER_INTERVAL = 5
SEVERE_PERCENT_PER_INTERVAL = 20
OVERTIME_PERCENT_PER_HOUR = 10
RANK_PERCENT = 25
BELOW_MEAN_ALLOWANCE = 500
USUAL_ALLOWANCE = 200
TEAM_ALLOWANCE = 300


def validate_hires(hires: DataFrame, digits_only: bool = False) -> DataFrame:
    """Add ``passport_ok``, ``name_ok``, ``broken_rules`` and the first violation as ``verdict``."""
    checks = {
        "passport_ok": passport_is_valid(F.col("passport"), digits_only),
        "name_ok": name_is_valid(),
    }
    rules = {"bad_passport": ~F.col("passport_ok"), "bad_name": ~F.col("name_ok")}
    checked = hires.withColumns(checks).withColumn(
        "broken_rules", all_matching_labels(rules)
    )
    return checked.withColumn(
        "verdict", F.coalesce(F.get("broken_rules", 0), F.lit(ACCEPTED))
    )


def format_phones(realtors: DataFrame) -> DataFrame:
    """Format ``contacts`` as a phone number."""
    return realtors.withColumn("contacts", format_phone(F.col("contacts")))


def compute_payroll(
    staff: DataFrame, month: int, team_goal: TeamGoal = "no_overtime"
) -> DataFrame:
    """Compute each realtor's ``salary_rank`` and ``pay`` from base salary and attendance totals.

    Pay is the sum of the base salary, a performance component, two flat allowances, and a rank bonus
    for odd ranks in odd months and even ranks in even months. ``staff`` is scanned several times.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    base_salary = F.col("base_salary")
    mean_salary = staff.agg(
        F.round(F.try_divide(F.sum(base_salary), F.count(base_salary)), 2)
    ).scalar()
    goal_met = staff.agg(F.max(TOTAL_COLUMN_BY_GOAL[team_goal])).scalar() == 0
    earns_rank_bonus = F.col("salary_rank") % 2 == month % 2
    pay = (
        base_salary
        + _percent_of(base_salary, _performance_percent())
        + F.when(base_salary < mean_salary, BELOW_MEAN_ALLOWANCE).otherwise(
            USUAL_ALLOWANCE
        )
        + F.when(goal_met, TEAM_ALLOWANCE).otherwise(0)
        + _percent_of(base_salary, F.when(earns_rank_bonus, RANK_PERCENT).otherwise(0))
    )
    ranked = number_rows(
        staff.select("id", base_salary, *TOTAL_COLUMNS),
        [base_salary.desc_nulls_first(), "id"],
        "salary_rank",
    )
    return ranked.select("id", "salary_rank", pay.cast(MONEY).alias("pay"))


def _performance_percent() -> Column:
    """Return 100 plus an overtime bonus if never late, otherwise minus an uncapped lateness penalty."""
    late_micros = F.col("late_micros")
    overtime_bonus = OVERTIME_PERCENT_PER_HOUR * integer_divide(
        F.col("overtime_micros"), MICROS_PER_HOUR
    )
    is_mild = late_micros <= MILD_LATENESS_MICROS
    penalty_rate = F.when(is_mild, MILD_PERCENT_PER_INTERVAL).otherwise(
        SEVERE_PERCENT_PER_INTERVAL
    )
    return 100 + F.when(late_micros == 0, overtime_bonus).otherwise(
        -penalty_rate * integer_divide(late_micros, LATENESS_INTERVAL_MICROS)
    )


def _percent_of(amount: Column, percent: Column) -> Column:
    """Compute a percentage of ``amount`` exactly, then round half to even to two decimal places."""
    return F.bround(amount * percent.cast("decimal(15, 0)") * F.lit(Decimal("0.01")), 2)
