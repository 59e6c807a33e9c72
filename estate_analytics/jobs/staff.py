"""Realtor onboarding and payroll jobs."""

import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import equals_if_given, is_true
from estate_analytics.functions.dates import DateRange
from estate_analytics.jobs.statements import Delete, Update, run_statements
from estate_analytics.operators.attendance import (
    OFFICE_HOURS,
    TOTAL_COLUMNS,
    Schedule,
    attendance_totals,
    with_attendance,
)
from estate_analytics.operators.joins import skew_join
from estate_analytics.operators.screening import is_accepted, split_by_verdict
from estate_analytics.operators.staff import (
    TeamGoal,
    format_phones,
    compute_payroll,
    validate_hires,
)
from estate_analytics.operators.summaries import pay_per_surname
from estate_analytics.sources.schemas import SCHEMAS, conform_schema
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Replace
from estate_analytics.sources.tables import Source, Tables
from estate_analytics.sources.warehouse import Warehouse


def onboard_realtors(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    digits_only: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate the source's realtors as new hires, and store those with a valid passport and name.

    Accepted ids are tracked in a ledger so that no phone number is formatted twice. Rejected hires
    are removed from the stored realtors and revalidated on every run in case they were corrected.
    ``digits_only`` also rejects passports that contain letters.
    """
    warehouse = Warehouse(spark, source, target)
    validated = validate_hires(warehouse.inputs.realtors, digits_only)
    new_hires = warehouse.not_yet_in("hires", validated, "id")
    accepted, rejected = split_by_verdict(new_hires).checked(strict)
    zero_totals = {name: F.lit(0).cast("long") for name in TOTAL_COLUMNS}
    staff = format_phones(conform_schema(accepted, "realtors")).withColumns(zero_totals)
    if "realtors" in warehouse.folder:
        existing_staff = warehouse.realtors.join(new_hires, "id", "left_anti")
        staff = staff.unionByName(existing_staff, allowMissingColumns=True)
    warehouse.publish(
        Replace("realtors", staff),
        Append("hires", accepted.select("id")),
        Replace("rejected_hires", rejected),
    )
    return format_phones(validated).select(
        "id",
        "passport_ok",
        "name_ok",
        is_accepted().alias("accepted"),
        F.col("contacts").alias("phone"),
    )


def monthly_payroll(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    month: int = 5,
    year: int | None = None,
    schedule: Schedule = OFFICE_HOURS,
    team_goal: TeamGoal = "no_overtime",
) -> DataFrame:
    """Compute a month's payroll from badge swipes. Rerunning overwrites that month's rows.

    Assumes ``badge_events`` holds a single pay period. If it holds more, also pass ``year`` to
    filter to that month's swipes. Everyone gets an allowance if all realtors meet ``team_goal``.
    """
    warehouse = Warehouse(spark, source, target)
    if year is None:
        swipes = warehouse.badge_events
        period = f"{month:02d}"
    else:
        swipes = warehouse.during("badge_events", DateRange.month(year, month))
        period = f"{year}-{month:02d}"
    with ScratchDir(spark) as scratch:
        staff = scratch.keep(
            with_attendance(warehouse.realtors, attendance_totals(swipes, schedule))
        )
        payroll = compute_payroll(staff, month, team_goal).withColumn(
            "period", F.lit(period)
        )
        warehouse.publish(
            Replace("realtors", staff), Append("payroll", payroll, label=period)
        )
    return warehouse.folder.read_appended("payroll", period).drop("period")


def roll_over_staff_month(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    first_day: date = date(2023, 5, 1),
    default_salary: Decimal = Decimal(10_000),
    schedule: Schedule = OFFICE_HOURS,
) -> DataFrame:
    """Start a new month: delete earlier swipes, fill missing salaries and recompute attendance.

    Returns every realtor after the rollover, with counts of the swipes this run deleted and
    retained.
    """
    warehouse = Warehouse(spark, source, target)
    is_before_cutoff = is_true(
        F.col("action_time") < F.lit(first_day).cast("timestamp_ntz")
    )
    swipe_counts = warehouse.badge_events.groupBy(F.col("realtor_id").alias("id")).agg(
        F.count_if(is_before_cutoff).alias("cleared_swipes"),
        F.count_if(~is_before_cutoff).alias("kept_swipes"),
    )

    def build_attendance_update(tables: Tables) -> Update:
        totals = attendance_totals(tables.badge_events, schedule)
        new_totals = totals.select(
            F.col("realtor_id").alias("id"), F.struct(*TOTAL_COLUMNS).alias("fresh")
        )
        assignments = {
            name: F.zeroifnull(F.col("fresh")[name]) for name in TOTAL_COLUMNS
        }
        return Update(
            "realtors",
            "true",
            assignments,
            using=new_totals,
            adds_columns=True,
            recheck=False,
        )

    is_salary_missing = F.col("base_salary").isNull() | (F.col("base_salary") == 0)
    salary_update = Update(
        "realtors",
        is_salary_missing,
        {"base_salary": F.lit(default_salary)},
        recheck=False,
    )
    run_statements(
        warehouse,
        [
            Delete("badge_events", is_before_cutoff),
            salary_update,
            build_attendance_update,
        ],
    )
    realtors_with_counts = warehouse.realtors.join(swipe_counts, "id", "left").fillna(
        0, swipe_counts.columns[1:]
    )
    return realtors_with_counts.select(
        "id", "base_salary", *swipe_counts.columns[1:], *TOTAL_COLUMNS
    )


def post_commission_pay(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    rate: float = defaults.COMMISSION_RATE,
    fixed: float = defaults.COMMISSION_FIXED,
    start: date = defaults.COMMISSION_START,
    end: date = defaults.COMMISSION_END,
    surname: str | None = None,
    posting_id: str | None = None,
) -> DataFrame:
    """Post each surname's commission to all realtors with that surname, under the start month.

    Not idempotent by default. Schedulers that retry should pass ``posting_id`` as an idempotency
    key.
    """
    warehouse = Warehouse(spark, source, target)
    commit_markers = {f"posting {posting_id}": True} if posting_id else {}
    posting_id = posting_id or uuid.uuid4().hex
    realtors = warehouse.realtors.where(equals_if_given(s_name=surname))
    commissions = pay_per_surname(
        warehouse.during("deals", DateRange(start, end)), realtors, rate, fixed
    )
    postings = skew_join(realtors, commissions, ["s_name"], "inner").select(
        F.col("id").alias("realtor_id"),
        F.lit(start.month).alias("month"),
        F.lit(start.year).alias("year"),
        F.col("pay").alias("salary"),
    )
    conformed = conform_schema(postings, "salary_postings")
    postings_with_id = conformed.withColumn("posting_id", F.lit(posting_id))
    if warehouse.folder.marks.keys().isdisjoint(commit_markers):
        warehouse.publish(
            Append("salary_postings", postings_with_id), marks=commit_markers
        )
    is_new = is_true(F.col("posting_id") == posting_id).alias("is_new")
    return warehouse.salary_postings.select(*SCHEMAS["salary_postings"].names, is_new)
