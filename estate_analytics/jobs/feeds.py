"""Jobs that apply change data capture (CDC) feeds to the stored tables.

Each run applies only unprocessed changes, split into ``increments`` separately committed batches.
See ``backlog`` for how duplicates, late-arriving changes and interrupted runs are handled.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.functions.conditions import first_matching_label, is_true
from estate_analytics.jobs import effects
from estate_analytics.jobs.backlog import Ledger, backlog, restated
from estate_analytics.operators import deal_rules, room_updates
from estate_analytics.operators.bonuses import BONUS_RATE
from estate_analytics.operators.feeds import (
    REVOKED,
    as_upserts,
    get_latest_unapplied_changes,
    filter_row_changes,
)
from estate_analytics.operators.pricing import (
    capture_price_history,
    derive_listing_cost,
)
from estate_analytics.operators.screening import ACCEPTED, is_accepted, split_by_verdict
from estate_analytics.sources.schemas import DEAL_VALUE_COLUMNS, LISTING_VALUE_COLUMNS
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Replace, Upsert
from estate_analytics.sources.tables import Source
from estate_analytics.sources.warehouse import Warehouse


def merge_deal_changes(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Apply upserts and deletes from the deal change feed, without business rules.

    The highest ``seq`` per deal wins, so a late-arriving change cannot overwrite a newer one or
    restore a deleted deal.
    """
    warehouse = Warehouse(spark, source, target)
    ledger_table = "merged_deal_changes"
    with ScratchDir(spark) as scratch:
        feed = filter_row_changes(warehouse.deal_changes)
        for changes in backlog(warehouse, ledger_table, feed, increments, scratch):
            ledger_entries = changes.select("seq", "deal_id").distinct()
            applied = warehouse.stored_or_empty(ledger_table, ledger_entries.schema)
            latest_changes = get_latest_unapplied_changes(changes, applied, "deal_id")
            warehouse.publish(
                Upsert(
                    "deals",
                    as_upserts(latest_changes, "deal_id", DEAL_VALUE_COLUMNS, "new_"),
                ),
                Append(ledger_table, ledger_entries),
            )
    return warehouse.deals.select("id", *DEAL_VALUE_COLUMNS, "last_seq")


def process_listing_changes(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 1,
) -> DataFrame:
    """Apply the listing change feed, deriving asking prices and recording price history."""
    warehouse = Warehouse(spark, source, target)
    ledger_table = "applied_listing_changes"
    with ScratchDir(spark) as scratch:
        feed = derive_listing_cost(filter_row_changes(warehouse.listing_changes))
        for changes in backlog(warehouse, ledger_table, feed, increments, scratch):
            ledger_entries = changes.select("seq", "object_id").distinct()
            applied = warehouse.stored_or_empty(ledger_table, ledger_entries.schema)
            latest_changes = get_latest_unapplied_changes(changes, applied, "object_id")
            warehouse.publish(
                Upsert(
                    "listings",
                    as_upserts(latest_changes, "object_id", LISTING_VALUE_COLUMNS),
                ),
                Append("price_history", capture_price_history(changes).distinct()),
                Append(ledger_table, ledger_entries),
            )
    return warehouse.listings.select("id", *LISTING_VALUE_COLUMNS, "last_seq")


def accrue_bonuses(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 3,
    rate: Decimal = BONUS_RATE,
    strict: bool = False,
) -> DataFrame:
    """Update each realtor's bonus balance from the deal change feed.

    ``bonus`` credits a corrected sale a second time. ``net_bonus`` excludes the superseded credit.
    """
    warehouse = Warehouse(spark, source, target)
    ledger_table = effects.ACCRUAL_LEDGER
    with ScratchDir(spark) as scratch:
        feed = filter_row_changes(warehouse.deal_changes)
        for changes in backlog(warehouse, ledger_table, feed, increments, scratch):
            deduplicated = changes.distinct().withColumn(REVOKED, F.lit(False))
            validated, prior_entries, writes = effects.move_bonuses(
                warehouse, ledger_table, deduplicated, scratch, rate
            )
            _, rejected = split_by_verdict(
                validated.select(*feed.columns, "verdict")
            ).checked(strict)
            warehouse.publish(
                *writes, *restated("rejected_bonus_changes", rejected, prior_entries)
            )
    bonus = F.col("bonus")
    net_bonus = F.coalesce(bonus - F.col("superseded"), bonus).alias("net_bonus")
    open_balances = warehouse.table("bonuses").where(bonus.isNotNull())
    return open_balances.select("realtor_id", bonus, net_bonus)


def process_deal_changes(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Validate and apply deal changes, and return the verdict for each change.

    Accepted changes update the deals, listing statuses, bonus balances and the log. Deleting a
    sale is always accepted, but only debits a realtor who has a balance. ``sale_bonus_ledger``
    records why an accepted change did not affect a bonus, such as an out-of-range price.
    """
    warehouse = Warehouse(spark, source, target)
    warehouse.expect_changes("listings", "deals")
    with ScratchDir(spark) as scratch:
        ledger = Ledger(warehouse, "deal_verdicts", "object_id", scratch)
        feed = filter_row_changes(warehouse.deal_changes)
        for changes in backlog(warehouse, ledger.name, feed, increments, scratch):
            validated, prior_entries = effects.judge_sales(
                warehouse, ledger, changes, scratch
            )
            validation_result = split_by_verdict(
                validated.select(*feed.columns, "verdict")
            )
            accepted, rejected = validation_result.checked(strict)
            writes = warehouse.prepared(
                partial(effects.status_writes, warehouse, accepted),
                partial(
                    effects.sale_writes, warehouse, validated, prior_entries, scratch
                ),
                partial(restated, "rejected_deal_changes", rejected, prior_entries),
                partial(restated, ledger.name, validated, prior_entries),
            )
            warehouse.publish(*writes)
    return warehouse.table(ledger.name).select(
        "seq", "op", "deal_id", "verdict", "price_warning"
    )


def admit_room_requests(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Insert requested rooms that fit their listing's area, and return each request's verdict."""
    warehouse = Warehouse(spark, source, target)
    warehouse.expect_changes("listing_rooms")
    with ScratchDir(spark) as scratch:
        ledger = Ledger(warehouse, effects.ROOM_LEDGER, "object_id", scratch)
        feed = warehouse.room_requests
        for requests in backlog(warehouse, ledger.name, feed, increments, scratch):
            validated, prior_entries = effects.judge_rooms(
                warehouse, ledger, requests, scratch
            )
            warehouse.publish(
                *effects.room_writes_with_ledger(validated, prior_entries, strict)
            )
    return warehouse.table(ledger.name).select("seq", "object_id", "excess", "verdict")


def remeasure_rooms(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Apply room requests as area updates to existing rooms, and return each request's verdict.

    A request targets the initially largest room with the same listing and type. The new area must
    fit in addition to all of the listing's rooms, including the target room's old area.
    """
    warehouse = Warehouse(spark, source, target)
    with ScratchDir(spark) as scratch:
        ledger = Ledger(warehouse, "room_update_verdicts", "object_id", scratch)
        feed = warehouse.room_requests
        for requests in backlog(warehouse, ledger.name, feed, increments, scratch):
            prior_entries = ledger.overtaken_by(requests, whole=True)
            updates = (
                requests
                if prior_entries is None
                else requests.union(prior_entries.select(*requests.columns))
            )
            rooms = scratch.keep(
                room_updates.get_affected_rooms(
                    requests, warehouse.listing_rooms, prior_entries
                )
            )
            validated = room_updates.validate_room_updates(
                updates.distinct(), warehouse.listings, rooms, scratch.keep
            )
            validated = scratch.keep(validated)
            validation_result = split_by_verdict(
                validated.select(*feed.columns, "excess", "verdict")
            )
            warehouse.publish(
                Upsert(
                    "listing_rooms",
                    room_updates.apply_room_updates(rooms, validated),
                    ["object_id"],
                ),
                *restated(
                    "rejected_room_updates",
                    validation_result.checked(strict).rejected,
                    prior_entries,
                ),
                *restated(ledger.name, validated, prior_entries),
            )
    return warehouse.table(ledger.name).select(
        "seq", "object_id", "old_square", "excess", "verdict"
    )


def _validate_and_store_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    rule_name: str,
    violates_rule: Column,
    strict: bool,
) -> DataFrame:
    """Validate sales against one rule, write accepted and rejected tables, and return the union."""
    table_names = (f"{rule_name}_accepted", f"{rule_name}_rejected")
    with ScratchDir(sales.sparkSession) as scratch:
        validated = scratch.keep(
            sales.withColumn(
                "verdict", first_matching_label({rule_name: violates_rule}, ACCEPTED)
            )
        )
        warehouse.publish(
            *map(Replace, table_names, split_by_verdict(validated).checked(strict))
        )
    accepted, rejected = map(warehouse.table, table_names)
    return accepted.unionByName(rejected).withColumn("rejected", ~is_accepted())


def reject_resales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    reject_status: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Validate inserted and updated sales in one batch against their listings' stored status.

    The legacy rule rejects listings that are *for sale*. ``already_sold`` flags the rows it was
    intended to reject, and ``reject_status=False`` rejects those instead.
    """
    warehouse = Warehouse(spark, source, target)
    sales = deal_rules.with_stored_status(warehouse.deal_changes, warehouse.listings)
    validated = _validate_and_store_sales(
        warehouse, sales, "resale", F.col("status") == reject_status, strict
    )
    already_sold = is_true(~F.col("status")).alias("already_sold")
    return validated.select("seq", "deal_id", "object_id", "rejected", already_sold)


def reject_low_rated_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    limit: float = defaults.MIN_SELLABLE_RATE,
    strict: bool = False,
) -> DataFrame:
    """Validate new sales, rejecting those whose listing has any rating below ``limit``."""
    warehouse = Warehouse(spark, source, target)
    sales = deal_rules.with_lowest_rate(warehouse.deal_changes, warehouse.ratings)
    validated = _validate_and_store_sales(
        warehouse, sales, "low_rated", F.col("lowest_rate") < limit, strict
    )
    return validated.select("seq", "deal_id", "object_id", "lowest_rate", "rejected")
