"""Batch job that applies all change feeds and business rules in a single run."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of
from estate_analytics.jobs.backlog import restated
from estate_analytics.jobs.effects import SALE_BONUS_LEDGER, room_writes, sale_writes
from estate_analytics.operators import cascade
from estate_analytics.operators.attendance import with_lateness_and_overtime
from estate_analytics.operators.bonuses import BALANCES
from estate_analytics.operators.cascade import FEEDS
from estate_analytics.operators.deal_rules import with_object_id
from estate_analytics.operators.feeds import (
    DELETE,
    DELETED,
    INSERT,
    UPDATE,
    deduplicate_changes,
)
from estate_analytics.operators.integrity import with_unknown_reference
from estate_analytics.operators.joins import skew_join
from estate_analytics.operators.pricing import derive_listing_cost
from estate_analytics.operators.screening import is_accepted
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Replace, Upsert, WriteOperation
from estate_analytics.sources.tables import Source
from estate_analytics.sources.warehouse import Warehouse

Feeds = Mapping[str, DataFrame]

# Journals store full change records and track what was processed. Only these columns are returned.
OUTPUT_COLUMNS = {
    "deal_changes": (
        "seq",
        "op",
        "object_id",
        "realtor_id",
        "verdict",
        "price_warning",
    ),
    "listing_changes": ("seq", "op", "object_id", "verdict"),
    "room_requests": ("seq", "object_id", "verdict", "excess"),
    "badge_events": ("seq", "realtor_id", "verdict", "late_micros", "overtime_micros"),
}
# Snapshot of each listing's stored state before its first change.
ORIGINS_TABLE = "listing_origins"


def cascade_all_rules(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply all feeds and badge swipes with every rule enabled, and return each change's verdict.

    A sale is validated against the state of its listing at event time. An accepted sale updates
    the deal, the bonus balance, the audit log and the listing's status. The status update
    recomputes the listing's price, which is appended to the price history. Rooms must fit the
    listing's area at event time. A swipe that adds lateness or overtime updates its realtor, which
    also formats their phone number.

    A late-arriving change triggers a full replay of its listing, and of any listing whose
    withdrawals then see a different balance. This job replaces the per-feed jobs; do not run both
    on the same target.
    """
    warehouse = Warehouse(spark, source, target)
    with ScratchDir(spark) as scratch:
        warehouse.publish(
            *_build_feed_writes(warehouse, scratch), *_build_swipe_writes(warehouse)
        )
    return _union_all(
        warehouse.table(_journal(feed)).select(F.lit(feed).alias("feed"), *columns)
        for feed, columns in OUTPUT_COLUMNS.items()
    )


def _journal(feed: str) -> str:
    return f"{feed}_journal"


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _get_pending_changes(warehouse: Warehouse, scratch: ScratchDir) -> Feeds:
    def read_unprocessed(feed: str, *operations: str) -> DataFrame:
        return deduplicate_changes(
            warehouse.not_yet_in(_journal(feed), warehouse.table(feed)), *operations
        )

    sales = with_object_id(read_unprocessed("deal_changes", INSERT, UPDATE, DELETE))
    changes = (
        derive_listing_cost(
            read_unprocessed("listing_changes", INSERT, UPDATE, DELETE)
        ),
        read_unprocessed("room_requests"),
        with_unknown_reference(sales, warehouse, ["realtor_id"], "new_"),
    )
    return dict(zip(FEEDS, map(scratch.keep, changes)))


def _build_feed_writes(
    warehouse: Warehouse, scratch: ScratchDir
) -> list[WriteOperation]:
    pending = _get_pending_changes(warehouse, scratch)
    affected_ids = _union_all(
        changes.select("object_id") for changes in pending.values()
    )
    facts = current_facts = scratch.keep(
        cascade.get_stored_listing_facts(affected_ids, warehouse)
    )
    if ORIGINS_TABLE in warehouse.folder:
        result, earlier, facts = _validate_with_history(
            warehouse, pending, current_facts, scratch
        )
    else:
        result = cascade.run_cascade(
            pending, facts, _get_preexisting_balances(warehouse), scratch
        )
        earlier = {}

    validated = result.judged
    journal_writes = (
        restated(_journal(feed), validated[feed], earlier.get(feed)) for feed in FEEDS
    )
    return [
        *_build_listing_writes(warehouse, result, earlier, facts),
        *room_writes(validated["room_requests"], earlier.get("room_requests")),
        *sale_writes(
            warehouse, validated["deal_changes"], earlier.get("deal_changes"), scratch
        ),
        *chain.from_iterable(journal_writes),
        Append(
            ORIGINS_TABLE,
            warehouse.not_yet_in(ORIGINS_TABLE, current_facts, "object_id"),
        ),
    ]


def _build_listing_writes(
    warehouse: Warehouse,
    result: cascade.CascadeResult,
    earlier: Feeds,
    facts: DataFrame,
) -> list[WriteOperation]:
    """Build the listing and price history writes, reverting the effects of ``earlier`` verdicts."""
    writes = result.listing_writes
    superseded_keys = None
    history = writes.where(~F.col(DELETED)).select(
        "object_id", "new_price", F.col("ts").alias("date_changed"), "cause", "seq"
    )
    if earlier:
        superseded_keys = _union_all(
            earlier[feed].select(F.lit(feed).alias("cause"), "seq") for feed in FEEDS
        )
        sold = facts.join(
            earlier["deal_changes"].where(is_accepted()), "object_id", "left_semi"
        )
        writes = _union_all([writes, cascade.build_restore_writes(sold)])
    upserts = cascade.build_listing_upserts(
        writes, result.judged["listing_changes"], warehouse.listings
    )
    return [
        Upsert("listings", upserts),
        *restated("price_history", history, superseded_keys, cause="cause", seq="seq"),
    ]


def _validate_with_history(
    warehouse: Warehouse, pending: Feeds, current_facts: DataFrame, scratch: ScratchDir
) -> tuple[cascade.CascadeResult, Feeds, DataFrame]:
    """Return the cascade result, the journal entries it supersedes, and its initial listing facts.

    The replay set starts as the listings with a late-arriving change. It is expanded until every
    withdrawal on the remaining listings has a verdict consistent with its realtor's first credit.
    """
    journals = {feed: warehouse.table(_journal(feed)) for feed in FEEDS}
    replay_ids = scratch.keep(_find_late_change_listings(pending, journals))
    while True:
        replay_flags = replay_ids.withColumn("redone", F.lit(True))
        flagged_journals = {
            feed: skew_join(df, replay_flags, ["object_id"], nulls_match=True)
            for feed, df in journals.items()
        }
        earlier = {
            feed: scratch.keep(df.where("redone"))
            for feed, df in flagged_journals.items()
        }
        changes = {
            feed: df.union(earlier[feed].select(*df.columns))
            for feed, df in pending.items()
        }
        original_facts = warehouse.table(ORIGINS_TABLE).join(
            replay_ids, "object_id", "left_semi"
        )
        facts = scratch.keep(
            current_facts.join(replay_ids, "object_id", "left_anti").unionByName(
                original_facts
            )
        )
        retained_deals = flagged_journals["deal_changes"].where(
            F.col("redone").isNull()
        )
        opening_credits = scratch.keep(
            cascade.get_first_credits(
                retained_deals.where(is_accepted()),
                _get_preexisting_balances(warehouse),
            )
        )
        result = cascade.run_cascade(changes, facts, opening_credits, scratch)

        first_credits = cascade.get_first_credits(
            result.judged["deal_changes"].where(is_accepted()), opening_credits
        )
        invalidated_ids = scratch.keep(
            cascade.find_invalidated_listings(retained_deals, first_credits)
        )
        if invalidated_ids.isEmpty():
            return result, {} if replay_ids.isEmpty() else earlier, facts
        replay_ids = replay_ids.union(invalidated_ids)


def _find_late_change_listings(pending: Feeds, journals: Feeds) -> DataFrame:
    """Find listings with a pending change that may take effect before an already processed one."""

    def aggregate_offsets(
        feeds: Feeds, agg_func: Callable[[str], Column], alias: str
    ) -> DataFrame:
        offsets = _union_all(
            df.select("object_id", "ts", F.col("seq").alias(feed))
            for feed, df in feeds.items()
        )
        aggregates = F.struct(
            *[agg_func(column).alias(column) for column in ("ts", *FEEDS)]
        )
        return offsets.groupBy("object_id").agg(aggregates.alias(alias))

    first, last = F.col("first"), F.col("last")
    is_late = (first["ts"] <= last["ts"]) | any_of(
        first[feed] < last[feed] for feed in FEEDS
    )
    bounds = aggregate_offsets(pending, F.min, "first").join(
        aggregate_offsets(journals, F.max, "last"), "object_id"
    )
    return bounds.where(is_late).select("object_id")


def _get_preexisting_balances(warehouse: Warehouse) -> DataFrame:
    """Return realtors whose balance predates all recorded sales, with a minimal first credit."""
    balances = warehouse.stored_or_empty("bonuses", BALANCES).dropna(subset="bonus")
    payees = balances.select(F.col("realtor_id").alias("payee"))
    if SALE_BONUS_LEDGER in warehouse.folder:
        no_prior_balance = warehouse.table(SALE_BONUS_LEDGER).where(~F.col("was_open"))
        payees = payees.join(
            no_prior_balance.select("payee").distinct(), "payee", "left_anti"
        )
    return payees.withColumn("first_credit", F.lit(-(2**63)))


def _build_swipe_writes(warehouse: Warehouse) -> list[WriteOperation]:
    events = warehouse.badge_events.withColumnRenamed("id", "seq")
    pending = with_lateness_and_overtime(
        warehouse.not_yet_in(_journal("badge_events"), events)
    )
    validated = cascade.validate_swipes(pending, warehouse).select(
        *OUTPUT_COLUMNS["badge_events"]
    )
    return [
        Replace(
            "realtors", cascade.apply_swipes_to_realtors(warehouse.realtors, pending)
        ),
        Append(_journal("badge_events"), validated),
    ]
