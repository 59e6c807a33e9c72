"""Validate all three feeds together, so that each rule sees the effects of the other feeds.

``seq`` values are not comparable across feeds, and ``ts`` is not guaranteed to increase with
``seq``. Each change's effective time is therefore the running maximum of ``ts`` within its feed and
listing. This preserves each feed's order while interleaving the feeds by time. Ties are broken by
feed: listing changes first, then rooms, then sales.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import (
    first_matching_label,
    is_true,
    map_code_to_label,
)
from estate_analytics.functions.numeric import add_present
from estate_analytics.functions.people import format_phone_idempotent
from estate_analytics.operators.attendance import TOTAL_COLUMNS
from estate_analytics.operators.bonuses import NO_BALANCE, bonus_objection, payee
from estate_analytics.operators.deal_rules import (
    is_incomplete,
    find_low_rated_listings,
    price_warning,
    static_rejection_reason,
    resulting_status,
    verdict_for_status,
)
from estate_analytics.operators.feeds import (
    DELETE,
    DELETED,
    INSERT,
    latest_per_key,
    op_is,
)
from estate_analytics.operators.integrity import with_unknown_reference
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.ordering import (
    last_before,
    max_before,
    with_running_aggregates,
)
from estate_analytics.operators.room_rules import validate_room_requests
from estate_analytics.operators.screening import ACCEPTED, is_accepted
from estate_analytics.operators.summaries import room_totals, summed
from estate_analytics.sources.schemas import LISTING_VALUE_COLUMNS
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.tables import Tables

FEEDS = ("listing_changes", "room_requests", "deal_changes")
LISTING_FEED, ROOM_FEED, DEAL_FEED = range(3)
ORDER_COLUMNS = ["at", "feed", "seq"]


class CascadeResult(NamedTuple):
    """Each feed's changes with their verdicts.

    ``listing_writes`` has one row per write to a listing, from either the listing feed or a sale,
    with the resulting ``status``, ``cost`` and unit price (``new_price``).
    """

    judged: Mapping[str, DataFrame]
    listing_writes: DataFrame


def run_cascade(
    changes: Mapping[str, DataFrame],
    listing_facts: DataFrame,
    first_credits: DataFrame,
    scratch: ScratchDir,
) -> CascadeResult:
    """Validate deduplicated changes from all three feeds.

    ``listing_facts`` comes from ``get_stored_listing_facts``, and ``first_credits`` from
    ``get_first_credits`` applied to the other sales. Listing changes must include their derived
    cost, and sales their ``object_id`` and ``unknown_reference`` flag. The timeline holds only the
    columns that the rules read; the rest are joined back afterwards.
    """
    listing_changes, room_requests, deal_changes = (changes[feed] for feed in FEEDS)
    timeline = _build_timeline(listing_changes, room_requests, deal_changes, scratch)
    events = scratch.keep(_with_listing_state(timeline, listing_facts))

    capacity = events.where(_is_from_feed(ROOM_FEED)).select(
        "seq", "room_area", "listing.known", F.col("listing.square").alias("area")
    )
    validated_rooms = validate_room_requests(
        scratch.keep(room_requests.join(capacity, "seq")), scratch
    )

    rejected_withdrawals = _find_rejected_withdrawals(
        events, first_credits, scratch
    ).select("seq", F.lit(DEAL_FEED).alias("feed"), F.lit(NO_BALANCE).alias("refusal"))
    resolved = events.where(~_is_from_feed(ROOM_FEED)).join(
        rejected_withdrawals, ["feed", "seq"], "left"
    )
    resolved = resolved.withColumn("objection", F.coalesce("objection", "refusal"))
    projected = resolved.select(
        *ORDER_COLUMNS, "ts", "op", "object_id", "listing", "objection"
    )
    validated = scratch.keep(_with_status_verdicts(projected))

    asking_price = F.when(F.col("rewritten"), _cost_on_write()).otherwise(
        F.col("listing.cost")
    )
    verdicts = validated.where(_is_from_feed(DEAL_FEED)).select(
        "seq", "verdict", asking_price.alias("asked")
    )
    derived_columns = {
        "realtor_id": F.coalesce("new_realtor_id", "old_realtor_id"),
        "price_warning": price_warning(F.col("asked")),
    }
    validated_feeds = (
        listing_changes.withColumn("verdict", F.lit(ACCEPTED)),
        scratch.keep(
            validated_rooms.select(*room_requests.columns, "excess", "verdict")
        ),
        scratch.keep(
            deal_changes.join(verdicts, "seq")
            .withColumns(derived_columns)
            .drop("asked")
        ),
    )
    return CascadeResult(
        dict(zip(FEEDS, validated_feeds)), _build_listing_writes(validated)
    )


def get_stored_listing_facts(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return any ``stored`` listing, ``room_area`` and ``low_rated`` per changed ``object_id``."""
    stored_versions = select_with_key(
        tables.listings.withColumn("stored", _listing_version_struct(F.lit(True))),
        "object_id",
        "stored",
    )
    listings, ratings, rooms = (
        prefilter_by_batch_keys(changes, table, "object_id")
        for table in (stored_versions, tables.ratings, tables.listing_rooms)
    )
    listing_facts = changes.select("object_id").dropna().distinct()
    for summary in (listings, find_low_rated_listings(ratings), room_totals(rooms)):
        listing_facts = listing_facts.join(summary, "object_id", "left")
    return listing_facts


def get_first_credits(
    accepted_changes: DataFrame, first_credits: DataFrame
) -> DataFrame:
    """Return each ``payee``'s ``first_credit`` across accepted deal changes and ``first_credits``."""
    credits = accepted_changes.where(~op_is(DELETE) & bonus_objection().isNull())
    return _merge_first_credits(credits.withColumn("payee", payee()), first_credits)


def find_invalidated_listings(
    validated_changes: DataFrame, first_credits: DataFrame
) -> DataFrame:
    """Return listings with a withdrawal whose verdict is inconsistent with ``first_credits``."""
    withdrawals = validated_changes.where(op_is(DELETE) & bonus_objection().isNull())
    joined = skew_join(
        withdrawals.withColumn("payee", payee()), first_credits, ["payee"]
    )
    return joined.where(_has_balance() != is_accepted()).select("object_id").distinct()


def build_restore_writes(listing_facts: DataFrame) -> DataFrame:
    """Build writes that sort first and restore listings whose sales have all been reverted."""
    existing = listing_facts.where(F.col("stored.known"))
    return existing.select(
        "object_id", "stored.status", "stored.cost", F.lit(False).alias(DELETED)
    )


def build_listing_upserts(
    writes: DataFrame, listing_changes: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build one upsert per written listing: its latest version with its last write applied."""
    positioned = writes.withColumn("position", F.struct(*ORDER_COLUMNS))
    outcomes = positioned.select("object_id", "position", "status", "cost", DELETED)
    last_writes = latest_per_key(outcomes, ["object_id"], "position")
    other_values = F.struct(
        *[name for name in LISTING_VALUE_COLUMNS if name not in ("status", "cost")]
    )
    versions = listing_changes.select("object_id", "seq", other_values.alias("sent"))
    stored = listings.select(
        F.col("id").alias("object_id"), other_values.alias("stored")
    )
    return (
        last_writes.join(latest_per_key(versions, ["object_id"]), "object_id", "left")
        .join(prefilter_by_batch_keys(writes, stored, "object_id"), "object_id", "left")
        .withColumn("rest", F.coalesce("sent", "stored"))
        .select(F.col("object_id").alias("id"), "status", "cost", "rest.*", DELETED)
    )


def validate_swipes(events: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``verdict`` to door swipes: the card must belong to a realtor."""
    checked = with_unknown_reference(events, tables, ["realtor_id"])
    rules = {"unknown_reference": F.col("unknown_reference")}
    return checked.withColumn("verdict", first_matching_label(rules, ACCEPTED))


def apply_swipes_to_realtors(realtors: DataFrame, swipes: DataFrame) -> DataFrame:
    """Add swipe time to each realtor's totals, and format the phone number of updated rows."""
    increments = (
        swipes.groupBy(F.col("realtor_id").alias("id"))
        .agg(F.struct(*map(summed, TOTAL_COLUMNS)).alias("added"))
        .where(F.greatest(*[F.col("added")[name] for name in TOTAL_COLUMNS]) > 0)
    )
    is_updated = F.col("added").isNotNull()
    current_totals = {
        name: F.col(name) if name in realtors.columns else F.lit(0)
        for name in TOTAL_COLUMNS
    }
    new_totals = {
        name: add_present(current_totals[name], F.col("added")[name])
        for name in TOTAL_COLUMNS
    }
    phone = F.when(is_updated, format_phone_idempotent(F.col("contacts"))).otherwise(
        F.col("contacts")
    )
    joined = realtors.join(increments, "id", "left")
    return joined.withColumns({**new_totals, "contacts": phone}).drop("added")


def _is_from_feed(feed: int) -> Column:
    return F.col("feed") == feed


def _is_withdrawal() -> Column:
    return _is_from_feed(DEAL_FEED) & op_is(DELETE)


def _listing_version_struct(exists: Column) -> Column:
    """Build a struct of the listing fields that the rules read."""
    values = [
        F.when(exists, F.col(name)).alias(name)
        for name in ("status", "cost", "square", "cost_per_m2")
    ]
    return F.struct(exists.alias("known"), *values)


def _cost_on_write() -> Column:
    """Recompute the cost, as every write does. A sale keeps the old cost if it cannot be derived."""
    listing = F.col("listing")
    return F.coalesce(listing["square"] * listing["cost_per_m2"], listing["cost"])


def _build_timeline(
    listing_changes: DataFrame,
    room_requests: DataFrame,
    deal_changes: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Union the three feeds and add each change's effective time as ``at``."""
    listing_events = listing_changes.select(
        "seq",
        "op",
        "ts",
        "object_id",
        _listing_version_struct(~op_is(DELETE)).alias("version"),
    )
    room_events = room_requests.select("seq", "ts", "object_id")
    deal_events = deal_changes.select(
        "seq",
        "op",
        "ts",
        "object_id",
        "unknown_reference",
        is_incomplete().alias("incomplete"),
        payee().alias("payee"),
        bonus_objection().alias("unpaid"),
    )
    events = (
        listing_events.withColumn("feed", F.lit(LISTING_FEED))
        .unionByName(
            room_events.withColumn("feed", F.lit(ROOM_FEED)), allowMissingColumns=True
        )
        .unionByName(
            deal_events.withColumn("feed", F.lit(DEAL_FEED)), allowMissingColumns=True
        )
    )
    # The struct compares by feed first, so timestamps from an earlier feed are never the maximum.
    feed_ts = F.struct("feed", "ts")
    with_max_ts = with_running_aggregates(
        events, ["object_id"], ["feed", "seq"], at=max_before(feed_ts)
    )
    return scratch.keep(with_max_ts.withColumn("at", F.greatest("at", feed_ts)["ts"]))


def _with_listing_state(timeline: DataFrame, listing_facts: DataFrame) -> DataFrame:
    """Add the ``listing`` state as of each event, per the listing feed, and its stored summaries.

    ``since`` identifies the last listing change or sale attempt before the event. Withdrawals with
    the same ``since`` as a sale are the ones that could have relisted the property for that sale.
    """
    is_sale_attempt = op_is(INSERT) & ~F.col("incomplete") & ~F.col("unknown_reference")
    ordered = with_running_aggregates(
        timeline,
        ["object_id"],
        ORDER_COLUMNS,
        earlier=last_before(F.col("version")),
        since=last_before(
            F.when(
                _is_from_feed(LISTING_FEED) | is_sale_attempt, F.struct("feed", "seq")
            )
        ),
    )
    static_reason = static_rejection_reason(F.col("incomplete"), F.col("listing.known"))
    rejection_reason = F.when(_is_withdrawal(), F.col("unpaid")).when(
        _is_from_feed(DEAL_FEED), static_reason
    )
    return (
        skew_join(ordered, listing_facts, ["object_id"], sample_from=timeline)
        .withColumn("listing", F.coalesce("version", "earlier", "stored"))
        .withColumn("objection", rejection_reason)
        .drop("version", "earlier", "stored")
    )


def _merge_first_credits(credits: DataFrame, first_credits: DataFrame) -> DataFrame:
    combined = first_credits.select("payee", "first_credit").union(
        credits.select("payee", "seq")
    )
    return combined.groupBy("payee").agg(F.min("first_credit").alias("first_credit"))


def _has_balance() -> Column:
    return is_true(F.col("first_credit") < F.col("seq"))


def _find_rejected_withdrawals(
    events: DataFrame, first_credits: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the sale withdrawals that are rejected because the realtor has no balance.

    A rejected withdrawal leaves its listing sold, so the next sale of it fails, which may leave
    another realtor without a balance. Rejections are monotonic (they only cause more rejections), so
    iterating to a fixed point gives the unique consistent result. Only withdrawals that precede all
    of their realtor's guaranteed credits are candidates, and each iteration rechecks only the
    realtors whose resale the previous iteration may have invalidated.
    """
    sales = events.where(
        _is_from_feed(DEAL_FEED)
        & F.col("objection").isNull()
        & F.col("unpaid").isNull()
    )
    was_sold = (F.col("since.feed") == DEAL_FEED) | ~F.col("listing.status")
    is_resale = op_is(INSERT) & is_true(was_sold)
    columns = "seq", "payee", F.struct("object_id", "since").alias("spell")
    withdrawals = sales.where(op_is(DELETE)).select(*columns)

    def find_unfunded(
        debits: DataFrame, credits: DataFrame, other_credits: DataFrame
    ) -> DataFrame:
        joined = skew_join(
            debits, _merge_first_credits(credits, other_credits), ["payee"]
        )
        return scratch.keep(joined.where(~_has_balance()).drop("first_credit"))

    def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return skew_join(left, right.select(key).distinct(), [key], "inner")

    candidates = find_unfunded(
        withdrawals, sales.where(~op_is(DELETE) & ~is_resale), first_credits
    )
    if candidates.isEmpty():
        return candidates
    # A resale stays valid until every withdrawal since the listing's last sale has been rejected.
    withdrawal_counts = withdrawals.groupBy("spell").agg(F.count("*").alias("supports"))
    resales = semi_join(sales.where(is_resale).select(*columns), candidates, "payee")
    resales = scratch.keep(resales.join(withdrawal_counts, "spell"))
    rejected = candidates.limit(0)
    affected = candidates
    while not affected.isEmpty():
        rejected_counts = rejected.groupBy("spell").agg(F.count("*").alias("supports"))
        valid_resales = semi_join(resales, affected, "payee").join(
            rejected_counts, rejected_counts.columns, "left_anti"
        )
        to_recheck = semi_join(candidates, affected, "payee").join(
            rejected, "seq", "left_anti"
        )
        newly_rejected = find_unfunded(
            to_recheck, valid_resales, first_credits.limit(0)
        )
        rejected = rejected.unionByName(newly_rejected)
        affected = semi_join(resales, newly_rejected, "spell")
    return rejected


def _with_status_verdicts(events: DataFrame) -> DataFrame:
    """Add a ``verdict`` to deal changes, and ``rewritten`` if an earlier one wrote the listing."""
    listing_status = F.col("listing.status")
    # A listing change may set a null status, so its status is not forward-filled. It only resets
    # the status set by earlier sales, after which the listing's own status applies again.
    sets_status = _is_from_feed(LISTING_FEED) | resulting_status().isNotNull()
    # A withdrawal always writes the listing, and so does the first sale of an unsold listing.
    writes_listing = resulting_status().isNotNull() & (
        op_is(DELETE) | ~is_true(~listing_status)
    )
    ordered = with_running_aggregates(
        events,
        ["object_id"],
        ORDER_COLUMNS,
        set_by_sale=last_before(F.when(sets_status, _is_from_feed(DEAL_FEED))),
        status_set=last_before(resulting_status()),
        rewritten=max_before(_is_from_feed(DEAL_FEED) & writes_listing),
    )
    status = F.when(F.col("set_by_sale"), F.col("status_set")).otherwise(listing_status)
    return ordered.withColumn(
        "verdict", F.when(_is_from_feed(DEAL_FEED), verdict_for_status(status))
    )


def _build_listing_writes(validated: DataFrame) -> DataFrame:
    is_deal_write = (
        _is_from_feed(DEAL_FEED)
        & is_accepted()
        & op_is(INSERT, DELETE)
        & F.col("listing.known")
    )
    status = F.when(_is_from_feed(DEAL_FEED), op_is(DELETE)).otherwise(
        F.col("listing.status")
    )
    return validated.where(_is_from_feed(LISTING_FEED) | is_deal_write).select(
        *ORDER_COLUMNS,
        map_code_to_label("feed", dict(enumerate(FEEDS))).alias("cause"),
        "ts",
        "object_id",
        status.alias("status"),
        _cost_on_write().alias("cost"),
        F.try_divide(_cost_on_write(), "listing.square").alias("new_price"),
        (~F.col("listing.known")).alias(DELETED),
    )
