"""Validation rules for sales, and the table updates that follow from a recorded sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.defaults import MIN_SELLABLE_RATE
from estate_analytics.functions.conditions import any_of, first_matching_label, is_true
from estate_analytics.functions.dates import format_time_of_day
from estate_analytics.operators.feeds import (
    DELETE,
    DELETED,
    INSERT,
    REVOKED,
    UPDATE,
    deduplicate_changes,
    op_is,
)
from estate_analytics.operators.integrity import with_unknown_reference
from estate_analytics.operators.joins import (
    skew_join,
    skew_join_listings,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.ordering import last_before, with_running_aggregates
from estate_analytics.operators.screening import ACCEPTED, is_accepted
from estate_analytics.operators.summaries import rating_totals
from estate_analytics.sources.schemas import DEAL_VALUE_COLUMNS
from estate_analytics.sources.tables import Tables

# A sale price outside these multiples of the asking price triggers a warning.
LOWEST_RATIO, HIGHEST_RATIO = 0.8, 1.2


def with_object_id(changes: DataFrame) -> DataFrame:
    """Add the listing's ``object_id``, from the old row for deletes and the new row otherwise."""
    object_id = F.when(op_is(DELETE), F.col("old_object_id")).otherwise(
        F.col("new_object_id")
    )
    return changes.withColumn("object_id", object_id)


def is_incomplete() -> Column:
    """Check whether any value column of the new row is null."""
    return any_of(F.col(f"new_{name}").isNull() for name in DEAL_VALUE_COLUMNS)


def price_ratio(asking_price: Column) -> Column:
    """Divide the new sale price by the asking price, which the rule reads in single precision."""
    return F.try_divide("new_cost", asking_price.cast("float").cast("double"))


def is_price_outlier(
    ratio: Column, low: float = LOWEST_RATIO, high: float = HIGHEST_RATIO
) -> Column:
    """Check whether the ratio is non-null and outside ``[low, high]``."""
    return is_true(~ratio.between(low, high))


def price_deviation_alerts(
    changes: DataFrame,
    listings: DataFrame,
    low: float = LOWEST_RATIO,
    high: float = HIGHEST_RATIO,
) -> DataFrame:
    """Return one alert per inserted or updated sale whose price is far from the asking price."""
    sales = changes.where(op_is(INSERT, UPDATE)).withColumnRenamed(
        "new_object_id", "object_id"
    )
    priced_sales = skew_join_listings(sales, listings, asking_price="cost").select(
        "seq",
        "deal_id",
        "object_id",
        "asking_price",
        F.col("new_cost").alias("sale_price"),
        price_ratio(F.col("asking_price")).alias("ratio"),
    )
    return deduplicate_changes(
        priced_sales.where(is_price_outlier(F.col("ratio"), low, high))
    )


def with_stored_status(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return deduplicated sale inserts and updates with their listing's ``status``."""
    sales = with_object_id(changes.where(op_is(INSERT, UPDATE)))
    statuses = prefilter_by_batch_keys(
        sales, select_with_key(listings, "object_id", "status"), "object_id"
    )
    return deduplicate_changes(skew_join(sales, statuses, ["object_id"]))


def with_lowest_rate(changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return deduplicated sale inserts with their listing's ``lowest_rate``."""
    sales = with_object_id(changes.where(op_is(INSERT)))
    totals = rating_totals(prefilter_by_batch_keys(sales, ratings, "object_id"))
    return deduplicate_changes(
        skew_join(sales, totals.select("object_id", "lowest_rate"), ["object_id"])
    )


def find_low_rated_listings(ratings: DataFrame) -> DataFrame:
    """Return each ``object_id`` with a rating that blocks its sale, flagged as ``low_rated``."""
    blocking_ratings = ratings.where(
        (F.col("rate") < MIN_SELLABLE_RATE) & F.col("object_id").isNotNull()
    )
    return (
        blocking_ratings.select("object_id")
        .distinct()
        .withColumn("low_rated", F.lit(True))
    )


def static_rejection_reason(incomplete: Column, listing_exists: Column) -> Column:
    """Return the first status-independent rule that a change violates, or null if there is none."""
    rules = {
        "incomplete": incomplete,
        "low_rated": op_is(INSERT) & F.col("low_rated"),
        "unknown_reference": ~is_true(listing_exists) | F.col("unknown_reference"),
    }
    return F.when(~op_is(DELETE), first_matching_label(rules))


def resulting_status() -> Column:
    """Return the listing's status after a change, or null if the change does not affect it.

    A sale with no ``objection`` either sells the listing or is rejected because it is already sold.
    Either way the listing ends up sold, so the status never depends on an earlier verdict and can be
    computed with a window function instead of a loop over each listing's changes.
    """
    return F.when(F.col("objection").isNull() & op_is(INSERT, DELETE), op_is(DELETE))


def verdict_for_status(status: Column) -> Column:
    """Return the verdict for a change, given the listing's status before it."""
    already_sold = F.when(op_is(INSERT) & ~status, "already_sold")
    return F.coalesce(already_sold, "objection", F.lit(ACCEPTED))


def price_warning(asking_price: Column) -> Column:
    """Flag accepted inserts and updates whose sale price is far from the asking price."""
    return is_accepted() & ~op_is(DELETE) & is_price_outlier(price_ratio(asking_price))


def with_validation_context(changes: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate changes; add ``objection``, ``status`` and ``asking_price`` from stored tables."""
    keyed_changes = with_object_id(changes)
    listings = select_with_key(
        tables.listings, "object_id", "status", asking_price="cost"
    )
    existing_listings = prefilter_by_batch_keys(
        keyed_changes, listings, "object_id"
    ).withColumn("known", F.lit(True))
    low_rated = find_low_rated_listings(
        prefilter_by_batch_keys(keyed_changes, tables.ratings, "object_id")
    )
    listing_facts = existing_listings.join(low_rated, "object_id", "full")
    checked = with_unknown_reference(keyed_changes, tables, ["realtor_id"], "new_")
    enriched = deduplicate_changes(
        skew_join(checked, listing_facts, ["object_id"], sample_from=keyed_changes)
    )
    rejection_reason = static_rejection_reason(is_incomplete(), F.col("known")).alias(
        "objection"
    )
    return enriched.select(
        *keyed_changes.columns, "status", "asking_price", rejection_reason
    )


def validate_deal_changes(changes: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``price_warning`` to the output of ``with_validation_context``.

    Changes are evaluated in ``seq`` order, and ``status`` becomes the status before each change.
    """
    ordered = with_running_aggregates(
        changes, ["object_id"], ["seq"], status_set=last_before(resulting_status())
    )
    with_prior_status = ordered.withColumn(
        "status", F.coalesce("status_set", "status")
    ).drop("status_set")
    validated = with_prior_status.withColumn(
        "verdict", verdict_for_status(F.col("status"))
    )
    return validated.withColumn("price_warning", price_warning(F.col("asking_price")))


def with_stored_deal(changes: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each change's new values as ``sent``, with the ``stored`` deal if one exists."""
    stored = select_with_key(
        deals.withColumn("stored", F.struct(*DEAL_VALUE_COLUMNS)), "deal_id", "stored"
    )
    new_values = F.struct(
        *[F.col(f"new_{name}").alias(name) for name in DEAL_VALUE_COLUMNS]
    ).alias("sent")
    projected = changes.select("seq", "op", "deal_id", REVOKED, new_values)
    return skew_join(
        projected, prefilter_by_batch_keys(changes, stored, "deal_id"), ["deal_id"]
    )


def with_prior_deal(changes: DataFrame) -> DataFrame:
    """Set ``stored`` in ``with_stored_deal`` output to the deal before each change, by ``seq``."""
    after_image = F.struct(F.when(~op_is(DELETE), F.col("sent")).alias("stored"))
    ordered = with_running_aggregates(
        changes, ["deal_id"], ["seq"], left=last_before(after_image)
    )
    prior_deal = F.when(F.isnull("left"), F.col("stored")).otherwise(
        F.col("left.stored")
    )
    return ordered.withColumn("stored", prior_deal).drop("left")


def build_deal_upserts(changes: DataFrame) -> DataFrame:
    """Build one upsert per deal from ``with_stored_deal`` output. Updates never create a deal."""
    active_seq = F.when(~F.col(REVOKED), F.col("seq"))
    is_created = F.max_by(op_is(INSERT), F.when(~op_is(UPDATE), active_seq))
    upserts = changes.groupBy(F.col("deal_id").alias("id")).agg(
        F.coalesce(F.max_by("sent", active_seq), F.first("stored")).alias("deal"),
        F.max(active_seq).alias("last_seq"),
        (~F.coalesce(is_created, F.first("stored").isNotNull())).alias(DELETED),
    )
    return upserts.select("id", "deal.*", "last_seq", DELETED)


def sync_listing_status(
    listings: DataFrame, changes: DataFrame, newer_only: bool
) -> DataFrame:
    """Return listings affected by sales or withdrawals, with new ``status`` and ``status_seq``.

    A withdrawal puts the listing back on sale even if it has other deals. With ``newer_only``,
    changes that are not newer than the listing's stored ``status_seq`` are skipped.
    """
    keyed_changes = with_object_id(changes.where(op_is(INSERT, DELETE)))
    status_changes = keyed_changes.withColumnRenamed("object_id", "id")
    latest = status_changes.groupBy("id").agg(
        F.max_by(op_is(DELETE), "seq").alias("_status"), F.max("seq").alias("_seq")
    )
    affected = prefilter_by_batch_keys(status_changes, listings, "id").join(
        latest, "id"
    )
    if newer_only and "status_seq" in listings.columns:
        affected = affected.where(~is_true(F.col("_seq") <= F.col("status_seq")))
    renames = {"_status": "status", "_seq": "status_seq"}
    return affected.drop(*renames.values()).withColumnsRenamed(renames)


def audit_sales(changes: DataFrame) -> DataFrame:
    """Map deduplicated changes to audit log rows with the date, time, operation and user."""
    return changes.select(
        F.col("seq").alias("id"),
        F.col("ts").cast("date").alias("event_date"),
        format_time_of_day(F.col("ts")).alias("event_time"),
        F.col("op").alias("operation"),
        F.col("actor").alias("user_name"),
    )
