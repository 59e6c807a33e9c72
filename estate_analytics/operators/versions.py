"""Listing history as a type 2 slowly changing dimension (SCD2), with a validity range per version.

Each change has a prior state: the listing's number of ``versions`` so far, and the ``content`` hash
of its open version, if any. A change that alters the content closes that version and, unless it is
a delete, opens the next. Versions can therefore be derived from two running aggregates, without a
loop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.operators.differences import content_hash
from estate_analytics.operators.feeds import DELETE, DELETED, op_is
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.ordering import (
    last_before,
    sum_before,
    with_running_aggregates,
)
from estate_analytics.sources.schemas import (
    LISTING_VALUE_COLUMNS,
    LOCAL_TIME,
    LONG,
    build_schema,
)
from estate_analytics.sources.scratch import Materializer

VERSION_KEY = ["object_id", "version"]
VALIDITY_FIELDS = {
    "from_seq": LONG,
    "to_seq": LONG,
    "valid_from": LOCAL_TIME,
    "valid_to": LOCAL_TIME,
}
VERSIONS_SCHEMA = build_schema(
    object_id=LONG, version=LONG, **VALIDITY_FIELDS, **LISTING_VALUE_COLUMNS
)


def build_initial_versions(listings: DataFrame) -> DataFrame:
    """Create an open first version for each listing, valid from before any change."""
    initial_versions = select_with_key(
        listings, "object_id", *LISTING_VALUE_COLUMNS
    ).withColumns({"version": F.lit(1), **dict.fromkeys(VALIDITY_FIELDS, F.lit(None))})
    return initial_versions.select(
        *[F.col(field.name).cast(field.dataType) for field in VERSIONS_SCHEMA]
    )


def get_listings_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """Return a snapshot of all listings immediately after the change with the given ``seq``."""
    is_active = ~is_true(F.col("from_seq") > seq) & ~is_true(F.col("to_seq") <= seq)
    return versions.where(is_active).select(
        F.col("object_id").alias("id"), *LISTING_VALUE_COLUMNS
    )


def with_current_state(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate changes and add the state of each listing's latest version as ``found``."""
    open_hash = F.when(F.isnull("to_seq"), content_hash(LISTING_VALUE_COLUMNS))
    states = (
        prefilter_by_batch_keys(changes, versions, "object_id")
        .groupBy("object_id")
        .agg(
            F.max("version").alias("_versions"),
            F.max_by(open_hash, "version").alias("_content"),
        )
    )
    current_state = _state_struct(F.zeroifnull("_versions"), F.col("_content")).alias(
        "found"
    )
    return (
        skew_join(changes, states, ["object_id"])
        .select(*changes.columns, current_state)
        .distinct()
    )


def with_prior_state(changes: DataFrame, materialize: Materializer) -> DataFrame:
    """Advance ``found`` from the starting state to the state before each change, in ``seq`` order."""
    new_content = F.struct(_new_content_hash().alias("content"))
    with_previous = with_running_aggregates(
        changes, ["object_id"], ["seq"], _before=last_before(new_content)
    )
    prior_hash = F.coalesce("_before", F.struct("found.content"))["content"]
    with_prior_hash = materialize(
        with_previous.withColumn(
            "found", _state_struct(F.col("found.versions"), prior_hash)
        )
    )
    opened_count = sum_before(_opens_version().cast("long"))
    with_counts = with_running_aggregates(
        with_prior_hash, ["object_id"], ["seq"], _opened=opened_count
    )
    prior_state = _state_struct(
        F.col("found.versions") + F.zeroifnull("_opened"), F.col("found.content")
    )
    return with_counts.withColumn("found", prior_state).select(*changes.columns)


def build_version_upserts(
    changes: DataFrame, versions: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build upserts and deletes for the stored versions from the output of ``with_prior_state``.

    The version that was open before a listing's first change has its end recomputed. Any later
    stored versions came from changes that are replayed here, so they are overwritten, or deleted if
    the replay no longer produces them.
    """
    start_states = materialize(
        changes.groupBy("object_id").agg(F.min_by("found", "seq").alias("_start"))
    )
    stored = skew_join(
        prefilter_by_batch_keys(start_states, versions, "object_id"),
        start_states,
        ["object_id"],
        "inner",
    )
    version = F.col("version")
    start_version = F.col("_start.versions")
    affected = materialize(stored.where(version >= start_version))
    open_at_start = affected.where(
        (version == start_version) & F.isnotnull("_start.content")
    )
    new_versions = changes.where(_opens_version()).select(
        "object_id",
        (F.col("found.versions") + 1).alias("version"),
        F.col("seq").alias("from_seq"),
        F.col("ts").alias("valid_from"),
        *LISTING_VALUE_COLUMNS,
    )
    version_ends = changes.where(
        _changes_content() & F.isnotnull("found.content")
    ).select(
        "object_id",
        F.col("found.versions").alias("version"),
        F.col("seq").alias("to_seq"),
        F.col("ts").alias("valid_to"),
    )
    upserts = new_versions.union(open_at_start.select(*new_versions.columns)).join(
        version_ends, VERSION_KEY, "left"
    )
    stale_keys = affected.where(version > start_version).select(*VERSION_KEY)
    merged = upserts.withColumn(DELETED, F.lit(False)).join(
        stale_keys, VERSION_KEY, "full"
    )
    return merged.fillna({DELETED: True}).select(*VERSIONS_SCHEMA.names, DELETED)


def _state_struct(version_count: Column, hash_value: Column) -> Column:
    return F.struct(version_count.alias("versions"), hash_value.alias("content"))


def _new_content_hash() -> Column:
    return F.when(~op_is(DELETE), content_hash(LISTING_VALUE_COLUMNS))


def _changes_content() -> Column:
    return ~_new_content_hash().eqNullSafe(F.col("found.content"))


def _opens_version() -> Column:
    return _changes_content() & ~op_is(DELETE)
