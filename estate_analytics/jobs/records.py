"""Jobs for listing record lookups, version history and point-in-time queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.jobs.backlog import Ledger, backlog, restated
from estate_analytics.operators import versions
from estate_analytics.operators.feeds import DELETE, op_is, filter_row_changes
from estate_analytics.sources.listing_store import ListingStore, join_listing_columns
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Upsert
from estate_analytics.sources.tables import Source
from estate_analytics.sources.warehouse import Warehouse

VERSION_TABLE = "listing_versions"


def lookup_listing_records(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    ids: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Look up the listing, rating and sale records for the given listing ids in a bucketed copy.

    ``ids`` defaults to all listings with a deleted sale. Each row has its own ``date`` and
    ``value`` (a price or a score), plus its listing's status and asking price. The copy is written
    on the first call and rebuilt only after the tables change.
    """
    warehouse = Warehouse(spark, source, target)
    store = ListingStore(warehouse, refresh)
    if ids is None:
        ids = warehouse.deal_changes.where(op_is(DELETE)).select("old_object_id")
    records_by_table = store.lookup(ids)
    listings = records_by_table["listings"]

    def normalize_records(table_name: str, df: DataFrame) -> DataFrame:
        if table_name == "listings":
            df = df.withColumn("asking_price", F.col("cost"))
        else:
            df = join_listing_columns(
                df, listings, status="status", asking_price="cost"
            )
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col("id").alias("row_id"),
            "object_id",
            "date",
            F.col("rate" if table_name == "ratings" else "cost").alias("value"),
            "status",
            "asking_price",
        )

    return reduce(
        DataFrame.union,
        map(normalize_records, records_by_table, records_by_table.values()),
    )


def keep_listing_versions(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Maintain SCD Type 2 listing history, with the changes that opened and closed each version.

    Initial versions come from the source listings and later ones from the change feed. No-op
    changes create no version. A late-arriving change rebuilds the history from its ``seq`` onward.
    """
    history = _refresh_versions(Warehouse(spark, source, target), increments)
    return history.select(
        *versions.VERSION_KEY, *versions.VALIDITY_FIELDS, "status", "cost", "square"
    )


def listings_as_of(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    seq: int = 2**63 - 1,
) -> DataFrame:
    """Return all listings as of change ``seq`` (inclusive), defaulting to the latest change.

    Applies any pending changes to the target's version history before reading from it.
    """
    return versions.get_listings_as_of(
        _refresh_versions(Warehouse(spark, source, target), 1), seq
    )


def _refresh_versions(warehouse: Warehouse, increments: int) -> DataFrame:
    history = warehouse.stored_or_empty(VERSION_TABLE, versions.VERSIONS_SCHEMA)
    marker_key = "versioned listings"
    revision = warehouse.inputs.revision("listings")
    if revision is None or revision != warehouse.folder.marks.get(marker_key):
        initial_versions = versions.build_initial_versions(warehouse.inputs.listings)
        missing_versions = initial_versions.join(
            history.where("version = 1"), "object_id", "left_anti"
        )
        warehouse.publish(
            Append(VERSION_TABLE, missing_versions), marks={marker_key: revision}
        )
    with ScratchDir(warehouse.folder.spark) as scratch:
        ledger = Ledger(warehouse, "versioned_listing_changes", "object_id", scratch)
        feed = filter_row_changes(warehouse.listing_changes)
        for changes in backlog(warehouse, ledger.name, feed, increments, scratch):
            history = warehouse.table(VERSION_TABLE)
            changes_with_state = scratch.keep(
                versions.with_current_state(changes, history)
            )
            pending, prior_entries = ledger.resume(changes_with_state, "found")
            ledger_entries = scratch.keep(
                versions.with_prior_state(pending, scratch.keep)
            )
            upserts = versions.build_version_upserts(
                ledger_entries, history, scratch.keep
            )
            warehouse.publish(
                Upsert(VERSION_TABLE, upserts, versions.VERSION_KEY),
                *restated(ledger.name, ledger_entries, prior_entries),
            )
    return warehouse.table(VERSION_TABLE)
