"""Jobs that ingest delimited text, migrate legacy data and generate load-test data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.imports import (
    LOADED,
    validate_legacy_lines,
    validate_lines,
    line_schema,
)
from estate_analytics.operators.screening import split_by_verdict
from estate_analytics.sources.delimited import parse_lines
from estate_analytics.sources.schemas import LEGACY_LISTINGS_SCHEMA, conform_schema
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, Replace
from estate_analytics.sources.synthetic import generate_tables
from estate_analytics.sources.tables import Source
from estate_analytics.sources.warehouse import Warehouse


def _get_unprocessed_lines(
    warehouse: Warehouse, table: str, log_table: str
) -> DataFrame:
    lines = warehouse.import_lines.where(F.col("table_name") == table)
    return warehouse.not_yet_in(log_table, lines, "line_no")


def _quarantine(rejected: DataFrame) -> Append:
    return Append(
        "rejected_lines",
        rejected.select("line_no", "table_name", "raw_line", "verdict"),
    )


def _load_table(
    spark: SparkSession, table: str, warehouse: Warehouse, strict: bool
) -> DataFrame:
    """Append valid lines to a table, quarantine invalid ones, and return the full load log."""
    log_table = f"{table}_load_log"
    warehouse.expect_changes(table)
    with ScratchDir(spark) as scratch:
        validated = scratch.keep(
            validate_lines(
                _get_unprocessed_lines(warehouse, table, log_table), table, warehouse
            )
        )
        accepted, rejected = split_by_verdict(validated, LOADED).checked(strict)
        loaded = warehouse.with_new_ids(table, accepted, ["line_no"])
        log_entries = loaded.select(
            "line_no", "verdict", "id", *line_schema(table).names
        ).unionByName(rejected.select("line_no", "verdict"), allowMissingColumns=True)
        warehouse.publish(
            Append(table, conform_schema(loaded, table)),
            _quarantine(rejected),
            Append(log_table, log_entries),
        )
    return warehouse.table(log_table)


def load_listing_files(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load listings with new ids, quarantining malformed, over-length and orphaned records."""
    return _load_table(spark, "listings", Warehouse(spark, source, target), strict)


def load_deal_files(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load deals with new ids, quarantining malformed and orphaned records."""
    return _load_table(spark, "deals", Warehouse(spark, source, target), strict)


def load_badge_files(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load badge events with new ids, quarantining malformed and orphaned records."""
    return _load_table(spark, "badge_events", Warehouse(spark, source, target), strict)


def migrate_legacy_listings(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Migrate listings from the legacy schema into the current table, preserving their ids.

    Lines are quarantined if they are malformed or their id is missing, in use or duplicated.
    """
    warehouse = Warehouse(spark, source, target)
    log_table = "legacy_load_log"
    with ScratchDir(spark) as scratch:
        parsed = scratch.keep(
            parse_lines(
                _get_unprocessed_lines(warehouse, "reo", log_table),
                LEGACY_LISTINGS_SCHEMA,
            )
        )
        validated = scratch.keep(validate_legacy_lines(parsed, warehouse.listings))
        accepted, rejected = split_by_verdict(validated, LOADED).checked(strict)
        migrated = conform_schema(accepted, "listings")
        warehouse.publish(
            Append("listings", migrated),
            Append("migrated_listings", migrated),
            _quarantine(rejected),
            Append(log_table, parsed.select("line_no")),
        )
    return warehouse.table("migrated_listings")


def generate_dataset(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    scale: float = 1.0,
    listings: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write a load-test dataset ``scale`` times the source's size, and return row counts per table.

    ``listings`` sets an explicit listing count instead. The target can be used as a report source.
    """
    warehouse = Warehouse(spark, source, target)
    listing_count = (
        round(scale * warehouse.inputs.listings.count())
        if listings is None
        else listings
    )
    tables = generate_tables(spark, listing_count, seed)
    warehouse.folder.publish(*[Replace(name, df) for name, df in tables.items()])
    row_counts = [
        warehouse.table(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, row_counts)
