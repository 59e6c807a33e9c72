"""Bucketed listings, ratings and deals tables, optimized for lookups and joins by listing id.

All three tables are bucketed identically by ``object_id`` and sorted within each file. Filters on a
few ids benefit from bucket pruning and data skipping, and the tables join without a shuffle.

A bucketed join reads each bucket in a single task. To avoid skew, hot keys (the few listings with
very many rows) are stored in a separate ``crowded`` partition that can be split across tasks.
"""

import math
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import broadcast_if_few_rows, find_hot_keys
from estate_analytics.session import map_concurrently
from estate_analytics.sources import files
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.warehouse import Warehouse

BUCKET_KEY = "object_id"
BUCKETED_TABLES = ("listings", "ratings", "deals")
ROWS_PER_BUCKET = 8_000_000
# The upper bound is Spark's own bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 32, 100_000
# Maximum number of ids to push down as an IN filter. Larger sets use an equivalent semi join.
MAX_LISTED_IDS = 10_000
STORE_MARKER_KEY = "listing store"


class ListingStore:
    """A bucketed copy of the three tables, stored in the target directory.

    The store is built on first use and rebuilt when opened after a source table has changed.
    Changes to tables passed as DataFrames cannot be detected, so they require ``refresh``.
    """

    def __init__(self, warehouse: Warehouse, refresh: bool = False):
        self._spark = warehouse.folder.spark
        self._target = warehouse.folder.path
        revisions = [warehouse.revision(name) for name in BUCKETED_TABLES]
        self._layout = warehouse.folder.marks.get(STORE_MARKER_KEY)
        if refresh or not self._layout or self._is_behind(revisions):
            self._build(warehouse, revisions)

    def table(self, name: str) -> DataFrame:
        """Return a full bucketed table. Listings also expose their id as ``object_id``."""
        identifier = self._identifier(name)
        if not self._spark.catalog.tableExists(identifier):
            columns = {
                field.name: field.dataType.simpleString() for field in SCHEMAS[name]
            }
            columns_ddl = ", ".join(
                map(" ".join, (columns | {BUCKET_KEY: "bigint"}).items())
            )
            location = self._location(name).replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {identifier} ({columns_ddl}, crowded int) USING parquet "
                f"PARTITIONED BY (crowded) CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) "
                f"INTO {self._layout['buckets']} BUCKETS LOCATION '{location}'"
            )
            self._spark.catalog.recoverPartitions(identifier)
        return self._spark.table(identifier)

    def lookup(self, ids: Iterable[int] | DataFrame) -> dict[str, DataFrame]:
        """Filter each table by listing ids, given as an iterable or a single-column DataFrame."""
        if isinstance(ids, DataFrame):
            ids_df = broadcast_if_few_rows(
                ids.toDF(BUCKET_KEY).select(F.col(BUCKET_KEY).cast("long")).distinct()
            )
            ids = [row[BUCKET_KEY] for row in ids_df.take(MAX_LISTED_IDS + 1)]
            if len(ids) > MAX_LISTED_IDS:
                return {name: self._joined_to(name, ids_df) for name in BUCKETED_TABLES}
        ids_sql = ", ".join(f"{int(value)}L" for value in set(ids) - {None})
        return {
            name: self.table(name).where(f"{BUCKET_KEY} IN ({ids_sql or 'NULL'})")
            for name in BUCKETED_TABLES
        }

    def _joined_to(self, name: str, ids_df: DataFrame) -> DataFrame:
        df = self.table(name)
        hot_df = df.where("crowded = 1")
        # Safe to broadcast: there are at most ``MAX_HOT_KEYS`` hot keys.
        hot_ids_df = F.broadcast(
            hot_df.select(BUCKET_KEY).distinct().join(ids_df, BUCKET_KEY, "left_semi")
        )
        regular_df = df.where("crowded = 0").join(ids_df, BUCKET_KEY, "left_semi")
        return regular_df.union(hot_df.join(hot_ids_df, BUCKET_KEY, "left_semi"))

    def _is_behind(self, revisions: list[str | None]) -> bool:
        return any(
            current and current != stored
            for current, stored in zip(revisions, self._layout["revisions"])
        )

    def _build(self, warehouse: Warehouse, revisions: list[str | None]) -> None:
        tables = {
            name: warehouse.table(name).select(*SCHEMAS[name].names)
            for name in BUCKETED_TABLES
        }
        tables["listings"] = tables["listings"].withColumn(BUCKET_KEY, F.col("id"))
        keys_df = reduce(
            DataFrame.union, [df.select(BUCKET_KEY) for df in tables.values()]
        )
        num_buckets = min(
            max(MIN_BUCKETS, math.ceil(keys_df.count() / ROWS_PER_BUCKET)), MAX_BUCKETS
        )
        hot_key_filter = find_hot_keys(keys_df, [BUCKET_KEY])
        is_hot_key = F.lit(False) if hot_key_filter is None else hot_key_filter
        self._layout = {
            "name": uuid.uuid4().hex,
            "buckets": num_buckets,
            "revisions": revisions,
        }

        def write_table(name: str, df: DataFrame) -> None:
            # Shuffling and bucketing use the same hash, so each task writes one bucket as one file.
            shuffle_key = F.when(is_hot_key, F.col("id")).otherwise(F.col(BUCKET_KEY))
            shuffled_df = df.withColumn("crowded", is_hot_key.cast("int")).repartition(
                num_buckets, shuffle_key
            )
            writer = (
                shuffled_df.write.partitionBy("crowded")
                .bucketBy(num_buckets, BUCKET_KEY)
                .sortBy(BUCKET_KEY)
            )
            writer.saveAsTable(
                self._identifier(name), "parquet", path=self._location(name)
            )

        map_concurrently(self._spark, write_table, tables, tables.values())
        warehouse.publish(marks={STORE_MARKER_KEY: self._layout})

    def _identifier(self, name: str) -> str:
        return f"{name}_by_listing_{self._layout['name']}"

    def _location(self, name: str) -> str:
        return files.qualify_path(
            self._spark, f"{self._target}/{self._identifier(name)}"
        )


def join_listing_columns(
    df: DataFrame, listings: DataFrame, **columns: str
) -> DataFrame:
    """Left join aliased listing columns onto a store's ratings or deals.

    Regular keys use a shuffle-free bucketed join. Hot-key listings, of which there are at most
    ``MAX_HOT_KEYS``, are broadcast. Rows with no matching listing get nulls.
    """
    projection = [
        BUCKET_KEY,
        *[F.col(name).alias(alias) for alias, name in columns.items()],
    ]
    regular_df, hot_df = (
        listings.where(F.col("crowded") == flag).select(*projection) for flag in (0, 1)
    )
    return (
        df.where("crowded = 0")
        .join(regular_df, BUCKET_KEY, "left")
        .union(df.where("crowded = 1").join(F.broadcast(hot_df), BUCKET_KEY, "left"))
    )
