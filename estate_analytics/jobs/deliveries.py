"""Import of other offices' tables into the warehouse, remapping their ids to local ones.

For each table with ids, ``<table>_id_map`` maps every ``office`` and ``source_id`` to the assigned
``id``. Foreign keys are remapped through it, whether the parent rows arrive in the same delivery or
arrived in an earlier one.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of
from estate_analytics.operators.differences import (
    InvalidKeyError,
    changes_between,
    content_hash,
    get_inserted_rows,
)
from estate_analytics.operators.integrity import foreign_keys
from estate_analytics.operators.joins import skew_join, prefilter_by_batch_keys
from estate_analytics.operators.screening import split_by_verdict
from estate_analytics.sources.schemas import (
    LONG,
    FOREIGN_KEYS,
    STATE_TABLES,
    TEXT,
    conform_schema,
    get_key_columns,
    build_schema,
)
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, WriteOperation
from estate_analytics.sources.warehouse import Warehouse

IMPORTED, UNMAPPED = "imported", "unmapped"
ID_MAP_SCHEMA = build_schema(source_id=LONG, id=LONG, office=TEXT)


def import_delivery(
    warehouse: Warehouse,
    office: str,
    tables: Mapping[str, DataFrame],
    *,
    own_tables: Collection[str] = ("listings",),
    strict: bool = False,
) -> DataFrame:
    """Append an office's rows with new sequential ids, assigned in source id order.

    Foreign keys to ``own_tables``, and to any table that the office has delivered, are remapped;
    all other values pass through unvalidated. A row whose parent was never imported is ``unmapped``
    and is quarantined in ``unmapped_<table>`` until it is redelivered. Previously imported rows are
    neither reimported nor updated. They are matched by id, or by content if the table has no key.

    Returns each incoming row's ``table_name``, ``verdict``, id and remapped foreign keys, along
    with the original id and foreign keys in columns prefixed with ``source_``.
    """
    if not tables or set(tables) - set(STATE_TABLES):
        raise ValueError(
            f"A delivery holds some of {STATE_TABLES}, not {sorted(tables)}"
        )
    # Process tables in dependency order, parents before children.
    incoming = {
        name: conform_schema(tables[name], name)
        for name in STATE_TABLES
        if name in tables
    }
    metadata_key = f"tables of {office}"
    office_tables = {
        *own_tables,
        *incoming,
        *warehouse.folder.marks.get(metadata_key, ()),
    }
    with ScratchDir(warehouse.folder.spark) as scratch:
        state = _OfficeImportState(warehouse, office, office_tables)
        writes = [
            op
            for name in incoming
            for op in state.take(name, incoming[name], strict, scratch)
        ]
        warehouse.publish(*writes, marks={metadata_key: sorted(office_tables)})
    reports = map(
        _OfficeImportState(warehouse, office, office_tables).report,
        incoming,
        incoming.values(),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


class _OfficeImportState:
    """One office's import state in the target, including id mappings that are not yet committed."""

    def __init__(self, warehouse: Warehouse, name: str, own_tables: Collection[str]):
        self._warehouse = warehouse
        self._name = name
        self._own_tables = own_tables
        self._new_ids: dict[str, DataFrame] = {}

    def take(
        self, table: str, incoming: DataFrame, strict: bool, scratch: ScratchDir
    ) -> list[WriteOperation]:
        """Build the writes that import and track a table's new rows and quarantine unmapped ones."""
        validated = scratch.keep(self._translated(table, incoming))
        mapped, unmapped = split_by_verdict(validated, IMPORTED).checked(strict)
        if get_key_columns(table):
            new_rows = self._numbered(table, mapped, scratch)
            self._new_ids[table] = new_rows.select("source_id", "id")
            tracking_write = Append(
                f"{table}_id_map", self._stamped(self._new_ids[table])
            )
        else:
            candidates = mapped.select(*incoming.columns)
            existing = self._own_rows(f"imported_{table}", candidates)
            new_rows = scratch.keep(
                get_inserted_rows(changes_between(existing, candidates))
            )
            tracking_write = Append(f"imported_{table}", self._stamped(new_rows))
        quarantine_write = self._quarantine(table, incoming, unmapped)
        return [
            Append(table, new_rows.select(*incoming.columns)),
            tracking_write,
            quarantine_write,
        ]

    def report(self, table: str, incoming: DataFrame) -> DataFrame:
        """Return the import verdict and id mappings for each incoming row."""
        df = self._translated(table, incoming)
        is_imported = F.col("verdict") == IMPORTED
        if get_key_columns(table):
            df = df.join(self._ids(table), "source_id", "left")
        remapped_cols = self._renumbered(table)
        return df.select(
            F.lit(table).alias("table_name"),
            *[f"source_{name}" for name in remapped_cols],
            *[F.when(is_imported, F.col(name)).alias(name) for name in remapped_cols],
            "verdict",
        )

    def _references(self, table: str) -> list[str]:
        return [
            name
            for name in foreign_keys(table)
            if FOREIGN_KEYS[name] in self._own_tables
        ]

    def _renumbered(self, table: str) -> list[str]:
        return [*get_key_columns(table), *self._references(table)]

    def _translated(self, table: str, incoming: DataFrame) -> DataFrame:
        """Remap foreign keys and add a ``verdict`` column, without assigning new ids."""
        source_cols = {name: f"source_{name}" for name in self._renumbered(table)}
        renamed = incoming.withColumnsRenamed(source_cols)
        df, orphan_conditions = renamed, []
        for name in self._references(table):
            join_key = source_cols[name]
            id_map = prefilter_by_batch_keys(
                renamed, self._ids(FOREIGN_KEYS[name]).toDF(join_key, name), join_key
            )
            df = skew_join(
                df, id_map, [join_key], sample_from=renamed, spread_by=["source_id"]
            )
            orphan_conditions.append(F.isnotnull(join_key) & F.isnull(name))
        return df.withColumn(
            "verdict", F.when(any_of(orphan_conditions), UNMAPPED).otherwise(IMPORTED)
        )

    def _numbered(self, table: str, df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Deduplicate the rows that are not yet in the id map and assign them new ids."""
        existing_ids = prefilter_by_batch_keys(df, self._ids(table), "source_id")
        new_rows = scratch.keep(
            df.distinct().join(existing_ids, "source_id", "left_anti")
        )
        invalid_keys = (
            new_rows.groupBy("source_id")
            .count()
            .where("count > 1 OR source_id IS NULL")
        )
        if example := invalid_keys.first():
            raise InvalidKeyError(
                f"{example.source_id} is not the id of one row of {table}"
            )
        return self._warehouse.with_new_ids(table, new_rows, ["source_id"])

    def _quarantine(
        self, table: str, incoming: DataFrame, unmapped: DataFrame
    ) -> Append:
        """Quarantine unmapped rows with their source values, keeping earlier ones not redelivered."""
        name = f"unmapped_{table}"
        remapped_cols = self._renumbered(table)
        source_cols = [
            f"source_{col}" if col in remapped_cols else col for col in incoming.columns
        ]
        quarantined = unmapped.select(*source_cols).toDF(*incoming.columns)
        row_key = content_hash(get_key_columns(table) or incoming.columns).alias(
            "_identity"
        )
        existing = self._own_rows(name, quarantined).select("*", row_key)
        remaining = existing.join(
            incoming.select(row_key).distinct(), "_identity", "left_anti"
        )
        return Append(
            name,
            self._stamped(quarantined.union(remaining.drop("_identity"))),
            self._name,
        )

    def _ids(self, table: str) -> DataFrame:
        stored = self._warehouse.stored_or_empty(f"{table}_id_map", ID_MAP_SCHEMA)
        id_map = stored.where(F.col("office") == self._name).drop("office")
        return id_map.union(self._new_ids[table]) if table in self._new_ids else id_map

    def _own_rows(self, name: str, template_df: DataFrame) -> DataFrame:
        stored = self._warehouse.stored_or_empty(
            name, self._stamped(template_df).schema
        )
        return stored.where(F.col("office") == self._name).drop("office")

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("office", F.lit(self._name))
