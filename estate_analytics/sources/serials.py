"""Remap source ids to avoid collisions with ids issued by jobs.

Both sequences continue from the same maximum id, and the source is unaware of the jobs. The target
therefore records every id range its jobs have issued, and later source ids are shifted past those
ranges, as if both shared one sequence. The ranges fully define the mapping from source ids to
stored ids. There is one entry per load regardless of row count, so the mapping is applied to
primary keys, foreign keys and change feeds on read, without a join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import first_matching_label
from estate_analytics.sources.schemas import LOOKUP_TABLE_KINDS, FOREIGN_KEYS
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.tables import Tables, YearRange

ISSUED_IDS_KEY = "issued ids"

# Inclusive [first, last] id ranges, in ascending order.
IdRanges = Sequence[Sequence[int]]


def append_id_range(id_ranges: IdRanges, first: int, last: int) -> IdRanges:
    """Return the ranges with a higher one appended, merging it with the last if contiguous."""
    if id_ranges and id_ranges[-1][1] + 1 == first:
        return [*id_ranges[:-1], [id_ranges[-1][0], last]]
    return [*id_ranges, [first, last]]


def map_to_stored_id(source_id: Column, id_ranges: IdRanges) -> Column:
    """Map a source id to its stored id by skipping the issued ranges."""
    offset_conditions, cumulative_offset = [], 0
    for first, last in id_ranges:
        reaches_range = source_id >= first - cumulative_offset
        cumulative_offset += last - first + 1
        offset_conditions.append((cumulative_offset, reaches_range))
    offset = first_matching_label(dict(reversed(offset_conditions)))
    return F.coalesce(F.try_add(source_id, offset), source_id)


def remap_ids(
    df: DataFrame, table: str, issued_ranges: Mapping[str, IdRanges]
) -> DataFrame:
    """Remap the primary and foreign keys of a source table or stream to stored ids."""
    table_by_column = {
        **FOREIGN_KEYS,
        "id": "lookups" if table in LOOKUP_TABLE_KINDS else table,
    }
    for name in df.columns:
        if id_ranges := issued_ranges.get(
            table_by_column.get(name.removeprefix("old_").removeprefix("new_"))
        ):
            df = df.withColumn(name, map_to_stored_id(F.col(name), id_ranges))
    return df


class RemappedTables(Tables):
    """A view of the source tables with ids remapped to those stored in the target."""

    def __init__(self, source: Tables, target: SnapshotStore):
        self._source, self._target = source, target

    def __contains__(self, name: str) -> bool:
        return name in self._source

    def _read(self, name: str, years: YearRange) -> DataFrame:
        issued_ranges = self._target.marks.get(ISSUED_IDS_KEY, {})
        return remap_ids(self._source.table(name, years), name, issued_ranges)

    def revision(self, name: str) -> str | None:
        return self._source.revision(name)
