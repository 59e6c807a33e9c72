"""A common interface to the agency's tables, backed by files, a snapshot or DataFrames."""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cache, reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.dates import ONE_DAY, DateRange
from estate_analytics.sources import files
from estate_analytics.sources.delimited import read_csv
from estate_analytics.sources.schemas import (
    PARTITION_DATE_COLUMNS,
    LOOKUP_TABLE_KINDS,
    SCHEMAS,
    conform_schema,
)
from estate_analytics.sources.snapshots import SnapshotStore

FORMATS = ("parquet", "csv")

YearRange = tuple[int, int] | None


def load_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory using the table's declared schema."""
    if file_format == "csv":
        return read_csv(spark, name, path)
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema).format(file_format).load(path).select(*schema.names)
    )


class Tables(ABC):
    """A set of tables. Each declared table is also an attribute, as in ``tables.listings``."""

    @abstractmethod
    def __contains__(self, name: str) -> bool: ...

    @abstractmethod
    def _read(self, name: str, years: YearRange) -> DataFrame: ...

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def has(self, name: str) -> bool:
        """Return whether a table can be read, either directly or as a union of lookup tables."""
        return name in self or (
            name == "lookups" and all(table in self for table in LOOKUP_TABLE_KINDS)
        )

    def revision(self, name: str) -> str | None:
        """Return a token that changes with the table, or None if changes are not tracked."""
        return None

    def table(self, name: str, years: YearRange = None) -> DataFrame:
        """Read a table by name. ``years`` is only a pruning hint; other years may be returned."""
        if name in self:
            return self._read(name, years)
        if self.has(name):
            lookup_dfs = [
                self.table(table).select("id", F.lit(kind).alias("kind"), "name")
                for table, kind in LOOKUP_TABLE_KINDS.items()
            ]
            return reduce(DataFrame.unionByName, lookup_dfs)
        raise LookupError(f"There is no table named {name}")

    def during(self, name: str, period: DateRange) -> DataFrame:
        """Filter a table to a date range, allowing predicate pushdown and partition pruning."""
        date_field = SCHEMAS[name][PARTITION_DATE_COLUMNS[name]]
        start = F.lit(period.first).cast(date_field.dataType)
        end = F.lit(period.last + ONE_DAY).cast(date_field.dataType)
        df = self.table(name, (period.first.year, period.last.year))
        return df.where(
            (F.col(date_field.name) >= start) & (F.col(date_field.name) < end)
        )


class _DataFrameTables(Tables):
    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def _read(self, name: str, years: YearRange) -> DataFrame:
        return conform_schema(self._frames[name], name)


class _FolderTables(Tables):
    """Reads published tables, falling back to ``<name>.parquet`` and then ``<name>.csv``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._published = SnapshotStore(spark, path)
        self._from_files = cache(self._open_files)
        self._revision_of_files = cache(self._digest_files)
        self._paths: dict[str, str] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._published or self._from_files(name) is not None

    def _read(self, name: str, years: YearRange) -> DataFrame:
        if name in self._published:
            return self._published.read(name, years)
        return self._from_files(name)

    def revision(self, name: str) -> str:
        if name in self._published:
            return self._published.revision(name)
        return self._revision_of_files(name)

    def _digest_files(self, name: str) -> str:
        """Fingerprint a table's files and its cached listing, which may predate newer files."""
        input_files_checksum = zlib.crc32(
            " ".join(sorted(self._from_files(name).inputFiles())).encode()
        )
        return f"{input_files_checksum}/{files.fingerprint(self._spark, self._paths[name])}"

    def _open_files(self, name: str) -> DataFrame | None:
        """Load a table from files. The result is cached, so all reads see the same file listing."""
        for file_format in FORMATS:
            path = f"{self._published.path}/{name}.{file_format}"
            if files.exists(self._spark, path):
                self._paths[name] = path
                return load_table(self._spark, name, path, file_format)
        return None


Source = str | PathLike | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a directory of table files, a snapshot store directory, or a mapping of DataFrames."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return _DataFrameTables(source)
    return _FolderTables(spark, str(source))
