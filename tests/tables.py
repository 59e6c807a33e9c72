"""Helpers for building small test tables. Rows are dicts, and omitted columns are null."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estate_analytics import defaults
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.vocabulary import APARTMENTS, FLAT, HOUSE

Rows = list[dict]

FLAT_ID, HOUSE_ID, APARTMENTS_ID = 1, 2, 3
HOME_ID, OTHER_ID = 11, 12
MATERIAL_ID, CRITERION_ID = 21, 31
LOOKUPS = [
    {"id": FLAT_ID, "kind": "type", "name": FLAT},
    {"id": HOUSE_ID, "kind": "type", "name": HOUSE},
    {"id": APARTMENTS_ID, "kind": "type", "name": APARTMENTS},
    {"id": HOME_ID, "kind": "district", "name": defaults.HOME_DISTRICT},
    {"id": OTHER_ID, "kind": "district", "name": defaults.OTHER_DISTRICT},
    {"id": MATERIAL_ID, "kind": "material", "name": defaults.MATERIAL},
    {"id": CRITERION_ID, "kind": "criterion", "name": defaults.CRITERION},
]

FEED_START = datetime(2023, 6, 1)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Append one Parquet part file to each named table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), part_path
        )
    return str(data_dir)


def overwrite_tables(data_dir: str, **tables: Rows) -> None:
    """Overwrite the first part file of each named table with the given rows."""
    for name, rows in tables.items():
        part_path = f"{data_dir}/{name}.parquet/part-000.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), part_path
        )


def frame(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid running a Python task."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def read_stored_table(spark: SparkSession, target: str, table_name: str) -> DataFrame:
    """Read a table from ``target`` through a new ``SnapshotStore``."""
    return SnapshotStore(spark, target).read(table_name)


def with_sequential_ids(*rows: dict) -> Rows:
    """Return the rows with sequential IDs starting at 1."""
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_change(seq: int, op: str | None = None, **values: object) -> dict:
    """Build a change feed row timestamped ``seq`` minutes after ``FEED_START``."""
    return {
        "seq": seq,
        "op": op,
        "ts": FEED_START + timedelta(minutes=seq),
        "actor": "clerk",
        **values,
    }


def make_deal_values(
    prefix: str, object_id: int | None, realtor_id: int | None, cost: float | None
) -> dict:
    """Build the before (``old``) or after (``new``) image of a deal change."""
    values = {
        "object_id": object_id,
        "date": date(2023, 6, 1),
        "realtor_id": realtor_id,
        "cost": cost,
    }
    return {f"{prefix}_{name}": value for name, value in values.items()}


def make_deal_insert(
    seq: int, object_id: int = 1, realtor_id: int = 1, cost: float = 1000.0, **overrides
) -> dict:
    return make_change(
        seq,
        "INSERT",
        **{
            "deal_id": seq,
            **make_deal_values("new", object_id, realtor_id, cost),
            **overrides,
        },
    )


def make_deal_delete(
    seq: int, object_id: int = 1, realtor_id: int = 1, cost: float = 1000.0, **overrides
) -> dict:
    return make_change(
        seq,
        "DELETE",
        **{
            "deal_id": seq,
            **make_deal_values("old", object_id, realtor_id, cost),
            **overrides,
        },
    )
