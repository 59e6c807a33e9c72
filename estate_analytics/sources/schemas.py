"""Table schemas and data constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
MONEY = DecimalType(19, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_VALUE_COLUMNS = {
    "district_id": LONG,
    "address": TEXT,
    "floor": LONG,
    "rooms": LONG,
    "type_id": LONG,
    "status": BooleanType(),
    "cost": DOUBLE,
    "description": TEXT,
    "material_id": LONG,
    "square": DOUBLE,
    "date": DATE,
    "cost_per_m2": DOUBLE,
}
DEAL_VALUE_COLUMNS = {
    "object_id": LONG,
    "date": DATE,
    "realtor_id": LONG,
    "cost": DOUBLE,
}
ROOM_VALUE_COLUMNS = {"object_id": LONG, "room_type_id": LONG, "square": DOUBLE}
CHANGE_METADATA_COLUMNS = {"seq": LONG, "op": TEXT, "ts": LOCAL_TIME, "actor": TEXT}

# The four lookup tables that are unioned into ``lookups``, mapped to their ``kind`` value.
LOOKUP_TABLE_KINDS = {
    "types": "type",
    "districts": "district",
    "materials": "material",
    "criteria": "criterion",
}

SCHEMAS = {
    **{name: build_schema(id=LONG, name=TEXT) for name in LOOKUP_TABLE_KINDS},
    "lookups": build_schema(id=LONG, kind=TEXT, name=TEXT),
    "realtors": build_schema(
        id=LONG,
        s_name=TEXT,
        f_name=TEXT,
        t_name=TEXT,
        contacts=TEXT,
        passport=TEXT,
        base_salary=MONEY,
    ),
    "listings": build_schema(id=LONG, **LISTING_VALUE_COLUMNS),
    "listing_rooms": build_schema(**ROOM_VALUE_COLUMNS),
    "ratings": build_schema(
        id=LONG, object_id=LONG, date=DATE, parameter_id=LONG, rate=DOUBLE
    ),
    "deals": build_schema(id=LONG, **DEAL_VALUE_COLUMNS),
    "badge_events": build_schema(
        id=LONG, realtor_id=LONG, action_time=LOCAL_TIME, action_type=IntegerType()
    ),
    "salary_postings": build_schema(
        realtor_id=LONG, month=ShortType(), year=ShortType(), salary=DOUBLE
    ),
    "deal_changes": build_schema(
        **CHANGE_METADATA_COLUMNS,
        deal_id=LONG,
        **{f"old_{name}": data_type for name, data_type in DEAL_VALUE_COLUMNS.items()},
        **{f"new_{name}": data_type for name, data_type in DEAL_VALUE_COLUMNS.items()},
    ),
    "listing_changes": build_schema(
        **CHANGE_METADATA_COLUMNS, object_id=LONG, **LISTING_VALUE_COLUMNS
    ),
    "room_requests": build_schema(
        seq=LONG, ts=LOCAL_TIME, actor=TEXT, **ROOM_VALUE_COLUMNS
    ),
    "import_lines": build_schema(line_no=LONG, table_name=TEXT, raw_line=TEXT),
}

# The agency's state tables in dependency order: referenced tables come first.
STATE_TABLES = (
    "lookups",
    "realtors",
    "listings",
    "listing_rooms",
    "ratings",
    "deals",
    "badge_events",
    "salary_postings",
)

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "object_id": "listings",
    "realtor_id": "realtors",
    "deal_id": "deals",
    **dict.fromkeys(
        ("type_id", "district_id", "material_id", "parameter_id"), "lookups"
    ),
}


class ChangeFeed(NamedTuple):
    """A change feed's table name and the column that holds the changed row's id."""

    table: str
    key: str


CHANGE_FEEDS = {
    "listings": ChangeFeed("listing_changes", "object_id"),
    "deals": ChangeFeed("deal_changes", "deal_id"),
}

# The date or timestamp column used to partition each table.
PARTITION_DATE_COLUMNS = {
    "listings": "date",
    "ratings": "date",
    "deals": "date",
    "badge_events": "action_time",
}

# Maximum string lengths, in characters.
MAX_LENGTHS = {
    "lookups": {"name": 32},
    "listings": {"address": 64},
    "realtors": {
        "s_name": 32,
        "f_name": 32,
        "t_name": 32,
        "contacts": 24,
        "passport": 11,
    },
}

# Minimum and maximum rating allowed on write.
RATING_SCALE = (0, 5)

# Defaults for data written before a column was added. Unlisted columns default to null.
COLUMN_DEFAULTS = {"base_salary": 0}

# Maps legacy column names to their current names, per table.
LEGACY_COLUMN_NAMES: Mapping[str, Mapping[str, str]] = {
    "types": {"type_id": "id"},
    "districts": {"district_id": "id"},
    "materials": {"bm_id": "id"},
    "criteria": {"ec_id": "id"},
    "listings": {
        "reo_id": "id",
        "rooms_count": "rooms",
        "object_desc": "description",
        "bm_id": "material_id",
    },
    "ratings": {
        "eva_id": "id",
        "reo_id": "object_id",
        "ec_id": "parameter_id",
        "score": "rate",
    },
    "realtors": {"realtor_id": "id", "phone_num": "contacts"},
    "deals": {"sale_id": "id", "reo_id": "object_id"},
}

LEGACY_LISTINGS_SCHEMA = build_schema(
    reo_id=LONG,
    district_id=LONG,
    address=TEXT,
    floor=LONG,
    rooms_count=LONG,
    type_id=LONG,
    status=BooleanType(),
    cost=DOUBLE,
    object_desc=TEXT,
    bm_id=LONG,
    square=DOUBLE,
    date=DATE,
)


def rename_legacy_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename a table's legacy columns, skipping any whose current name is already present."""
    renames = LEGACY_COLUMN_NAMES.get(table, {}).items()
    return df.withColumnsRenamed(
        {old: new for old, new in renames if new not in df.columns}
    )


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform to a table's current schema: rename legacy columns, add missing ones, cast types."""
    renamed_df = rename_legacy_columns(df, table)
    existing_columns = set(renamed_df.columns)

    def column_or_default(name: str) -> Column:
        return (
            F.col(name)
            if name in existing_columns
            else F.lit(COLUMN_DEFAULTS.get(name))
        )

    return renamed_df.select(
        *[
            column_or_default(field.name).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table]
        ]
    )


def get_key_columns(table: str) -> list[str]:
    """Return a state table's primary key columns, or an empty list if it has no key."""
    return ["id"] if "id" in SCHEMAS[table].names else []


def get_partition_year(table: str) -> Column | None:
    """Return the table's partition year expression, or None if it is not partitioned by year."""
    if table == "salary_postings":
        return F.col("year").cast("int")
    return (
        F.year(PARTITION_DATE_COLUMNS[table])
        if table in PARTITION_DATE_COLUMNS
        else None
    )
