"""Line-level validation of bulk-load files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.functions.conditions import any_of, first_matching_label
from estate_analytics.operators.integrity import (
    foreign_keys,
    length_violations,
    with_unknown_reference,
)
from estate_analytics.operators.joins import skew_join, select_with_key
from estate_analytics.sources.delimited import parse_lines
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.tables import Tables

LOADED = "loaded"

# Load files omit the id, which is generated, and the manually entered unit price.
GENERATED_COLUMNS = ("id", "cost_per_m2")


def line_schema(table_name: str) -> StructType:
    """Return the schema of a table's load files, with fields in file order."""
    return StructType(
        [field for field in SCHEMAS[table_name] if field.name not in GENERATED_COLUMNS]
    )


def validate_lines(lines: DataFrame, table_name: str, tables: Tables) -> DataFrame:
    """Parse lines into typed fields and add a ``verdict``: the first failed rule, or ``LOADED``."""
    parsed_df = parse_lines(lines, line_schema(table_name))
    rules = {
        "malformed": F.col("malformed"),
        "too_long": any_of(length_violations(table_name).values()),
        "unknown_reference": F.col("unknown_reference"),
    }
    return (
        with_unknown_reference(parsed_df, tables, foreign_keys(table_name))
        .withColumn("verdict", first_matching_label(rules, LOADED))
        .drop("malformed", "unknown_reference")
    )


def validate_legacy_lines(parsed_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a ``verdict`` to parsed lines in the legacy schema.

    If several well-formed lines share an id that is not yet in use, only the first is loaded.
    """
    existing_ids = select_with_key(listings, "reo_id").withColumn("taken", F.lit(True))
    first_occurrences = (
        parsed_df.where(~F.col("malformed"))
        .groupBy("reo_id")
        .agg(F.min("line_no").alias("first_line"))
        .join(existing_ids, "reo_id", "left")
    )
    rules = {
        "malformed": F.col("malformed"),
        "missing_id": F.col("reo_id").isNull(),
        "id_taken": F.col("taken"),
        "repeated_id": F.col("line_no") > F.col("first_line"),
    }
    return skew_join(parsed_df, first_occurrences, ["reo_id"]).select(
        *parsed_df.columns, first_matching_label(rules, LOADED).alias("verdict")
    )
