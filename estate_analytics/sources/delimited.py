"""Parse delimited text using a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from estate_analytics.functions.conditions import any_of, is_true
from estate_analytics.functions.parsing import cast_value, parse_value, get_type_pattern
from estate_analytics.sources.schemas import (
    SCHEMAS,
    conform_schema,
    rename_legacy_columns,
)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each tab-separated ``raw_line`` into typed columns and add a ``malformed`` flag.

    Empty fields and omitted trailing fields become null. A line is malformed if it is empty, has
    more fields than the schema, or contains a value that cannot be parsed.
    """
    fields = F.when(
        F.col("raw_line").rlike(_build_line_regex(schema)), F.split("raw_line", "\t")
    )
    raw_cols = {
        name: F.get("_fields", index) for index, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: cast_value(
            F.nullif(raw_cols[field.name], F.lit("")), field.dataType
        )
        for field in schema
    }
    cast_failures = [
        (raw_col != "") & F.col(name).isNull() for name, raw_col in raw_cols.items()
    ]
    return (
        lines.withColumn("_fields", fields)
        .withColumns(typed_cols)
        .withColumn(
            "malformed", is_true(any_of([F.col("_fields").isNull(), *cast_failures]))
        )
        .drop("_fields")
    )


def _build_line_regex(schema: StructType) -> str:
    """Build one regex for the whole line, which is faster than matching each field separately."""
    field_patterns = [f"{get_type_pattern(field.dataType)}?" for field in schema]
    return r"\A(?!\z)" + r"(?:\t|\z)".join(field_patterns) + r"\z"


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table from a CSV export whose header uses current or legacy column names.

    Missing columns get their default values. An unparseable value fails the query; use the load
    jobs to quarantine malformed lines instead. Quoted values may span lines, so files are not
    splittable and large exports should be written as multiple files.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    raw_df = rename_legacy_columns(raw_df, table)
    present_fields = [field for field in SCHEMAS[table] if field.name in raw_df.columns]
    return conform_schema(
        raw_df.select(*map(_parse_field_or_raise, present_fields)), table
    )


def _parse_field_or_raise(field: StructField) -> Column:
    raw_col = F.col(field.name)
    error = F.raise_error(F.concat(F.lit(f"Unreadable {field.name}: "), raw_col))
    parsed_col = F.coalesce(parse_value(raw_col, field.dataType), error)
    return F.when(raw_col.isNotNull(), parsed_col).alias(field.name)
