"""Strict parsing of typed values from strings.

Spark's own casts trim whitespace and accept ``1e3``, ``yes`` or a bare year. A bulk load should
reject those, so each value is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = r"([0-9]{1,2})\.([0-9]{1,2})\.(" + YEAR_PATTERN + ")"
TIME_PATTERN = "([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DECIMAL_PATTERN = r"-?[0-9]{1,18}(\.[0-9]+)?"

# The accepted format for each Spark type.
TYPE_PATTERNS = {
    "string": r"[^\t]++",
    "short": "-?[0-9]{1,5}",
    "integer": "-?[0-9]{1,9}",
    "long": "-?[0-9]{1,18}",
    "double": DECIMAL_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "boolean": "(?i:true|false)",
    "date": f"{ISO_DATE_PATTERN}|{DAY_FIRST_DATE_PATTERN}",
    "timestamp_ntz": f"{ISO_DATE_PATTERN}[, ]{TIME_PATTERN}",
}


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex that matches a single value of the given type."""
    return f"(?:{TYPE_PATTERNS[data_type.typeName()]})"


def cast_value(text: Column, data_type: DataType) -> Column:
    """Cast a well-formed string to the given type, returning null for an invalid calendar date."""
    type_name = data_type.typeName()
    if type_name == "date":
        text = F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    elif type_name == "timestamp_ntz":
        text = F.replace(text, F.lit(","), F.lit(" "))
    return text.try_cast(data_type)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse an arbitrary string as the given type, returning null if it is malformed."""
    if data_type.typeName() == "string":
        return text
    return F.when(
        text.rlike(rf"\A{get_type_pattern(data_type)}\z"), cast_value(text, data_type)
    )
