"""Array and map literals for query plans."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Build one literal from a list or dict. ``lit`` would make a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)
