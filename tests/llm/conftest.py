"""Shared fixtures for the corpus operator tests: synthetic documents and public tokenizers."""

import random
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from estate_analytics.llm.tokenizer import tokenizer_path
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    Document,
    generate_edge_case_documents,
)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Provide a DataFrame factory that adds columns colliding with operator column names."""

    def create_df(
        rows: Sequence[tuple], fields: str = "doc_id long, text string"
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(fields))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        extra_columns = {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        }
        return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)

    return create_df


@pytest.fixture(scope="session")
def odd() -> list[Document]:
    return generate_edge_case_documents(random.Random(7))


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Provide a reference encoder that runs a named ``tokenizers`` tokenizer on a whole text."""
    load_tokenizer = cache(lambda name: Tokenizer.from_file(tokenizer_path(name)))
    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def corpus(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")
