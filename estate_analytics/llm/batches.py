"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed at a time. Tasks expand text into arrays many times its size.
SLICE_BYTES = 4 * 2**20
# Each size-bounded group gets its own task, capped at a count Spark can schedule efficiently.
MAX_TASKS = 100_000

Columns = Mapping[str, object]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and repair invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and the given extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to choose a partition count."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def add_package_to_worker_path() -> None:
    """Add this package to the ``PYTHONPATH`` of local workers. On a cluster, use ``--py-files``."""
    context = SparkSession.active().sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, root])
        )


def apply_text_udf(
    func: Callable[[pa.Array], Columns], fields: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one struct per text."""
    schema, arrow_schema = _prepare_udf_schemas(fields)

    @F.arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in _slice_by_bytes(texts))
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in results]
        _release_memory()
        return pa.concat_batches(batches).to_struct_array()

    return text_udf(sanitize_text(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
    sliced_by: str | None = "text",
) -> DataFrame:
    """Apply ``func`` to each partition's batches, split by the byte size of ``sliced_by``."""
    schema, arrow_schema = _prepare_udf_schemas(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if sliced_by:
            batches = (
                batch[chunk]
                for batch in batches
                for chunk in _slice_by_bytes(batch[sliced_by])
            )
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    fields: str,
    sliced_by: str | None = "text",
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), fields, sliced_by)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], fields: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    schema, arrow_schema = _prepare_udf_schemas(fields)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    fields: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup, skipping keys that are missing from either side."""
    schema, arrow_schema = _prepare_udf_schemas(fields)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (len(left_group) and len(right_group)):
            return arrow_schema.empty_table()
        return pa.table(func(left_group, right_group), schema=arrow_schema)

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the data of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from byte offsets and data; the inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress unsigned integers for a shuffle. Byte-plane order compresses small values well."""
    planes = values.astype("<u8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_integers`` into a flat array."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<u8").ravel()


def _release_memory() -> None:
    """Release unused memory, since reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _slice_by_bytes(values: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def _prepare_udf_schemas(fields: str) -> tuple[StructType, pa.Schema]:
    add_package_to_worker_path()
    schema = StructType.fromDDL(fields)
    return schema, to_arrow_schema(schema)
