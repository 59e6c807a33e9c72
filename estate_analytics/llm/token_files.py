"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

ORC stores the ids as run-length encoded integers, in stripes that tasks read independently. Row
indexes and a Bloom filter on ``doc_id`` let a lookup skip files, stripes and row groups.

A token store has two directories. ``documents`` has one file per shard (a ``doc_id`` range), and
each row records its token offset within the shard. ``shards`` holds each shard's global token
offset; it is written last, so its presence marks the store as complete. With this layout, the
corpus is shuffled once and encoded once.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    Columns,
    build_list_array,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    select_texts,
)
from estate_analytics.llm.tokenizer import ID_TYPE, SharedEncoder
from estate_analytics.operators.joins import broadcast_if_small

DOCUMENT_FIELDS = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
SHARD_FIELDS = "shard int, shard_start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new directory.

    Every row is written. An empty text is stored as just ``end_id``, rows with a null ``doc_id``
    sort last, and rows with the same ``doc_id`` are ordered by text.
    """
    spark = documents.sparkSession
    encoder = SharedEncoder(spark, tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in batches:
            offsets, ids = encoder.get().encode(batch["text"], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
                "ids": build_list_array(offsets, ids),
            }
            tokens_written += len(ids)

    sorted_docs = select_texts(documents).repartitionByRange(F.asc_nulls_last("doc_id"))
    sorted_docs = sorted_docs.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    encoded_docs = map_partitions(
        sorted_docs.withColumn("shard", F.spark_partition_id()),
        encode_shard,
        DOCUMENT_FIELDS,
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_docs.write.options(**orc_options).orc(f"{path}/documents")

    stored_docs = spark.read.schema(DOCUMENT_FIELDS).orc(f"{path}/documents")
    sizes = (
        stored_docs.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = {
        "shard": sizes["shard"],
        "shard_start": lengths_to_offsets(sizes["size"].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(shard_offsets), SHARD_FIELDS).coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    documents = spark.read.schema(DOCUMENT_FIELDS).orc(f"{path}/documents")
    shards = spark.read.schema(SHARD_FIELDS).orc(f"{path}/shards")
    start = F.col("shard_start") + F.col("start_in_shard")
    joined = documents.join(broadcast_if_small(shards, shards), "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def with_checksums(stored_docs: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute_checksums(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].values.to_numpy().view(ID_TYPE)
        bounds = pairwise(batch["ids"].offsets.to_pylist())
        checksums = [zlib.crc32(ids[start:stop]) for start, stop in bounds]
        return {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(stored_docs, compute_checksums, schema, sliced_by=None)
