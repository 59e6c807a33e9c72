"""Store records in seekable Zstandard files, with an index from record id to location.

A bundle is a sequence of independently compressed frames, followed by the seek table of the
Zstandard seekable format. Any Zstandard tool can read it as one stream; with the seek table, a
reader decompresses only the frames it needs. The index is a Parquet table next to the bundles.

Each task attempt writes bundles under unique names, and Spark commits the index rows of only one
attempt. Readers go through the index, so orphaned files from a lost executor are never read.
"""

import re
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, groupby, islice

import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.batches import Columns, map_partitions
from estate_analytics.sources import files

FRAME_BYTES = 2**20
FRAMES_PER_BUNDLE = 4096
FRAMES_PER_TASK = 128
INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"

# Seekable format constants: magic numbers, the checksum flag, and the layouts of the seek table
# header (magic, size), entry (compressed size, decompressed size, checksum) and footer
# (frame count, flags, magic).
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

# Parses a concatenation of complete records into columns.
Parser = Callable[[bytes], Columns]


class DamagedBundleError(ValueError):
    """Raised when a bundle has no valid seek table or one of its frames is corrupt."""


class BundleReader:
    """Random access to the frames of an open bundle."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER.size
        if footer_offset < HEADER.size:
            raise DamagedBundleError("The bundle is too short to hold a seek table")
        num_frames, flags, magic = FOOTER.unpack(
            file.read_at(FOOTER.size, footer_offset)
        )
        size = num_frames * ENTRY.size
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC) or size > footer_offset:
            raise DamagedBundleError("The bundle does not end in a seek table")
        self._entries = list(
            ENTRY.iter_unpack(file.read_at(size, footer_offset - size))
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, number: int) -> bytes:
        """Decompress one frame and verify its size and checksum against the seek table."""
        compressed_size, size, checksum = self._entries[number]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[number])
            )
        except zstandard.ZstdError as error:
            raise DamagedBundleError(
                f"Frame {number} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise DamagedBundleError(f"Frame {number} does not match its checksum")
        return content


def write_bundles(
    records: DataFrame,
    path: str,
    suffix: str,
    frame_bytes: int = FRAME_BYTES,
    frames_per_bundle: int = FRAMES_PER_BUNDLE,
) -> None:
    """Write each ``record_id``'s binary ``record`` to a new directory, without a shuffle.

    A task buffers one frame at a time. Records are never split, so a record larger than
    ``frame_bytes`` gets its own frame.
    """
    base_uri = _resolve_bundle_uri(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, directory = FileSystem.from_uri(base_uri)
        file_system.create_dir(directory)
        frames = _group_into_frames(_iter_rows(batches), frame_bytes)
        for first_frame in frames:
            name = uuid.uuid4().hex + suffix
            bundle_frames = chain([first_frame], islice(frames, frames_per_bundle - 1))
            with file_system.open_output_stream(
                f"{directory}/{name}", compression=None
            ) as file:
                yield from _write_bundle(file, name, bundle_frames)

    index = map_partitions(
        records.select("record_id", "record"), write_partition, INDEX_SCHEMA, "record"
    )
    index.sortWithinPartitions("record_id").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``bundle``, ``frame``, and ``offset`` and ``length`` within the frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def scan_bundles(
    spark: SparkSession, path: str, parse: Parser, fields: str
) -> DataFrame:
    """Read and parse all records. Large bundles are split across tasks by frame range."""
    base_uri = _resolve_bundle_uri(spark, path)
    frame_ranges = (
        read_index(spark, path)
        .groupBy("bundle", F.floor(F.col("frame") / FRAMES_PER_TASK))
        .agg(F.min("frame").alias("first"), F.max("frame").alias("last"))
        .select("bundle", "first", "last")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name, first, last in _iter_rows(batches):
            with _open_bundle_file(base_uri, name) as file:
                yield from map(
                    parse, map(BundleReader(file).frame, range(first, last + 1))
                )

    splits = frame_ranges.repartitionByRange(
        max(frame_ranges.count(), 1), "bundle", "first"
    )
    return map_partitions(splits, scan_partition, fields, None)


def fetch_records(
    record_ids: DataFrame, path: str, parse: Parser, fields: str
) -> DataFrame:
    """Fetch and parse one record per known ``record_id``, reading only the required frames."""
    spark = record_ids.sparkSession
    base_uri = _resolve_bundle_uri(spark, path)
    entries = read_index(spark, path).join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    first_location = F.min(F.struct("bundle", "frame", "offset", "length")).alias(
        "place"
    )
    locations = entries.groupBy("record_id").agg(first_location).select("place.*")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name, bundle_rows in groupby(_iter_rows(batches), lambda row: row[0]):
            with _open_bundle_file(base_uri, name) as file:
                reader = BundleReader(file)
                for number, frame_rows in groupby(bundle_rows, lambda row: row[1]):
                    content = reader.frame(number)
                    yield parse(
                        b"".join(
                            content[pos : pos + size] for _, _, pos, size in frame_rows
                        )
                    )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_frame = locations.repartition(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions(*locations.columns)
    return map_partitions(by_frame, fetch_partition, fields, None)


def _group_into_frames(
    records: Iterator[tuple[str, bytes]], max_bytes: int
) -> Iterator[list[tuple]]:
    frame, size = [], 0
    for record_id, record in records:
        if frame and size + len(record) > max_bytes:
            yield frame
            frame, size = [], 0
        frame.append((record_id, record))
        size += len(record)
    if frame:
        yield frame


def _write_bundle(
    file: pa.NativeFile, name: str, frames: Iterator[list[tuple]]
) -> Iterator[Columns]:
    """Write the frames followed by the seek table, yielding the index rows for each frame."""
    compressor = zstandard.ZstdCompressor()
    entries = []
    for number, frame in enumerate(frames):
        ids, records = zip(*frame)
        content = b"".join(records)
        lengths = [len(record) for record in records]
        compressed_size = file.write(compressor.compress(content))
        entries.append(ENTRY.pack(compressed_size, len(content), _checksum(content)))
        yield {
            "record_id": ids,
            "bundle": [name] * len(ids),
            "frame": [number] * len(ids),
            "offset": [0, *accumulate(lengths[:-1])],
            "length": lengths,
        }
    seek_table = b"".join(entries) + FOOTER.pack(
        len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
    )
    file.write(HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _open_bundle_file(base_uri: str, name: str) -> pa.NativeFile:
    file_system, directory = FileSystem.from_uri(base_uri)
    return file_system.open_input_file(f"{directory}/{name}")


def _resolve_bundle_uri(spark: SparkSession, path: str) -> str:
    """Return the bundle directory's qualified URI, so Arrow uses the same file system as Spark."""
    file_system, directory = files.resolve_hadoop_path(spark, f"{path}/bundles")
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(directory).toUri().toASCIIString()
    )
