"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, deduplicating large payloads.

Pages are rows with ``page_id``, ``url`` and ``html`` columns. Spark finds duplicate payloads and
serializes the records; ``bundles`` handles framing and indexing.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import bundles
from estate_analytics.llm.batches import Columns, sanitize_text
from estate_analytics.operators.joins import skew_join, broadcast_if_small
from estate_analytics.sources.scratch import ScratchDir, checkpointed

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1)
PLACEHOLDER_URL = "about:invalid"
# The standard WARC profile for a revisit whose payload digest matches an earlier record's.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
LINE_END, BLANK_LINE = "\r\n", "\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")
PARSED_SCHEMA = "header string, payload binary"


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = bundles.FRAME_BYTES,
    frames_per_bundle: int = bundles.FRAMES_PER_BUNDLE,
) -> None:
    """Write one record per page to a new directory, timestamped ``captured_at`` in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record, and the others become revisit records with no payload.
    Null ids sort last, and ties are broken by record id.

    A null ``html`` is treated as empty, and a large one is held entirely in one task's memory.
    Whitespace in a ``url`` is percent-encoded. Record ids are derived from the page, so duplicate
    rows produce duplicate records. Other columns are ignored, and empty input produces an archive
    with no records.
    """
    captures = _prepare_captures(pages)
    with ScratchDir(pages.sparkSession) as scratch:
        is_large = F.octet_length("payload") >= min_revisit_bytes
        digests = scratch.keep(
            captures.where(is_large).select("digest", "page_id", "record_id")
        )
        first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
            "record_id"
        ]
        groups = digests.groupBy("digest").agg(
            first_record_id.alias("original"), F.count("*").alias("pages")
        )
        originals = scratch.keep(groups.where("pages > 1").drop("pages"))
        with_originals = skew_join(
            captures,
            broadcast_if_small(originals, bounded_by=originals),
            ["digest"],
            sample_from=digests,
            spread_by=["record_id"],
        )
        records = with_originals.select(
            "record_id", _serialize_record(captured_at).alias("record")
        )
        bundles.write_bundles(
            records, path, ".warc.zst", frame_bytes, frames_per_bundle
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read every record in an archive as stored, without resolving revisits.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``payload_digest``, ``original_id`` and ``payload``. A revisit has an empty payload, and its
    ``original_id`` references the record that stores the payload.
    """
    return _extract_header_fields(
        bundles.scan_bundles(spark, path, _parse_records, PARSED_SCHEMA)
    )


def fetch_warc(record_ids: DataFrame, path: str) -> DataFrame:
    """Look up records by ``record_id`` and resolve the payloads of revisits.

    Returns one row per id found, with the same schema as ``read_warc``. Only the frames that
    contain these records and their originals are read.
    """

    def fetch(ids: DataFrame) -> DataFrame:
        return _extract_header_fields(
            bundles.fetch_records(
                ids.toDF("record_id"), path, _parse_records, PARSED_SCHEMA
            )
        )

    records = checkpointed(fetch(record_ids.select("record_id")))
    return resolve_revisits(records, fetch(records.select("original_id")), "payload")


def resolve_revisits(
    records: DataFrame, originals: DataFrame, *columns: str
) -> DataFrame:
    """Replace ``columns`` in each revisit with the values from the response it references."""
    is_revisit = F.col("record_type") == REVISIT
    revisits = records.where(is_revisit).drop(*columns)
    responses = originals.where(~is_revisit).select(
        F.col("record_id").alias("original_id"), *columns
    )
    resolved = skew_join(
        revisits, responses.distinct(), ["original_id"], spread_by=["record_id"]
    )
    return records.where(~is_revisit).unionByName(resolved)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Derive each page's ``payload``, its ``digest``, and a version 8 UUID as ``record_id``."""
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(PLACEHOLDER_URL))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    captures = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        sanitize_text("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    record_hash = F.sha2(F.concat_ws(" ", "digest", "url", "page_id"), 256)
    record_id = F.regexp_replace(
        record_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )
    return captures.withColumn("record_id", record_id)


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original") != F.col("record_id")
    payload = F.when(is_revisit, "").otherwise(F.col("payload"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.format_string("<%s>", "record_id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.format_string("sha256:%s", "digest"),
        "WARC-Profile": F.when(is_revisit, SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.format_string("<%s>", "original")),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_header, payload, F.lit(BLANK_LINE)
    ).cast("binary")


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header from the start line, one line per non-null field, and a blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END))


def _parse_records(content: bytes) -> Columns:
    """Split records by Content-Length, since a payload may itself look like a record."""
    separator = BLANK_LINE.encode()
    headers = []
    payloads = []
    start = 0
    while start < len(content):
        block_start = content.index(separator, start) + len(separator)
        end = block_start + int(CONTENT_LENGTH.search(content, start, block_start)[1])
        headers.append(content[start:block_start].decode())
        payloads.append(
            content[content.index(separator, block_start, end) + len(separator) : end]
        )
        start = end + len(separator)
    return {"header": headers, "payload": payloads}


def _extract_header_fields(parsed: DataFrame) -> DataFrame:
    def extract_field(
        name: str, pattern: str = r"([^\r]*)", null_value: str = ""
    ) -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"\r\n{name}: {pattern}", 1), F.lit(null_value)
        )

    return parsed.select(
        extract_field("WARC-Record-ID", "<(.*)>").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("WARC-Target-URI", null_value=PLACEHOLDER_URL).alias("url"),
        extract_field("WARC-Date").cast("timestamp").alias("captured_at"),
        extract_field("WARC-Payload-Digest", r"sha256:(\w+)").alias("payload_digest"),
        extract_field("WARC-Refers-To", "<(.*)>").alias("original_id"),
        "payload",
    )
