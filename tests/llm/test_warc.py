"""Test WARC round trips and compatibility with standard Zstandard readers. All pages are synthetic."""

import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from estate_analytics.llm import bundles
from estate_analytics.llm.queries import archived_page_digests
from estate_analytics.llm.warc import fetch_warc, read_warc, write_warc
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import archive_digests, sha256
from tests.llm.texts import generate_prose, read_parquet_rows

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"


@pytest.fixture(scope="module")
def pages(odd):
    duplicate_text = generate_prose(random.Random(3), 50)
    texts = (
        [text for _, text in odd]
        + [FAKE_WARC_HEADER, *["é" * 50, "x" * 99, None] * 2]
        + [duplicate_text] * 40
    )
    random.Random(4).shuffle(texts)
    return [(9 - i, f"https://example.com/{i}", html) for i, html in enumerate(texts)]


@pytest.fixture
def archive(table, pages, tmp_path):
    path = tmp_path / "crawl, für June"
    conflicting_columns_df = table(pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "original"], F.lit(1))
    )
    write_warc(
        conflicting_columns_df,
        str(path),
        captured_at=datetime(2023, 6, 1),
        frame_bytes=2000,
        frames_per_bundle=6,
    )
    return path


def test_digests_and_revisits_equal_a_plain_count(spark, table, pages, tmp_path):
    table(pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    digests_df = archived_page_digests(spark, str(tmp_path)).drop("record_id")
    assert sorted(collect_rows(digests_df)) == archive_digests(
        [(page_id, html) for page_id, _, html in pages]
    )


def test_skew_handling_preserves_digests_and_revisits(
    spark, table, pages, tmp_path, settings, few_rows_are_hot, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("estate_analytics.operators.joins.MAX_BROADCAST_BYTES", 0)
    test_digests_and_revisits_equal_a_plain_count(spark, table, pages, tmp_path)


def test_sample_pages_round_trip(spark, corpus):
    sample_pages = [
        (row["page_id"], row["html"]) for row in read_parquet_rows(corpus, "pages")
    ]
    digests_df = archived_page_digests(spark, corpus).drop("record_id")
    assert sorted(collect_rows(digests_df)) == archive_digests(sample_pages)


def test_bundle_is_standard_zstd_stream_of_valid_warc_records(archive, pages):
    paths = list(archive.glob("bundles/*.warc.zst"))
    record_count = 0
    for path in paths:
        decompressor = zstandard.ZstdDecompressor()
        remaining = decompressor.stream_reader(
            path.read_bytes(), read_across_frames=True
        ).read()
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2023-06-01T00:00:00Z",
            )
            assert re.fullmatch(
                r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
            )
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
            assert (
                remaining.startswith(b"HTTP/1.1 200 OK")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
            record_count = record_count + 1
    assert len(paths) > 3 and record_count == len(pages)


def test_bundle_split_across_tasks_yields_each_record_once(
    spark, archive, pages, monkeypatch
):
    monkeypatch.setattr(bundles, "FRAMES_PER_TASK", 4)
    records = collect_rows(
        read_warc(spark, str(archive)), "page_id", "url", "payload_digest"
    )
    assert_same_rows(
        records, [(page_id, url, sha256(html or "")) for page_id, url, html in pages]
    )


def test_fetch_resolves_revisits_to_original_payloads(spark, archive, pages):
    ids = collect_rows(
        read_warc(spark, str(archive)).where("page_id % 2 = 0"), "record_id"
    )
    requested_df = spark.createDataFrame(
        [*ids, *ids, ("unknown",), (None,)], "record_id string"
    )
    assert_same_rows(
        collect_rows(fetch_warc(requested_df, str(archive)), "page_id", "payload"),
        [
            (page_id, (html or "").encode())
            for page_id, _, html in pages
            if page_id % 2 == 0
        ],
    )


def test_corrupt_frame_is_detected_and_other_frames_stay_readable(spark, archive):
    index_df = bundles.read_index(spark, str(archive))
    responses_df = (
        read_warc(spark, str(archive))
        .where("original_id IS NULL")
        .join(index_df, "record_id")
    )
    intact_rows = collect_rows(responses_df.where("frame > 0"), "record_id", "payload")
    for path in Path(archive).glob("bundles/*"):
        # Each bundle's first frame is corrupted on purpose.
        content = path.read_bytes()
        path.write_bytes(content[:40] + bytes(8) + content[48:])

    requested_df = spark.createDataFrame(
        intact_rows, "record_id string, payload binary"
    )
    assert_same_rows(
        collect_rows(fetch_warc(requested_df, str(archive)), "record_id", "payload"),
        intact_rows,
    )
    with pytest.raises(PythonException, match="DamagedBundleError"):
        read_warc(spark, str(archive)).collect()


@pytest.mark.parametrize(
    "content", [b"", zstandard.compress(random.Random(1).randbytes(99))]
)
def test_rejects_file_without_seek_table(content):
    with pytest.raises(bundles.DamagedBundleError, match="seek table"):
        bundles.BundleReader(pa.BufferReader(content))


def test_handles_null_ids_ties_duplicates_and_url_header_injection(
    spark, table, target
):
    html = "y" * 100
    rows = [
        (None, None, html),
        (2, "a b\r\nPage-ID: 7", html),
        *[(1, "u", html)] * 2,
        (3, "", ""),
    ]
    write_warc(
        table([*rows, (4, "v", html * 2), (4, "w", html * 2)], PAGES_SCHEMA), target
    )

    records_df = read_warc(spark, target)

    tied_rows = collect_rows(records_df.where("page_id = 4"), "record_type")
    assert sorted(tied_rows) == [("response",), ("revisit",)]
    assert_same_rows(
        collect_rows(
            records_df.where("page_id IS DISTINCT FROM 4"),
            "page_id",
            "url",
            "record_type",
        ),
        [
            (None, None, "revisit"),
            (2, "a%20b%0D%0APage-ID:%207", "revisit"),
            *[(1, "u", "response")] * 2,
            (3, "", "response"),
        ],
    )


def test_empty_input_produces_no_records(spark, table, target):
    write_warc(table([], PAGES_SCHEMA), target)
    assert read_warc(spark, target).isEmpty()
