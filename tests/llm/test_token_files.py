"""Test that token IDs round-trip through ORC in order and that lookups skip most of the data."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer, normalizers

from estate_analytics.llm import tokenizer
from estate_analytics.llm.queries import stored_token_digests
from estate_analytics.llm.token_files import read_token_files, write_token_files
from estate_analytics.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.brute_force import checksum
from tests.llm.texts import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    generate_prose,
    read_parquet_rows,
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_documents_round_trip(
    spark, table, odd, library_ids, settings, target, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*odd, (4, "a second text under one id")]
    write_token_files(table(rows), target, tokenizer_path(name), end_id=1)
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    token_ids = [[*library_ids(name, text), 1] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    assert read_token_files(spark, target).orderBy("start").collect() == expected


def test_stripes_are_read_in_parallel_and_pruned_by_doc_id(
    spark, table, settings, tmp_path
):
    rng = random.Random(1)
    path = str(tmp_path / "store")
    documents_df = table([(2 * i, generate_prose(rng, 40)) for i in range(8000)])
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "128k",
        }
    )
    orc_options = {"stripe_bytes": 2**16, "rows_per_index_entry": 1000}
    write_token_files(
        documents_df, path, tokenizer_path(WORD_TOKENIZER), end_id=1, **orc_options
    )
    (file,) = (tmp_path / "store/documents").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 4
    assert (
        read_token_files(spark, path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )

    settings({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = read_token_files(spark, path).where(f"doc_id = {doc_id}")
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(5000) <= 1000
    # Only the Bloom filter can rule out an ID that lies between two stored IDs.
    assert count_scanned_rows(5001) == 0


def test_query_returns_digest_for_every_document(spark, data_dir, library_ids):
    corpus_dir = str(data_dir / "sf0.001")
    texts = sorted(
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(corpus_dir, "documents")
    )
    token_ids = {
        doc_id: [*library_ids(WORD_TOKENIZER, text), 1] for doc_id, text in texts
    }
    offsets = dict(zip(token_ids, accumulate(map(len, token_ids.values()), initial=0)))
    expected = [
        (doc_id, offsets[doc_id], len(ids), checksum(ids))
        for doc_id, ids in token_ids.items()
    ]
    assert sorted(stored_token_digests(spark, corpus_dir).collect()) == expected


def test_empty_input_creates_empty_store_and_overwrite_fails(spark, table, target):
    write_token_files(table([]), target, tokenizer_path(WORD_TOKENIZER), end_id=1)
    assert read_token_files(spark, target).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            table([(1, "a")]), target, tokenizer_path(WORD_TOKENIZER), end_id=1
        )


def test_word_cache_eviction_preserves_token_ids(odd, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 20)
    encoder = Encoder(Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).to_str())
    for _, text in odd:
        _, ids = encoder.encode(pa.array([text or ""]), end_id=7)
        assert ids.tolist() == [*library_ids(BYTE_TOKENIZER, text), 7]


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="across"):
        Encoder(prefix_tokenizer.to_str())
