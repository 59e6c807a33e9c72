"""Tests for Merkle manifests and proofs against an in-memory tree. Documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm.merkle import (
    DEFAULT_LEAF_FIELDS,
    read_manifest,
    verify_documents,
    with_proofs,
    write_manifest,
)
from estate_analytics.llm.queries import read_corpus_table, manifest_checks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import merkle_proofs, sha256
from tests.llm.texts import read_parquet_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_documents(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009 - 50, name, "en", i, f"Tëxt {i}")
        for i, name in enumerate(sources)
    ]


def assert_merkle_proofs_match(spark, table, rows, target):
    conflicting_columns = dict.fromkeys(
        ["leaf", "address", "copy", "first", "size"], F.lit("clash")
    )
    write_manifest(
        table(rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns), target
    )
    manifest = read_manifest(spark, target)
    proofs = (
        with_proofs(manifest.leaves.drop("leaf"), manifest).orderBy("address").collect()
    )
    assert [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in proofs
    ] == merkle_proofs([dict(zip(DEFAULT_LEAF_FIELDS, row)) for row in rows])


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"only": 17},
        {None: 2, "": 1, "Z": 16, "a": 17, "￿": 257, "😀": 33}
        | dict.fromkeys("bcdefghijkl", 1),
    ],
)
def test_proofs_for_full_and_partial_sibling_groups_and_single_leaves(
    spark, table, target, sizes
):
    assert_merkle_proofs_match(spark, table, make_documents(sizes), target)


def test_proofs_with_nulls_long_texts_and_skewed_duplicates(
    spark, table, odd, target, settings, few_rows_are_hot
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(doc_id, "odd", None, None, text) for doc_id, text in odd]
    duplicates = [(7, "hot", "-", 0, "same")] * 250 + [
        (7, "hot", "", 0, "tied"),
        (None,) * 5,
    ]
    assert_merkle_proofs_match(spark, table, rows + duplicates, target)


def test_identical_subtrees_are_deduplicated(table, target):
    manifest = write_manifest(
        table([(7, "web", "en", 4, "same")] * 256, DOCUMENTS_SCHEMA), target
    )
    assert sorted(collect_rows(manifest.nodes, "depth")) == [(0,), (1,)]


def test_verification_fails_for_tampered_fields_and_unknown_ids(table, target):
    valid_rows = [
        (1, "web", "en", 2, "ab"),
        (1, "web", "en", 2, "cd"),
        (None, "book", None, 0, ""),
    ]
    manifest = write_manifest(table(valid_rows, DOCUMENTS_SCHEMA), target)
    # These rows are tampered with on purpose.
    tampered_rows = [
        (1, "web", "en", 2, "Ab"),
        (1, "book", "en", 2, "ab"),
        (1, "we", "ben", 2, "ab"),
        (1, "web", "en", 3, "ab"),
        (None, "book", "-", 0, ""),
        (None, "book", None, 0, None),
    ]
    unknown_row = (2, "web", "en", 2, "ab")

    result_df = verify_documents(
        table(
            [*valid_rows, *valid_rows, *tampered_rows, unknown_row], DOCUMENTS_SCHEMA
        ),
        manifest,
    )

    assert_same_rows(
        collect_rows(
            result_df.select("doc_id", F.isnotnull("folded_root"), "verified")
        ),
        [
            (row[0], row != unknown_row, row in valid_rows)
            for row in [*valid_rows, *valid_rows, *tampered_rows, unknown_row]
        ],
    )


def test_sample_documents_pass_verification(spark, corpus):
    documents_df = read_corpus_table(spark, corpus, "documents")
    expected = [
        (*digests, root, sha256(*map("".join, proof)), root, True)
        for *digests, root, proof in merkle_proofs(
            read_parquet_rows(corpus, "documents")
        )
    ]
    assert sorted(collect_rows(manifest_checks(documents_df, documents_df))) == sorted(
        expected
    )


def test_verification_fails_against_empty_manifest(table, target):
    manifest = write_manifest(table([], DOCUMENTS_SCHEMA), target)
    result_df = verify_documents(
        table(make_documents({"web": 1}), DOCUMENTS_SCHEMA), manifest
    )
    assert manifest.root is None and collect_rows(result_df, "proof", "verified") == [
        (None, False)
    ]
