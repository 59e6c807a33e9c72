"""Test the trie traversal against brute-force pairwise comparison. All words are synthetic."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm.queries import spelling_variants
from estate_analytics.llm.spelling import group_variants, extract_letter_runs
from estate_analytics.llm.trie_frontier import find_one_edit_pairs
from estate_analytics.sources.scratch import ScratchDir
from tests.compare import collect_rows
from tests.llm.brute_force import is_one_edit_apart, group_spelling_variants
from tests.llm.texts import read_parquet_rows


def extract_words(texts):
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    return [run.encode().lower().decode() for run in runs]


def assert_finds_every_pair(spark, table, words):
    with ScratchDir(spark) as scratch:
        pairs = collect_rows(
            find_one_edit_pairs(
                table([(word,) for word in words], "word string"), scratch
            )
        )
    expected = [
        p
        for p in combinations(sorted(set(filter(None, words))), 2)
        if is_one_edit_apart(*p)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


def test_finds_short_word_pairs_in_dense_and_sparse_vocabularies(spark, table):
    rng = random.Random(5)
    dense = [
        "".join(letters) for size in range(7) for letters in product("aé", repeat=size)
    ]
    sparse = [
        "".join(rng.choices("aé😀", [6, 2, 1], k=rng.randint(5, 14)))
        for _ in range(600)
    ]
    assert_finds_every_pair(spark, table, [*dense, *sparse, None])


def test_long_words_are_compared_without_truncation(spark, table):
    word = "".join(random.Random(6).choices("acgt", k=40_000))
    positions = (0, 19_999, 20_000, 31_234, 39_999)
    variants = [
        word[:pos] + replacement + word[pos + 1 :]
        for pos in positions
        for replacement in ("", "x", "xy")
    ]
    assert_finds_every_pair(spark, table, [word, *variants])


def test_skew_handling_for_hot_trie_node_preserves_results(
    spark, table, settings, few_rows_are_hot
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    suffixes = [
        "".join(letters) for size in (2, 3) for letters in product("abcd", repeat=size)
    ]
    assert_finds_every_pair(spark, table, ["common" + suffix for suffix in suffixes])


def test_parent_forms_require_10x_frequency_and_resolve_to_root(table):
    counts = {
        "spelling": 20_000,
        "speling": 2000,
        "spelinq": 200,
        "zpelinq": 20,
        "zpelinqq": 2,
        "tiedwordb": 30,
        "tiedworda": 30,
        "tiedword": 3,
        "tiedwords": 4,
        "tiedwordc": 1,
        "spelin": 50,
        "solitary": 2,
        None: 3,
    }
    words_df = table(
        [(word,) for word, count in counts.items() for _ in range(count)], "word string"
    )

    assert sorted(collect_rows(group_variants(words_df.withColumn("n", F.lit(0))))) == [
        ("solitary", None, "solitary", 2, 0, None),
        ("speling", "spelling", "spelling", 2000, 2, 20_000),
        ("spelinq", "speling", "spelling", 200, 2, 2000),
        ("spelling", None, "spelling", 20_000, 1, None),
        ("tiedword", "tiedworda", "tiedworda", 3, 3, 30),
        ("tiedworda", None, "tiedworda", 30, 3, None),
        ("tiedwordb", None, "tiedwordb", 30, 3, None),
        ("tiedwords", None, "tiedwords", 4, 3, None),
        ("zpelinq", "spelinq", "spelling", 20, 2, 200),
        ("zpelinqq", "zpelinq", "spelling", 2, 1, 20),
    ]


def test_lowercases_only_ascii_letters(table):
    runs_df = extract_letter_runs(
        table([(1, "ÉCOLIERS, short Straßenbahn2wagen×ing ĀLPHABET")])
    )
    assert collect_rows(runs_df, "word") == [
        ("Écoliers",),
        ("straßenbahn",),
        ("wagen×ing",),
        ("lphabet",),
    ]


def test_edge_case_documents_match_brute_force(table, odd):
    groups = sorted(collect_rows(group_variants(extract_letter_runs(table(odd * 2)))))
    assert groups == group_spelling_variants(extract_words(text for _, text in odd * 2))


def test_sample_documents_match_brute_force(spark, corpus):
    texts = [row["text"] for row in read_parquet_rows(corpus, "documents")]
    assert sorted(
        collect_rows(spelling_variants(spark, corpus))
    ) == group_spelling_variants(extract_words(texts))


def test_empty_input_returns_no_words(table):
    assert group_variants(extract_letter_runs(table([]))).isEmpty()


def test_rejects_ratio_that_allows_cycles(table):
    with pytest.raises(ValueError, match="more common"):
        group_variants(table([], "word string"), ratio=1)
