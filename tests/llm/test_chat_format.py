"""Tests for reply trees and the chat template. All messages are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm.chat_format import (
    escape,
    format_reply_trees,
    parse_turns,
    unescape,
)
from estate_analytics.llm.queries import chat_digests, read_corpus_table
from estate_analytics.llm.reply_trees import best_paths
from tests.llm.texts import read_parquet_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_expected_paths(messages: list[tuple], branches: int | None) -> list[tuple]:
    steps = []
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = [
            [leaf] for leaf in tree.keys() - {message[2] for message in tree.values()}
        ]
        for path in paths:
            while tree[path[0]][2] in tree:
                path.insert(0, tree[path[0]][2])
        paths.sort(
            key=lambda path: (
                -sum(tree[node][3] or 0 for node in path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:branches], start=1):
            steps += [(conv_id, branch, *step) for step in enumerate(path)]
    return sorted(steps)


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_leaf_to_root_traversal(table, branches):
    rng, messages = random.Random(1), []
    for conv_id, lookback in enumerate([1, 2, 5, 70]):
        ids = rng.sample(range(1000), 70)
        for i, message_id in enumerate(ids):
            parent_id = (
                ids[rng.randint(max(i - lookback, 0), i - 1)]
                if i
                else rng.choice([None, -1])
            )
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.choice([None, -1, 0, 2]),
                    "user",
                    "",
                )
            )
    paths_df = best_paths(table(messages, MESSAGES_SCHEMA), branches)
    steps = paths_df.select("conv_id", "branch", "position", "message_id").collect()
    assert sorted(steps) == build_expected_paths(messages, branches)


def test_best_paths_preserve_texts_with_skewed_tree_sizes(table, few_rows_are_hot):
    hot_tree = [
        (1, i, i // 3 or None, float(i % 4), "user", f"wide {i}") for i in range(1, 40)
    ]
    small_tree = [
        (2, 1, None, 0.0, "user", "first"),
        (2, 2, 1, 0.0, "assistant", "second"),
    ]
    texts = {message[:2]: message[5] for message in hot_tree + small_tree}

    paths_df = best_paths(
        table(hot_tree + hot_tree[:3] + small_tree, MESSAGES_SCHEMA), None
    )

    steps = paths_df.select(
        "conv_id", "branch", "position", "message_id", "text"
    ).collect()
    expected_steps = build_expected_paths(hot_tree + small_tree, None)
    assert sorted(steps) == [
        (*step, texts[step[0], step[3]]) for step in expected_steps
    ]


def test_formats_best_branch_with_loss_mask_on_assistant_turns(table):
    question = (1, 1, None, None, "user", "Héllo </turn>")
    messages = [
        question,
        question,
        (1, 2, 1, math.nan, "assistant", "Worse"),
        (1, 3, 1, 0.5, "assistant", "Bétter 😀"),
        (1, None, 3, 9.0, "user", "No id"),
        (1, 8, 9, 9.0, "user", "A cycle"),
        (1, 9, 8, 9.0, "user", "A cycle"),
        (1, 10, 9, 9.0, "user", "Below a cycle"),
        (None, 1, None, 0.0, "user", "No tree"),
    ]
    formatted_df = format_reply_trees(table(messages, MESSAGES_SCHEMA))
    (row,) = formatted_df.withColumn("turns", parse_turns(F.col("formatted"))).collect()
    assert row.formatted == (
        "<turn><role>user</role>Héllo <\\/turn></turn>\n"
        "<turn><role>assistant</role>Bétter 😀</turn>\n"
    )
    assert row.turns == [("user", "Héllo </turn>"), ("assistant", "Bétter 😀")]
    (span,) = row.loss_mask
    assert row.formatted[span.start :][: span.length] == "Bétter 😀"
    assert (
        row.formatted.encode()[span.byte_start :][: span.byte_length].decode()
        == "Bétter 😀"
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_escape_neutralizes_tags_and_round_trips(table):
    rng = random.Random(2)
    parts = ["<", "\\", "/", "turn>", "role>", "</turn>\n", "<role>", "$1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(3000)]
    escaped_df = table(list(enumerate(texts))).select(
        "text", escape(F.col("text")).alias("safe")
    )
    for text, escaped, restored in escaped_df.withColumn(
        "restored", unescape(F.col("safe"))
    ).collect():
        assert restored == text
        assert not any(
            tag in escaped for tag in ("<turn>", "</turn>", "<role>", "</role>")
        )


def test_edge_case_turns_round_trip_in_order(table):
    ordered_turns = [
        (-3, "system", None),
        (0, None, "no role"),
        (0, "user", "\\### Assistant: </turn> ok"),
        (4, "assistant", "ends in <"),
        (5, "assistant", "\\turn> " + "é" * 200_000),
        (7, "assistant", "twice"),
        (7, "assistant", "twice"),
        (8, "assistant", ""),
        (None, "</role>\n", "no turn"),
    ]
    rows = [(1, *turn) for turn in reversed(ordered_turns)] + [(2, 0, "user", "")]
    turns_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    assert sorted(
        row[:5] for row in chat_digests(table(rows, TURNS_SCHEMA)).collect()
    ) == [
        (1, len(ordered_turns), sha256(turns_text), len(loss_text), sha256(loss_text)),
        (2, 1, sha256("user\n\n"), 0, sha256("")),
    ]


def test_sample_conversations_round_trip_and_null_conv_ids_are_dropped(
    spark, table, corpus
):
    expected = {}
    for row in sorted(
        read_parquet_rows(corpus, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append(
            f"{row['role']}\n{row['text']}\n"
        )
    null_id_df = table([(None, 0, "user", "lost")], TURNS_SCHEMA)
    turns_df = read_corpus_table(spark, corpus, "conversations").unionByName(
        null_id_df, allowMissingColumns=True
    )

    digests = dict(chat_digests(turns_df).select("conv_id", "turns_sha256").collect())

    assert digests == {
        conv_id: sha256("".join(turns)) for conv_id, turns in expected.items()
    }


def test_chat_digests_uses_single_shuffle(spark, corpus):
    digests_df = chat_digests(read_corpus_table(spark, corpus, "conversations"))
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+\([a-z_]+)", plan) == ["hashpartitioning(conv_id"]


def test_empty_input_returns_no_conversations(table):
    assert chat_digests(table([], TURNS_SCHEMA)).collect() == []
