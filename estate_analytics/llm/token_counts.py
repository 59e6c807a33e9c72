"""Update token counts incrementally after edits, without re-encoding the whole text.

Each document stores a segment tree. Its leaves are short runs of pre-tokens, split at boundaries
that no token can span, and every node holds the code point and token counts of its subtree. An edit
locates the affected leaves by code point count, re-encodes them, and updates the sums up to the
root.
"""

import math
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    apply_text_udf,
    select_texts,
    sanitize_text,
)
from estate_analytics.llm.tokenizer import (
    ID_TYPE,
    Encoder,
    SharedEncoder,
    split_at_safe_boundaries,
)

WORDS_PER_LEAF = 16
# Leaves can grow to this multiple of WORDS_PER_LEAF before the tree is rebuilt with more leaves.
MAX_LEAF_GROWTH = 4
TREE_COLUMNS = ("n_tokens", "char_sums", "token_sums")
TREE_FIELDS = "n_tokens long, char_sums array<int>, token_sums array<int>"


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums``.

    Store the result to apply edits to it later. Existing columns with those names are overwritten
    and all others are preserved. A null or empty text has 0 tokens, and duplicate rows are counted
    separately. Each text is loaded in full on a single worker, regardless of its length.
    """
    encoder = SharedEncoder(documents.sparkSession, tokenizer)

    def build_trees(texts: pa.Array) -> Columns:
        prefix_sums = _compute_prefix_sums(texts, encoder.get())
        return _trees_to_columns(
            [_SegmentTree.over(_build_leaves(sums)) for sums in prefix_sums]
        )

    tree = apply_text_udf(build_trees, TREE_FIELDS, "text")
    return documents.withColumns({name: tree[name] for name in TREE_COLUMNS})


def apply_edits(
    counted_docs: DataFrame, tokenizer: str, edits: Column | str = "edits"
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or this function, and update the token counts.

    ``edits`` is an array of structs. Each replaces ``deleted`` code points at ``start`` with
    ``inserted``, where ``start`` is a 0-based offset into the text after all earlier edits. Ranges
    are clamped to the text, a null ``deleted`` or ``inserted`` is treated as 0 or an empty string,
    and an edit with a null ``start`` is skipped.

    Returns ``doc_id``, the updated ``text``, ``n_tokens`` and tree columns, ``previous_tokens``,
    and ``encoded_chars`` (the number of code points re-encoded). The tokenizer must be the one that
    produced the original counts.
    """
    encoder = SharedEncoder(counted_docs.sparkSession, tokenizer)

    def edit_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        encoded_chars = np.zeros(len(batch), np.int64)
        stored_sums = zip(batch["char_sums"], batch["token_sums"])
        trees = [
            _SegmentTree(np.array([array.values.to_numpy() for array in sums]))
            for sums in stored_sums
        ]
        # Encode in rounds: every document's first edit together, then every second edit, and so on.
        edits_by_round = defaultdict(dict)
        for row, changes in enumerate(batch["edits"].to_pylist()):
            for round_index, change in enumerate(changes or ()):
                edits_by_round[round_index][row] = change
        for changes in edits_by_round.values():
            splices = [
                trees[row].splice(texts[row], **change)
                for row, change in changes.items()
            ]
            regions = pa.array([splice.region for splice in splices], pa.string())
            for row, splice, prefix_sums in zip(
                changes, splices, _compute_prefix_sums(regions, encoder.get())
            ):
                trees[row].replace(splice.leaves, prefix_sums)
                texts[row] = splice.text
                encoded_chars[row] += len(splice.region)
        return _trees_to_columns(trees) | {
            "doc_id": batch["doc_id"],
            "text": texts,
            "previous_tokens": batch["n_tokens"],
            "encoded_chars": encoded_chars,
        }

    def sanitize_edit(change: Column) -> Column:
        return F.struct(
            change["start"].alias("start"),
            F.greatest(change["deleted"], F.lit(0)).alias("deleted"),
            sanitize_text(change["inserted"]).alias("inserted"),
        )

    valid_edits = F.transform(
        F.filter(edits, lambda change: change["start"].isNotNull()), sanitize_edit
    )
    rows = select_texts(
        counted_docs, *map(F.col, TREE_COLUMNS), valid_edits.alias("edits")
    )
    schema = f"doc_id long, text string, {TREE_FIELDS}, previous_tokens long, encoded_chars long"
    return map_batches(rows, edit_batch, schema)


class _Splice(NamedTuple):
    """The result of an edit: the new text, the region to re-encode and the leaves it replaces."""

    text: str
    region: str
    leaves: range


class _SegmentTree:
    """An array-backed segment tree with two rows of sums: code points and tokens.

    Node ``n`` has children ``2n`` and ``2n + 1``. The second half of the nodes are the leaves, some
    of which may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree._set_leaves(width, leaves)
        return tree

    def splice(self, text: str, start: int, deleted: int, inserted: str) -> _Splice:
        """Apply one edit to the text and find the affected leaves."""
        start, stop = (
            min(max(offset, 0), len(text)) for offset in (start, start + deleted)
        )
        # A safe boundary depends on the character on each side, so include both as context.
        first_leaf, begin, _ = self._leaf_at(max(start - 1, 0))
        last_leaf, _, end = self._leaf_at(max(min(stop, len(text) - 1), 0))
        region = text[begin:start] + inserted + text[stop:end]
        return _Splice(
            text[:begin] + region + text[end:], region, range(first_leaf, last_leaf + 1)
        )

    def replace(self, leaves: range, prefix_sums: np.ndarray) -> None:
        """Replace a range of leaves with re-encoded words, rebuilding the tree on overflow."""
        if prefix_sums.shape[1] <= len(leaves) * WORDS_PER_LEAF * MAX_LEAF_GROWTH:
            self._set_leaves(leaves.start, _build_leaves(prefix_sums, len(leaves)))
        else:
            left_leaves = self.sums[:, self.sums.shape[1] // 2 : leaves.start]
            all_leaves = np.hstack(
                [left_leaves, _build_leaves(prefix_sums), self.sums[:, leaves.stop :]]
            )
            self.sums = self.over(all_leaves).sums

    def _leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the leaf containing a code point offset, with the leaf's start and end offsets."""
        char_sums, node, begin = self.sums[0], 1, 0
        while 2 * node < len(char_sums):
            node *= 2
            if offset >= begin + char_sums.item(node):
                node, begin = node + 1, begin + char_sums.item(node)
        return node, begin, begin + char_sums.item(node)

    def _set_leaves(self, start: int, leaves: np.ndarray) -> None:
        """Overwrite a contiguous range of leaves and recompute their ancestors' sums."""
        sums, stop = self.sums, start + leaves.shape[1]
        sums[:, start:stop] = leaves
        while start > 1:
            start, stop = start // 2, (stop + 1) // 2
            children = sums[:, 2 * start : 2 * stop]
            sums[:, start:stop] = children[:, ::2] + children[:, 1::2]


def _compute_prefix_sums(texts: pa.Array, encoder: Encoder) -> list[np.ndarray]:
    """Return each text's cumulative code point and token counts at its safe boundaries."""
    words = split_at_safe_boundaries(texts)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    token_counts = (
        pc.binary_length(encoder.encode_vocabulary(words)).to_numpy()
        // ID_TYPE.itemsize
    )
    totals = np.array(
        [
            lengths_to_offsets(counts[words.codes])
            for counts in (char_counts, token_counts)
        ]
    )
    return [
        totals[:, start : stop + 1] for start, stop in pairwise(words.offsets.tolist())
    ]


def _build_leaves(prefix_sums: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Distribute words evenly over ``num_leaves`` leaves and return each leaf's sums.

    By default, use enough leaves to hold at most ``WORDS_PER_LEAF`` words each.
    """
    num_words = prefix_sums.shape[1] - 1
    num_leaves = num_leaves or max(math.ceil(num_words / WORDS_PER_LEAF), 1)
    boundaries = prefix_sums.take(
        np.arange(num_leaves + 1) * num_words // num_leaves, axis=1
    )
    return boundaries[:, 1:] - boundaries[:, :-1]


def _trees_to_columns(trees: list[_SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.sums.item(1, 1) for tree in trees],
        "char_sums": [tree.sums[0] for tree in trees],
        "token_sums": [tree.sums[1] for tree in trees],
    }
