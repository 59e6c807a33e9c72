"""Find all word pairs at edit distance 1 with a breadth-first trie traversal built on joins.

A state records that a ``word`` has been consumed up to a ``position`` and has reached a ``node``
with a given number of ``edits``. Each level's states are joined with that level's edges to produce
the next level, and a state that reaches a leaf with one edit is a match. Three optimizations keep
the frontier small without missing any pair:

- A single edit leaves one half of a word unchanged. Each word length therefore has a forward and a
  backward trie, and traversal starts after the unchanged half, below the levels that branch most.
- Each pair is searched in one direction only: by deleting from the longer word, or substituting in
  the lexicographically greater one.
- Edges are path-compressed, so the number of levels depends on the number of branch points rather
  than on word length. A node still has at most one outgoing edge per character.

A node is identified by its prefix, and a ``trie`` by its word length, negated for backward tries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import skew_join
from estate_analytics.sources.scratch import ScratchDir

NODE_KEY = ["node", "trie"]


def find_one_edit_pairs(words: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each unordered pair of words at edit distance 1 once, as ``word`` and ``near``.

    An edit inserts, deletes or substitutes one code point. Null and empty words are ignored.
    The result is only readable while ``scratch`` is open.
    """
    frontier = _build_initial_frontier(words)
    leaf_states = []
    while True:
        edges = scratch.keep(_get_outgoing_edges(frontier))
        states = scratch.keep(_advance_frontier(frontier, edges))
        leaf_states.append(states.where(_is_leaf()))
        frontier = states.where(~_is_leaf())
        if frontier.isEmpty():
            break
    pairs = reduce(DataFrame.union, leaf_states).select(
        _orient_for_trie("word"), _orient_for_trie("node")
    )
    return pairs.toDF("word", "near").distinct()


def _orient_for_trie(col_name: str) -> Column:
    """Reverse the string for backward tries. Applying this twice restores the original."""
    return F.when(F.col("trie") < 0, F.reverse(col_name)).otherwise(F.col(col_name))


def _is_leaf() -> Column:
    return F.length("node") == F.abs("trie")


def _build_initial_frontier(words: DataFrame) -> DataFrame:
    """Start each word in the forward and backward tries for its length and its length minus one."""
    word_length = F.length("word")
    trie = F.col("trie")
    tries = F.array(word_length, -word_length, word_length - 1, 1 - word_length)
    entries = words.select("word", F.explode(tries).alias("trie"))
    # The shift rounds down, so the forward and backward halves add up to the full length.
    position = F.abs(F.shiftright(trie, 1))
    return entries.where(position < F.abs(trie)).select(
        _orient_for_trie("word").alias("word"),
        position.alias("position"),
        F.left(_orient_for_trie("word"), position).alias("node"),
        trie,
        F.lit(0).alias("edits"),
    )


def _get_outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Return the ``label`` of every outgoing edge of the nodes at this level.

    A node's subtree holds the words that reached it with no edits in a trie of their own length.
    The common prefix of the minimum and maximum suffix under an edge is shared by all its suffixes.
    """
    subtree_words = frontier.where(
        (F.col("edits") == 0) & (F.length("word") == F.abs("trie"))
    )
    suffix = F.substr("word", F.col("position") + 1)
    branches = subtree_words.groupBy(*NODE_KEY, F.left(suffix, F.lit(1))).agg(
        F.min(suffix).alias("low"), F.max(suffix).alias("high")
    )
    low, high = F.col("low"), F.col("high")
    label = F.when(low == high, low).otherwise(
        F.left(low, _common_prefix_length(low, high))
    )
    return branches.select(*NODE_KEY, label.alias("label"))


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow each edge whose label matches the word exactly or after its one allowed edit."""
    word, label, position, edits = map(F.col, ("word", "label", "position", "edits"))
    deletions = (F.length(word) > F.abs("trie")).cast("int")
    lookahead = F.substr(word, position + 1, F.length(label))
    is_exact_match = lookahead == label

    def matches_after_edit(offset: Column) -> Column:
        return F.substr(word, position + offset + 2).startswith(
            F.substr(label, offset + 2 - deletions)
        )

    can_edit = (edits == 0) & ((deletions == 1) | (lookahead > label))
    first_char_differs = F.left(lookahead, F.lit(1)) != F.left(label, F.lit(1))
    mismatch_offset = F.when(first_char_differs, 0).otherwise(
        _common_prefix_length(lookahead, label)
    )
    transitions = skew_join(frontier, edges, NODE_KEY, "inner", spread_by=["word"])
    next_states = transitions.where(
        is_exact_match | (can_edit & matches_after_edit(mismatch_offset))
    ).select(
        word,
        (
            position + F.length(label) + F.when(is_exact_match, 0).otherwise(deletions)
        ).alias("position"),
        F.concat("node", label).alias("node"),
        "trie",
        F.when(is_exact_match, edits).otherwise(1).alias("edits"),
    )
    # At a leaf, a trailing character counts as a deletion. Zero edits is a self-match, so drop it.
    trailing_chars = F.when(_is_leaf(), F.length(word) - position).otherwise(0)
    return next_states.withColumn("edits", edits + trailing_chars).where(
        ~_is_leaf() | (edits == 1)
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Find the common prefix length of two distinct, equal-length strings by binary search."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.left(first, candidate) == F.left(second, candidate), candidate
        ).otherwise(prefix_length)

    bits = F.sequence(F.log2(F.length(first)).cast("int"), F.lit(0))
    return F.aggregate(bits, F.lit(0), extend_prefix)
