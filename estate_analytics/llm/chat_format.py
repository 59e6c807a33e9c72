r"""Format conversations as training text with a loss mask, and parse them back, without UDFs.

A turn is rendered as ``<turn><role>user</role>Hello</turn>`` followed by a newline. Template tags
inside a role or text are escaped by inserting a backslash after the ``<``. Tags that already have
backslashes there get one more, so escaping is reversible and leaves all other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.reply_trees import best_paths, thread_paths

BEFORE_ROLE = "<turn><role>"
BEFORE_TEXT = "</role>"
AFTER_TEXT = "</turn>\n"
TAG_SUFFIX_PATTERN = r"(?=\\*+/?(?:turn|role)>)"
TRAINED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """Escape any chat template tags in the text."""
    return F.regexp_replace(text, f"<{TAG_SUFFIX_PATTERN}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the tags escaped by ``escape``."""
    return F.regexp_replace(text, rf"<\\{TAG_SUFFIX_PATTERN}", "<")


def format_reply_trees(
    messages: DataFrame,
    *,
    branches: int | None = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Format each path selected by ``best_paths`` as one conversation.

    Returns ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text and its ``loss_mask``.
    The mask lists the text spans of the trained roles, each with a zero-based ``start`` and a
    ``length`` in code points, and a ``byte_start`` and ``byte_length`` in UTF-8. A null role or
    text is rendered as empty. A conversation is a single value, so it must fit in one task.
    """
    return _format_paths(best_paths(messages, branches), trained_roles)


def format_threads(
    conversations: DataFrame, *, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Like ``format_reply_trees``, for rows with a ``turn`` as expected by ``thread_paths``."""
    return _format_paths(thread_paths(conversations), trained_roles)


def _format_paths(paths: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    header = F.concat(F.lit(BEFORE_ROLE), role, F.lit(BEFORE_TEXT))
    turns = paths.withColumn("body", text)
    turns = turns.withColumn("turn", F.concat(header, "body", F.lit(AFTER_TEXT)))

    window = Window.partitionBy("conv_id", "branch").orderBy("position")
    span = []
    for prefix, size in (("", F.length), ("byte_", F.octet_length)):
        start = F.sum(size("turn")).over(window) - len(AFTER_TEXT) - size("body")
        span += [
            start.alias(f"{prefix}start"),
            size("body").cast("long").alias(f"{prefix}length"),
        ]
    turns = turns.withColumn(
        "span", F.when(F.col("role").isin(*trained_roles), F.struct(*span))
    )

    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"]
    return turns.groupBy("conv_id", "branch", "path_score").agg(
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, BEFORE_TEXT, 1), F.lit(len(BEFORE_ROLE) + 1)
        )
        text = F.substring_index(turn, BEFORE_TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, AFTER_TEXT), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each mask span. Slices by byte to avoid scanning code points."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, length = (
                span[name].cast("int") for name in ("byte_start", "byte_length")
            )
            return unescape(F.substring(encoded, start + 1, length).cast("string"))

        return F.transform(loss_mask, extract_span)

    # Bind the conversation to a lambda argument so it is encoded once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
