"""Select the best root-to-leaf paths of reply trees using only DataFrame operations.

Messages have a ``conv_id`` (the tree), a ``message_id``, a ``parent_id``, a ``score``, a ``role``
and a ``text``. Paths are resolved by pointer jumping: each self-join doubles the distance to a
message's ancestor, so a tree of depth d takes about log2(d) joins. The joins carry only the ids and
sums of unresolved paths. The texts are shuffled once, after the paths are selected.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from estate_analytics.operators.joins import skew_join, find_hot_keys
from estate_analytics.sources.scratch import ScratchDir, checkpointed

MESSAGE_KEY = ["conv_id", "message_id"]
STEP_COLUMNS = ["branch", "path_score", "position"]
MAX_TURN = 2**63 - 1


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths, or on all paths if None.

    The output has ``conv_id``, ``branch`` (the path's 1-based rank), ``path_score``, ``position``
    (0-based), ``message_id``, ``role`` and ``text``. A path's score is the sum of its message
    scores, treating null and NaN as 0. Ties are broken by longer path, then by smaller leaf id.

    A message whose parent is null or missing is a root. Messages with a null ``conv_id`` or
    ``message_id`` are dropped, as are those that cannot reach a root because of a cycle. Rows with
    the same key are deduplicated by taking the minimum values. Other columns are ignored.
    """
    messages = messages.dropna(subset=MESSAGE_KEY)
    turns = _with_texts(_select_best_path_steps(messages, branches), messages)
    turns = turns.withColumn(
        "before", F.lag("position", default=-1).over(_path_window())
    )
    return turns.where(F.col("position") > F.col("before")).drop("before")


def thread_paths(conversations: DataFrame) -> DataFrame:
    """Build paths as ``best_paths`` does, treating each ``turn`` as a reply to the previous one.

    All rows of a turn are kept, including duplicates, and are ordered by role and text, with nulls
    treated as empty strings. A null turn is treated as ``MAX_TURN``. Rows with a null ``conv_id``
    belong to no tree and are dropped.
    """
    messages = conversations.dropna(subset="conv_id").select(
        "conv_id",
        F.coalesce("turn", F.lit(MAX_TURN)).alias("message_id"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    parent_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    keys = messages.select(*MESSAGE_KEY).repartition("conv_id").distinct()
    steps = _select_best_path_steps(
        keys.withColumns({"parent_id": parent_id, "score": F.lit(0.0)}), 1
    )
    return _with_texts(steps, messages).withColumn(
        "position", F.row_number().over(_path_window()) - 1
    )


def _path_window() -> WindowSpec:
    return Window.partitionBy("conv_id", "branch").orderBy("position", "role", "text")


def _select_best_path_steps(messages: DataFrame, branches: int | None) -> DataFrame:
    """Return the message key and ``STEP_COLUMNS`` for each step of each selected path."""
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    edges = messages.groupBy(*MESSAGE_KEY).agg(
        F.min("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("ancestor"),
        F.min(score).alias("path_score"),
        F.lit(1).cast("long").alias("length"),
    )
    with ScratchDir(messages.sparkSession) as scratch:
        levels = _build_ancestor_levels(scratch.keep(edges), scratch)
        return checkpointed(
            _expand_paths(_select_best_leaves(levels, branches), levels)
        )


def _with_texts(steps: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each step to the role and text of every row with the same message key.

    Steps and texts are co-partitioned by ``conv_id``, so paths can be assembled without another
    shuffle. A hot ``conv_id`` would skew its partition, so those trees use a skew join on the full
    message key instead.
    """
    texts = messages.select(*MESSAGE_KEY, "role", "text")
    is_hot = find_hot_keys(texts, ["conv_id"])
    if is_hot is None:
        return _join_texts_by_tree(steps, texts)
    hot_joined = skew_join(
        steps.where(is_hot), texts.where(is_hot), MESSAGE_KEY, "inner"
    )
    return _join_texts_by_tree(steps.where(~is_hot), texts.where(~is_hot)).unionByName(
        hot_joined
    )


def _join_texts_by_tree(steps: DataFrame, texts: DataFrame) -> DataFrame:
    step_structs = steps.select(*MESSAGE_KEY, F.struct(*STEP_COLUMNS).alias("step"))
    unioned = texts.unionByName(step_structs, allowMissingColumns=True).repartition(
        "conv_id"
    )
    with_steps = unioned.withColumn(
        "steps", F.collect_list("step").over(Window.partitionBy(*MESSAGE_KEY))
    )
    return with_steps.where(F.isnull("step")).select(
        "conv_id", F.inline("steps"), "message_id", "role", "text"
    )


def _filter_with_ancestor(level: DataFrame) -> DataFrame:
    return level.where(F.col("ancestor").isNotNull())


def _union_resolved_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).where(F.col("ancestor").isNull())


def _build_ancestor_levels(edges: DataFrame, scratch: ScratchDir) -> list[DataFrame]:
    """Build the binary lifting tables, one DataFrame per level.

    Level j holds each message's ``ancestor`` 2**j steps up, and the score and length summed up to
    but excluding that ancestor. A message with no such ancestor is resolved and omitted from later
    levels. Iteration stops early if a level resolves no messages, since only cycles remain.
    """
    levels = [edges]
    prev_count = None
    unresolved_count = _filter_with_ancestor(edges).count()
    while unresolved_count and unresolved_count != prev_count:
        unresolved = _filter_with_ancestor(levels[-1])
        ancestors = (
            _union_resolved_levels(levels)
            .unionByName(unresolved)
            .select(
                "conv_id",
                F.col("message_id").alias("ancestor"),
                F.struct("ancestor", "path_score", "length").alias("above"),
            )
        )
        sums = [
            (F.col(name) + F.coalesce(F.col("above")[name], F.lit(0))).alias(name)
            for name in ("path_score", "length")
        ]
        joined = skew_join(unresolved, ancestors, ["conv_id", "ancestor"])
        levels.append(
            scratch.keep(joined.select(*MESSAGE_KEY, "above.ancestor", *sums))
        )
        prev_count = unresolved_count
        unresolved_count = _filter_with_ancestor(levels[-1]).count()
    return levels


def _select_best_leaves(levels: list[DataFrame], branches: int | None) -> DataFrame:
    parents = (
        levels[0].select("conv_id", F.col("ancestor").alias("message_id")).distinct()
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("path_score"), F.desc("length"), "message_id"
    )
    ranked = (
        _union_resolved_levels(levels)
        .join(parents, MESSAGE_KEY, "left_anti")
        .select(
            *MESSAGE_KEY,
            F.row_number().over(rank_window).alias("branch"),
            "path_score",
            (F.col("length") - 1).alias("position"),
        )
    )
    return ranked if branches is None else ranked.where(F.col("branch") <= branches)


def _expand_paths(steps: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path.

    Taking or skipping each power-of-two jump reaches every ancestor exactly once.
    """
    for power, level in reversed(list(enumerate(levels[:-1]))):
        ancestor_step = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("position") - 2**power).alias("position"),
        )
        self_and_ancestor = F.inline(
            F.array(F.struct("message_id", "position"), ancestor_step)
        )
        joined = steps.join(
            _filter_with_ancestor(level).select(*MESSAGE_KEY, "ancestor"),
            MESSAGE_KEY,
            "left",
        )
        steps = joined.select(
            "conv_id", "branch", "path_score", self_and_ancestor
        ).where("position >= 0")
    return steps
