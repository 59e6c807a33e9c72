"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000

# A key is hot if sampling estimates at least this many rows. Tables under MIN_SAMPLED_BYTES are
# too small for skew to matter and are not sampled.
HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE = 0.0005
MIN_SAMPLED_BYTES = 2 * 1024 * 1024
MAX_HOT_KEYS = 5_000
# A hot key gets roughly one salt value per sampled row, up to this limit.
MAX_SALTS = 16_384
# Size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
SIEVE_WORDS = 500_000


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes. It is very large if the size is unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_hinted(df: DataFrame) -> bool:
    return df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"


def _will_broadcast(df: DataFrame) -> bool:
    return (
        _is_hinted(df)
        or _estimate_size_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _is_lopsided(batch: DataFrame, table: DataFrame) -> bool:
    return not _will_broadcast(table) and _estimate_size_bytes(
        batch
    ) <= MAX_BROADCAST_BYTES < _estimate_size_bytes(table)


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is small enough to broadcast."""
    return _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``bounded_by``, which bounds its row count, is small."""
    return F.broadcast(df) if is_small(bounded_by) else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and broadcast it if its row count is low enough.

    This avoids a shuffle of the other side of the join, which adaptive query execution would start
    before it knows the size of an aggregate.
    """
    checkpointed_df = checkpointed(df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_ROWS
        else checkpointed_df
    )


def prefilter_by_batch_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a small batch; otherwise return the table unchanged.

    An outer join cannot broadcast its preserved side, so even a small batch would make Spark
    shuffle the entire table. A broadcast semi join filters the table during the scan instead.
    """
    if _is_lopsided(batch, table):
        return table.join(F.broadcast(batch.select(key).distinct()), key, "left_semi")
    return table


def split_join_candidates(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that may match ``keys`` and rows that definitely do not.

    Joining to keys that are too numerous to broadcast would shuffle the entire table, so the keys
    are hashed into a fixed-size bitmap (a single-hash Bloom filter) that is broadcast instead.
    False positives increase as the bitmap fills, but there are no false negatives.
    """
    key_types_differ = table.select(*on).dtypes != keys.select(*on).dtypes
    if key_types_differ or _is_hinted(keys):
        return table, table.limit(0)
    bit_index = F.pmod(F.xxhash64(*on), 64 * SIEVE_WORDS)
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = table.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_candidate = is_true(F.getbit("_bits", bit_offset) == 1)
    return joined_df.where(is_candidate).drop(*bitmap_df.columns), joined_df.where(
        ~is_candidate
    ).drop(*bitmap_df.columns)


def having_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join to ``keys``, shuffling only the candidates from ``split_join_candidates``."""
    if _will_broadcast(keys):
        return table.join(keys, list(on), "left_semi")
    # Use an inner join because Spark would push a semi or anti join below the Bloom filter.
    return split_join_candidates(table, keys, on)[0].join(
        keys.select(*on).distinct(), list(on)
    )


def lacking_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join to ``keys``, shuffling only the candidates from ``split_join_candidates``."""
    if _will_broadcast(keys):
        return table.join(keys, list(on), "left_anti")
    candidates_df, unmatched_df = split_join_candidates(table, keys, on)
    flagged_keys = keys.select(*on, F.lit(True).alias("_mark")).distinct()
    false_positives_df = candidates_df.join(flagged_keys, list(on), "left").where(
        F.isnull("_mark")
    )
    return false_positives_df.drop("_mark").unionByName(unmatched_df)


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
    spread_by: Sequence[str] = ("seq", "id"),
    bulky: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a table with one row per join key.

    Fact rows with a hot key are salted using whichever ``spread_by`` columns they have, and the
    matching table row is replicated for each salt. Without such a column the facts may be exact
    duplicates, which salting cannot distribute. In that case the hot facts are not shuffled, and
    the few table rows for the hot keys are broadcast instead. Either way, the sample used to detect
    hot keys never affects the result.

    ``sample_from`` is a cheaper DataFrame with the same keys, to sample when ``facts`` is expensive
    to compute. Set ``bulky`` to prevent broadcasting the whole table when its rows contain arrays,
    which use far more memory than Spark estimates from file sizes.
    """

    def join_on_keys(
        left: DataFrame, right: DataFrame, keys: Sequence[str] = on
    ) -> DataFrame:
        aliases = {name: f"_attached_{name}" for name in keys}
        key_pairs = [(F.col(name), F.col(alias)) for name, alias in aliases.items()]
        conditions = [
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
            for left_key, right_key in key_pairs
        ]
        return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
            *aliases.values()
        )

    if facts.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(
            f"{on} must have the same types on both sides, or they would hash apart"
        )
    sample_source = facts if sample_from is None else sample_from
    hot_key_counts = (
        _sample_hot_keys(sample_source, on)
        if bulky or not _will_broadcast(table)
        else {}
    )
    if bulky:
        table = table.hint("merge")
    if not hot_key_counts:
        return join_on_keys(facts, table)
    is_hot = F.xxhash64(*on).isin(*hot_key_counts)
    if salt_columns := [
        name for name in spread_by if name in facts.columns and name not in on
    ]:
        num_salts = F.when(
            is_hot, min(sum(hot_key_counts.values()) // len(hot_key_counts), MAX_SALTS)
        ).otherwise(1)
        salted_df = facts.withColumn("_salt", F.pmod(F.hash(*salt_columns), num_salts))
        replicated_df = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_on_keys(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")
    hot_joined_df = join_on_keys(facts.where(is_hot), F.broadcast(table.where(is_hot)))
    return join_on_keys(facts.where(~is_hot), table).unionByName(hot_joined_df)


def flag_unmatched(
    facts: DataFrame, parents: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is true where the key is non-null and has no match in ``parents``.

    When ``parents`` is too large to broadcast, the set of unmatched keys is usually small enough.
    """
    has_key = F.col(key).isNotNull()
    if _will_broadcast(parents):
        joined_df = facts.join(
            parents.toDF("_mark"), F.col(key) == F.col("_mark"), "left"
        )
        return joined_df.withColumn(flag, has_key & F.col("_mark").isNull()).drop(
            "_mark"
        )
    distinct_keys = facts.where(has_key).select(key).distinct()
    unmatched_keys = distinct_keys.join(
        prefilter_by_batch_keys(facts, parents, key), key, "left_anti"
    )
    joined_df = skew_join(
        facts,
        broadcast_if_few_rows(unmatched_keys.withColumn("_mark", F.lit(True))),
        [key],
    )
    return joined_df.withColumn(flag, F.col("_mark").isNotNull()).drop("_mark")


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough that key skew does not matter."""
    return _estimate_size_bytes(df) < MIN_SAMPLED_BYTES


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a condition matching up to ``MAX_HOT_KEYS`` hot keys, or None if there are none.

    Keys are compared by hash, so null and composite keys need no special handling.
    """
    hot_key_counts = _sample_hot_keys(facts, on)
    return F.xxhash64(*on).isin(*hot_key_counts) if hot_key_counts else None


def _sample_hot_keys(facts: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hashes of the hottest keys to their row counts in a sample."""
    if fits_one_task(facts):
        return {}
    sample_df = facts.select(*on).sample(HOT_KEY_SAMPLE, seed=0)
    counts_df = sample_df.groupBy(F.xxhash64(*on).alias("hash")).count()
    hot_keys_df = counts_df.where(F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
    return dict(hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))


def select_with_key(
    parents: DataFrame, key: str, *columns: str, **renamed_columns: str
) -> DataFrame:
    """Select columns from a parent table, with its ``id`` aliased to the foreign key name ``key``."""
    aliased_columns = [
        F.col(name).alias(alias) for alias, name in renamed_columns.items()
    ]
    return parents.select(F.col("id").alias(key), *columns, *aliased_columns)


def skew_join_listings(
    facts: DataFrame, listings: DataFrame, *columns: str, **renamed_columns: str
) -> DataFrame:
    """Inner join row-level facts, such as sales or rooms, to listing columns, handling skew."""
    return skew_join(
        facts,
        select_with_key(listings, "object_id", *columns, **renamed_columns),
        ["object_id"],
        "inner",
    )


def join_listings(
    aggregates: DataFrame, listings: DataFrame, *columns: str, **renamed_columns: str
) -> DataFrame:
    """Like ``skew_join_listings``, for data already aggregated to a few rows per listing."""
    return aggregates.join(
        select_with_key(listings, "object_id", *columns, **renamed_columns), "object_id"
    )


def join_realtors(
    aggregates: DataFrame, realtors: DataFrame, *columns: str
) -> DataFrame:
    """Inner join aggregated rows to the given realtor columns on ``realtor_id``."""
    return aggregates.join(
        select_with_key(realtors, "realtor_id", *columns), "realtor_id"
    )


def left_join_summaries(listings: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join listings to summaries that have one row per ``object_id``."""
    for summary in summaries:
        listings = listings.join(
            summary.withColumnRenamed("object_id", "id"), "id", "left"
        )
    return listings
