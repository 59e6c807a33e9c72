"""Operators for change feeds with at-least-once, out-of-order delivery."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.operators.joins import prefilter_by_batch_keys

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Tombstone flag: marks an upsert row whose key should be deleted.
DELETED = "_deleted"
# Marks a change whose effects must be reverted because a late-arriving change invalidated it.
REVOKED = "revoked"


def op_is(*operations: str) -> Column:
    """Return a condition that is true when ``op`` is one of the given operations."""
    return F.col("op").isin(*operations)


def filter_row_changes(feed: DataFrame) -> DataFrame:
    """Filter a feed to its inserts, updates and deletes."""
    return feed.where(op_is(INSERT, UPDATE, DELETE))


def deduplicate_changes(feed: DataFrame, *operations: str) -> DataFrame:
    """Remove duplicate changes, optionally keeping only the given operations.

    Rows with the same ``seq`` are always exact duplicates. Deduplicating on whole rows lets Spark
    use hash aggregation, whereas picking one row per ``seq`` would sort twice. Select the required
    columns before calling this.
    """
    return (feed.where(op_is(*operations)) if operations else feed).distinct()


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the latest row for each key.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle and no separate deduplication pass is needed.
    """
    values = F.struct(*[name for name in df.columns if name not in key])
    latest_df = df.groupBy(*key).agg(F.max_by(values, order_by).alias("_latest"))
    return latest_df.select(*key, "_latest.*")


def split_into_increments(
    changes: DataFrame, num_increments: int
) -> Iterator[DataFrame]:
    """Split changes into one or more ascending ``seq`` ranges of roughly equal size."""
    if num_increments < 1:
        raise ValueError(f"At least one increment is needed, not {num_increments}")
    seq, remaining_df = F.col("seq"), changes
    if num_increments > 1:
        quantiles = [i / num_increments for i in range(1, num_increments)]
        boundaries = changes.agg(F.percentile_approx(seq, quantiles)).first()[0]
        for boundary in sorted(set(boundaries or [])):
            yield remaining_df.where(seq <= boundary)
            remaining_df = changes.where(seq > boundary)
    yield remaining_df


def get_latest_unapplied_changes(
    changes: DataFrame, applied_changes: DataFrame, key: str
) -> DataFrame:
    """Return the latest change for each key, unless a later one has already been applied."""
    max_applied_df = (
        prefilter_by_batch_keys(changes, applied_changes, key)
        .groupBy(key)
        .agg(F.max("seq").alias("_applied_seq"))
    )
    latest_df = latest_per_key(changes, [key]).join(max_applied_df, key, "left")
    return latest_df.where(~is_true(F.col("seq") < F.col("_applied_seq"))).drop(
        "_applied_seq"
    )


def as_upserts(
    changes: DataFrame, key: str, value_columns: Iterable[str], prefix: str = ""
) -> DataFrame:
    """Convert changes, one per key, into upsert rows with ``last_seq`` and the ``DELETED`` flag."""
    return changes.select(
        F.col(key).alias("id"),
        *[F.col(prefix + name).alias(name) for name in value_columns],
        F.col("seq").alias("last_seq"),
        op_is(DELETE).alias(DELETED),
    )
