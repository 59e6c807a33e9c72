"""Filter and enrich rows using the type, district, material and rating criterion lookups.

Lookup names are nullable and not unique, so they are always resolved with a join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import equals_if_given
from estate_analytics.operators.joins import broadcast_if_small


class LookupKind(NamedTuple):
    """The foreign key column and display name column for a kind of lookup."""

    key: str
    label: str


LOOKUP_KINDS = {
    "type": LookupKind("type_id", "type_name"),
    "district": LookupKind("district_id", "district"),
    "material": LookupKind("material_id", "material"),
    "criterion": LookupKind("parameter_id", "criterion"),
}


def get_lookup_names(
    lookups: DataFrame, kind: str, name: str | None = None
) -> DataFrame:
    """Return the ids and names for a lookup kind, optionally filtered by name."""
    key, label = LOOKUP_KINDS[kind]
    filtered_df = lookups.where(equals_if_given(kind=kind, name=name))
    return filtered_df.select(F.col("id").alias(key), F.col("name").alias(label))


def _join_lookup(
    df: DataFrame, lookups: DataFrame, kind: str, how: str, name: str | None = None
) -> DataFrame:
    names_df = broadcast_if_small(
        get_lookup_names(lookups, kind, name), bounded_by=lookups
    )
    return df.join(names_df, LOOKUP_KINDS[kind].key, how)


def filter_by_lookup_names(
    df: DataFrame, lookups: DataFrame, **names_by_kind: str | None
) -> DataFrame:
    """Keep rows that exactly match the given name for each lookup kind. None skips that filter."""
    for kind, name in names_by_kind.items():
        if name is not None:
            df = _join_lookup(df, lookups, kind, "left_semi", name)
    return df


def has_lookup_name(lookups: DataFrame, kind: str, name: str) -> Column:
    """Return the ``filter_by_lookup_names`` condition, for when non-matching rows are needed too."""
    key = LOOKUP_KINDS[kind].key
    lookup_ids = get_lookup_names(lookups, kind, name).select(key)
    return F.col(key).isin(broadcast_if_small(lookup_ids, bounded_by=lookups))


def filter_known_lookup(df: DataFrame, lookups: DataFrame, kind: str) -> DataFrame:
    """Keep rows that reference an existing lookup of the given kind, even if its name is null."""
    return _join_lookup(df, lookups, kind, "left_semi")


def with_lookup_names(
    df: DataFrame, lookups: DataFrame, *kinds: str, how: str = "inner"
) -> DataFrame:
    """Add a name column for each kind. Rows with an unknown id are dropped unless ``how="left"``."""
    for kind in kinds:
        df = _join_lookup(df, lookups, kind, how)
    return df
