"""Validate room area updates in sequence against each listing's area, and apply them.

An update can shrink or grow a room, so unlike with new rooms no verdict is known in advance. Spark
folds each listing's updates in order, tracking one area per room type. Listings with more than
``BLOCK`` updates are streamed through a sorted pass instead. The occupied area is recomputed for
every update, so that replacing a very large area leaves no floating-point error behind.

Rooms have no primary key. An updated room stores its original area in ``remeasured_from``, which
distinguishes it from other rooms of its type and allows the listing to be replayed when an update
arrives late.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import first_matching_label, is_true
from estate_analytics.functions.numeric import add_present
from estate_analytics.operators.integrity import room_range_violations
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.room_rules import BLOCK, MIN_EXCESS_AREA, excess_area
from estate_analytics.operators.screening import ACCEPTED, is_accepted
from estate_analytics.sources.scratch import Materializer

ROOM_TYPE_KEY = ["object_id", "room_type_id"]
ORIGINAL_AREA_COLUMN = "remeasured_from"


def get_affected_rooms(
    updates: DataFrame, rooms: DataFrame, rolled_back: DataFrame | None
) -> DataFrame:
    """Return the updated listings' rooms, restoring original areas for ``rolled_back`` listings."""
    if ORIGINAL_AREA_COLUMN not in rooms.columns:
        rooms = rooms.withColumn(
            ORIGINAL_AREA_COLUMN, F.lit(None).cast("struct<square: double>")
        )
    listings = updates.select("object_id", F.lit(False).alias("afresh"))
    if rolled_back is not None:
        listings = listings.union(rolled_back.select("object_id", F.lit(True)))
    listings = listings.groupBy("object_id").agg(F.max("afresh").alias("afresh"))
    affected = skew_join(
        prefilter_by_batch_keys(updates, rooms, "object_id"),
        listings,
        ["object_id"],
        "inner",
    )
    initial_square = F.coalesce(
        F.when(F.col("afresh"), F.col(ORIGINAL_AREA_COLUMN)), F.struct("square")
    )["square"]
    return affected.withColumn("square", initial_square).drop("afresh")


def validate_room_updates(
    updates: DataFrame, listings: DataFrame, rooms: DataFrame, keep: Materializer
) -> DataFrame:
    """Add ``old_square``, ``excess`` and ``verdict`` to deduplicated updates, in ``seq`` order."""
    areas = prefilter_by_batch_keys(
        updates, select_with_key(listings, "object_id", area="square"), "object_id"
    )
    targets = keep(_get_target_rooms(updates, rooms).join(areas, "object_id", "left"))
    joined = keep(skew_join(updates, targets, ROOM_TYPE_KEY))
    unmatched = joined.where(F.isnull("turns")).withColumn(
        "held", F.lit(None).cast("double")
    )
    evaluated = unmatched.unionByName(
        _fold_updates(joined.where(F.col("turns") <= BLOCK))
    )
    if not targets.where(F.col("turns") > BLOCK).isEmpty():
        evaluated = evaluated.unionByName(_follow(joined.where(F.col("turns") > BLOCK)))
    excess = excess_area(F.col("square") + F.col("held"), F.col("area"))
    rules = {
        "no_room": F.isnull("turns"),
        "over_capacity": excess > 0,
        "bad_room": room_range_violations()["square"],
    }
    verdict = first_matching_label(rules, ACCEPTED).alias("verdict")
    return evaluated.select(
        *updates.columns, "old_square", excess.try_cast("long").alias("excess"), verdict
    )


def apply_room_updates(rooms: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply the latest accepted area to each target room. Among duplicate rows, only one changes."""
    latest_square = F.max_by("square", "seq").alias("last_square")
    changed = _select_largest_rooms(rooms).join(
        validated.where(is_accepted()).groupBy(*ROOM_TYPE_KEY).agg(latest_square),
        ROOM_TYPE_KEY,
    )
    before = changed.select("room.*", "last_square")
    after = before.withColumns(
        {
            "square": F.col("last_square"),
            ORIGINAL_AREA_COLUMN: F.coalesce(ORIGINAL_AREA_COLUMN, F.struct("square")),
        }
    )
    return rooms.exceptAll(before.drop("last_square")).union(after.drop("last_square"))


def _select_largest_rooms(rooms: DataFrame) -> DataFrame:
    """Select the ``room`` that was originally the largest for each listing and room type."""
    sort_key = F.struct(
        F.col(ORIGINAL_AREA_COLUMN).isNotNull(),
        "square",
        F.struct(*rooms.columns).alias("room"),
    )
    return rooms.groupBy(*ROOM_TYPE_KEY).agg(F.max(sort_key)["room"].alias("room"))


def _get_target_rooms(updates: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each target room with its ``old_square`` and its listing's update count (``turns``).

    ``rest`` is the total area of the listing's other rooms that have not yet been targeted as of
    this room's first update.
    """
    update_stats = updates.groupBy(*ROOM_TYPE_KEY).agg(
        F.min("seq").alias("first"), F.count("*").alias("count")
    )
    largest = _select_largest_rooms(rooms).select(
        *ROOM_TYPE_KEY, F.col("room.square").alias("old_square")
    )
    targets = largest.join(update_stats, ROOM_TYPE_KEY)
    size_counts = rooms.groupBy(*ROOM_TYPE_KEY, "square").agg(
        F.count("*").alias("copies")
    )
    non_target_count = F.col("copies") - is_true(
        F.col("square") == F.col("old_square")
    ).cast("long")
    non_targets = skew_join(
        size_counts, targets, ROOM_TYPE_KEY, sample_from=rooms
    ).where(non_target_count > 0)
    totals = non_targets.groupBy("object_id").agg(
        F.sum(F.col("square") * non_target_count).alias("untouched")
    )
    listing_window = Window.partitionBy("object_id")
    later_targets_window = listing_window.orderBy(F.desc("first")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return targets.join(totals, "object_id", "left").select(
        *ROOM_TYPE_KEY,
        "old_square",
        add_present(
            F.col("untouched"), F.sum("old_square").over(later_targets_window)
        ).alias("rest"),
        F.sum("count").over(listing_window).alias("turns"),
    )


def _fold_updates(updates: DataFrame) -> DataFrame:
    """Set ``old_square`` and the occupied area (``held``) to their values before each update."""

    def apply_update(state: Column, update: Column) -> Column:
        target_room = F.get(
            F.filter(state.rooms, lambda room: room.kind == update.room_type_id), 0
        )
        other_rooms = F.filter(
            state.rooms, lambda room: room.kind != update.room_type_id
        )
        old_square = F.when(target_room.isNull(), update.old_square).otherwise(
            target_room.square
        )
        untracked_area = F.when(target_room.isNull(), update.rest).otherwise(state.rest)
        occupied_area = F.aggregate(
            F.array_append(other_rooms.square, old_square), untracked_area, add_present
        )
        is_rejected = (excess_area(update.square + occupied_area, update.area) > 0) | (
            update.square <= 0
        )
        new_square = F.when(is_rejected, old_square).otherwise(update.square)
        room = F.struct(update.room_type_id.alias("kind"), new_square.alias("square"))
        prior_values = F.struct(
            old_square.alias("old_square"), occupied_area.alias("held")
        )
        return F.struct(
            F.array_append(other_rooms, room).alias("rooms"),
            untracked_area.alias("rest"),
            F.array_append(state.found, prior_values).alias("found"),
        )

    initial_state = F.struct(
        F.array().cast("array<struct<kind: long, square: double>>").alias("rooms"),
        F.lit(None).cast("double").alias("rest"),
        F.array()
        .cast("array<struct<old_square: double, held: double>>")
        .alias("found"),
    )
    sorted_updates = F.sort_array(
        F.collect_list(F.struct("seq", *updates.drop("seq").columns))
    )
    blocks = updates.groupBy("object_id").agg(sorted_updates.alias("update"))
    folded = blocks.withColumn(
        "found", F.aggregate("update", initial_state, apply_update)["found"]
    )
    exploded = folded.select(F.inline(F.arrays_zip("update", "found")))
    return exploded.withColumn(
        "update", F.col("update").dropFields("old_square")
    ).select("update.*", "found.*")


def _follow(updates: DataFrame) -> DataFrame:
    """Run the ``_fold_updates`` logic in a sorted pass, for listings with too many updates to collect."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_columns = (*ROOM_TYPE_KEY, "square", "area", "old_square", "rest")
        current_id = None
        for batch in batches:
            prior_values = []
            rows = zip(*batch.select(input_columns).to_pydict().values())
            for (
                object_id,
                room_type_id,
                square,
                area,
                stored_square,
                initial_untracked_area,
            ) in rows:
                if object_id != current_id:
                    current_id, square_by_type = object_id, {}
                if room_type_id not in square_by_type:
                    square_by_type[room_type_id], untracked_area = (
                        stored_square,
                        initial_untracked_area,
                    )
                non_null_areas = [
                    x
                    for x in (untracked_area, *square_by_type.values())
                    if x is not None
                ]
                occupied_area = sum(non_null_areas) if non_null_areas else None
                prior_values.append((square_by_type[room_type_id], occupied_area))
                fits = (
                    None in (square, occupied_area, area)
                    or square + occupied_area - area < MIN_EXCESS_AREA
                )
                if fits and not (square is not None and square <= 0):
                    square_by_type[room_type_id] = square
            columns = dict(zip(batch.column_names, batch.columns))
            columns["old_square"], columns["held"] = zip(*prior_values)
            yield pa.record_batch(columns, schema=batch.schema)

    padded_updates = updates.withColumn("held", F.lit(None).cast("double"))
    sorted_updates = padded_updates.repartition("object_id").sortWithinPartitions(
        "object_id", "seq"
    )
    return sorted_updates.mapInArrow(process_batches, padded_updates.schema)
