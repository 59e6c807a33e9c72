"""Validate new-room requests in sequence against each listing's area.

A rejected room uses no area, so a running sum of the requests is not enough: each verdict depends
on the previous ones. The number of requests per listing is unbounded, so they cannot be collected
and looped over either. Occupied area only grows, so a request that does not fit now never will and
is filtered out early. The rest go through three exact stages, each run once:

1. Each listing's first ``BLOCK`` requests are evaluated in order. This covers nearly all listings.
2. Remaining requests that precede the first overflow are admitted in bulk, in parallel.
3. Requests that still fit the remaining area are streamed through one sorted pass, whose only state
   is the occupied area.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of, first_matching_label, is_true
from estate_analytics.functions.numeric import add_present, round_float_error
from estate_analytics.operators.feeds import deduplicate_changes
from estate_analytics.operators.integrity import room_range_violations
from estate_analytics.operators.joins import (
    skew_join,
    select_with_key,
    prefilter_by_batch_keys,
)
from estate_analytics.operators.ordering import sum_before, with_running_aggregates
from estate_analytics.operators.screening import ACCEPTED
from estate_analytics.operators.summaries import room_totals
from estate_analytics.sources.scratch import ScratchDir

BLOCK = 256
# The smallest excess that ``excess_area`` rounds up to one square metre.
MIN_EXCESS_AREA = 0.5000005


def with_capacity(
    requests: DataFrame, listings: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the listing's ``area``, stored ``room_area`` and ``known`` flag."""
    capacities = (
        prefilter_by_batch_keys(
            requests, select_with_key(listings, "object_id", area="square"), "object_id"
        )
        .withColumn("known", F.lit(True))
        .join(
            room_totals(prefilter_by_batch_keys(requests, rooms, "object_id")),
            "object_id",
            "left",
        )
    )
    return deduplicate_changes(skew_join(requests, capacities, ["object_id"]))


def validate_room_requests(requests: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Validate the requests returned by ``with_capacity``.

    ``room_area`` is updated to the area occupied just before each request. ``excess`` is the number
    of whole square metres by which the room would exceed the listing's area at that point. It is
    null if the listing has no rooms yet or no area, in which case the room fits.
    """
    has_required_fields = F.isnotnull("object_id") & F.isnotnull("square")
    is_candidate = (
        has_required_fields & first_matching_label(_rejection_rules()).isNull()
    )
    candidates = requests.where(is_candidate).select(
        "object_id", "seq", "square", "area", F.col("room_area").alias("held")
    )
    admitted = reduce(DataFrame.unionByName, _admit_requests(candidates, scratch))

    # Each admitted area sorts directly after its request, so it only counts towards later requests.
    admitted_areas = admitted.withColumnRenamed("square", "admitted_area")
    timeline = requests.unionByName(admitted_areas, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        timeline.withColumn("is_area", F.col("admitted_area").isNotNull()),
        ["object_id"],
        ["seq", "is_area"],
        added=sum_before(F.col("admitted_area")),
    )
    occupied_area = add_present(F.col("room_area"), F.col("added"))
    updated_requests = running_totals.where(~F.col("is_area")).withColumn(
        "room_area", occupied_area
    )
    return with_capacity_verdict(updated_requests.select(*requests.columns))


def with_capacity_verdict(requests: DataFrame) -> DataFrame:
    """Add ``excess`` and ``verdict``, given the ``room_area`` occupied before each request."""
    excess = excess_area(F.col("square") + F.col("room_area"), F.col("area"))
    verdict = first_matching_label(
        {"over_capacity": excess > 0, **_rejection_rules()}, ACCEPTED
    )
    return requests.withColumns({"excess": excess.try_cast("long"), "verdict": verdict})


def excess_area(rooms: Column, area: Column) -> Column:
    """Return how far the room total exceeds ``area``, in whole square metres (half to even)."""
    return F.rint(round_float_error(rooms - area, 6))


def _rejection_rules() -> dict[str, Column]:
    return {
        "bad_room": any_of(room_range_violations().values()),
        "unknown_listing": F.isnotnull("object_id") & ~is_true(F.col("known")),
    }


def _fits_capacity(square: Column, held: Column, area: Column) -> Column:
    return ~is_true(excess_area(square + held, area) > 0)


def _admit_requests(pending: DataFrame, scratch: ScratchDir) -> Iterator[DataFrame]:
    """Yield the ``object_id``, ``seq`` and ``square`` of the requests admitted at each stage."""
    fits = _fits_capacity(F.col("square"), F.col("held"), F.col("area"))
    blocks = scratch.keep(_admit_first_block(pending.where(fits)))
    yield blocks.select("object_id", F.inline("admitted")).drop("area")
    full_blocks = blocks.where(F.col("tried") == BLOCK)
    if full_blocks.isEmpty():
        return

    remaining = scratch.keep(_get_remaining_requests(pending, full_blocks).where(fits))
    running_totals = with_running_aggregates(
        remaining, ["object_id"], ["seq"], added=sum_before(F.col("square"))
    )
    first_overflows = scratch.keep(
        running_totals.withColumn("held", add_present(F.col("held"), F.col("added")))
        .where(~fits)
        .groupBy("object_id")
        .agg(F.min("seq").alias("settled_seq"), F.min_by("held", "seq").alias("held"))
    )
    joined = skew_join(remaining, first_overflows.drop("held"), ["object_id"])
    before_overflow = joined.where(~is_true(F.col("seq") >= F.col("settled_seq")))
    yield before_overflow.select("object_id", "seq", "square")
    if not first_overflows.isEmpty():
        yield scratch.keep(
            _admit_sequentially(
                _get_remaining_requests(remaining, first_overflows).where(fits)
            )
        )


def _admit_sequentially(pending: DataFrame) -> DataFrame:
    """Return the requests admitted in one sorted pass. Requires a non-null ``held`` area."""

    def filter_admitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = occupied_area = None
        for batch in batches:
            mask = []
            for object_id, _, square, area, initial_occupied in zip(
                *batch.to_pydict().values()
            ):
                if object_id != current_id:
                    current_id = object_id
                    occupied_area = initial_occupied
                mask.append(
                    area is None or square + occupied_area - area < MIN_EXCESS_AREA
                )
                occupied_area += square if mask[-1] else 0
            yield batch.filter(mask)

    requests = pending.select("object_id", "seq", "square", "area", "held")
    sorted_requests = requests.repartition("object_id").sortWithinPartitions(
        "object_id", "seq"
    )
    return sorted_requests.mapInArrow(filter_admitted, requests.schema).drop(
        "area", "held"
    )


def _admit_first_block(pending: DataFrame) -> DataFrame:
    """Evaluate the first ``BLOCK`` requests of each listing.

    Returns one row per listing with its progress (``tried``, ``settled_seq``), the ``admitted``
    requests and the occupied area (``held``).
    """
    row_number = F.row_number().over(Window.partitionBy("object_id").orderBy("seq"))
    # Spark applies this rank limit within each task before the shuffle.
    blocks = (
        pending.withColumn("turn", row_number)
        .where(F.col("turn") <= BLOCK)
        .groupBy("object_id")
        .agg(
            F.count("*").alias("tried"),
            F.max("seq").alias("settled_seq"),
            F.max("held").alias("held"),
            F.sort_array(F.collect_list(F.struct("seq", "square", "area"))).alias(
                "block"
            ),
        )
    )

    def admit_if_fits(state: Column, request: Column) -> Column:
        next_state = F.struct(
            add_present(state["held"], request["square"]).alias("held"),
            F.concat(state["admitted"], F.array(request)).alias("admitted"),
        )
        fits = _fits_capacity(request["square"], state["held"], request["area"])
        return F.when(fits, next_state).otherwise(state)

    initial_state = F.struct("held", F.slice("block", 1, 0).alias("admitted"))
    folded = blocks.withColumn(
        "outcome", F.aggregate("block", initial_state, admit_if_fits)
    )
    return folded.select("object_id", "tried", "settled_seq", "outcome.*")


def _get_remaining_requests(pending: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the requests after each listing's ``settled_seq``, with ``held`` as of that point."""
    offsets = progress.select("object_id", "settled_seq", "held")
    joined = skew_join(pending.drop("held"), offsets, ["object_id"], "inner")
    return joined.where(F.col("seq") > F.col("settled_seq")).drop("settled_seq")
