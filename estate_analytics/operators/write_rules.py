"""Apply the change feeds' business rules to bulk writes of sales, rooms and realtors.

The rules only see rows that passed the key and row checks in ``constraints``, and can only add
rejections. A row rejected by a rule has therefore still consumed its id within its statement.
Other tables have no rules and pass through unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import any_of, first_matching_label
from estate_analytics.functions.people import NAME_PARTS, name_is_valid
from estate_analytics.operators import deal_rules, room_rules
from estate_analytics.operators.bonuses import is_absurd
from estate_analytics.operators.constraints import APPLIED, OLD_ROW, StatementResult
from estate_analytics.operators.feeds import INSERT, op_is
from estate_analytics.operators.joins import (
    skew_join,
    broadcast_if_few_rows,
    prefilter_by_batch_keys,
    join_listings,
)
from estate_analytics.operators.ordering import number_rows
from estate_analytics.operators.screening import is_accepted, split_by_verdict
from estate_analytics.operators.summaries import room_totals
from estate_analytics.sources.schemas import (
    DEAL_VALUE_COLUMNS,
    ROOM_VALUE_COLUMNS,
    SCHEMAS,
)
from estate_analytics.sources.scratch import Materializer, ScratchDir
from estate_analytics.sources.tables import Tables

TABLES_WITH_RULES = ("realtors", "listing_rooms", "deals")


def apply_insert_rules(
    tables: Tables,
    table: str,
    result: StatementResult,
    order_by: Sequence[str],
    scratch: ScratchDir,
) -> StatementResult:
    """Validate the rows of a ``checked_insert`` as if a feed delivered them in ``order_by`` order.

    A sale can be rejected as ``already_sold``, ``incomplete``, ``low_rated`` or ``absurd_price``, a
    room as ``over_capacity``, and a realtor as ``bad_name``. A rejected sale leaves its listing on
    the market and a rejected room uses no area. Ordering ties are broken by the rows' values.
    """
    if table not in TABLES_WITH_RULES:
        return result
    passed, rejected = result.screened()
    rows = _add_missing_columns(passed, table)
    if table == "realtors":
        validated = _apply_rejection_rules(rows, {"bad_name": ~name_is_valid()})
    else:
        sort_cols = list(dict.fromkeys([*order_by, *passed.columns]))
        numbered = scratch.keep(number_rows(rows, sort_cols, "_turn"))
        validate = _validate_new_sales if table == "deals" else _validate_new_rooms
        verdicts = validate(numbered.withColumn("seq", F.col("_turn")), tables, scratch)
        rejections = verdicts.where(~is_accepted()).select(
            F.col("seq").alias("_turn"), "verdict"
        )
        validated = (
            numbered.drop("verdict")
            .join(rejections, "_turn", "left")
            .fillna(APPLIED, "verdict")
        )
    all_verdicts = scratch.keep(rejected.union(validated.select(*rejected.columns)))
    return StatementResult(
        result.kept,
        split_by_verdict(all_verdicts, APPLIED).accepted.drop("verdict"),
        all_verdicts,
    )


def apply_update_rules(
    tables: Tables, table: str, result: StatementResult, materialize: Materializer
) -> StatementResult:
    """Validate the rows of a ``checked_update``. A rejected row keeps all its old values.

    An updated sale must be complete and have a plausible price. Updates are unordered, so a
    listing's rooms are validated together: if their total would exceed its area, every room that
    grows or moves in is rejected as ``over_capacity``, and the rest are updated. A room that moves
    out frees no area within the statement, since its move may be rejected.
    """
    passed, rejected = split_by_verdict(result.judged, APPLIED)
    if table == "deals":
        incomplete = any_of(map(F.isnull, DEAL_VALUE_COLUMNS))
        validated = _apply_rejection_rules(
            passed, {"incomplete": incomplete, "absurd_price": is_absurd("cost")}
        )
    elif table == "listing_rooms":
        validated = _validate_changed_rooms(passed, result.kept, tables.listings)
    else:
        return result
    validated = materialize(validated.select(*rejected.columns))
    applied, newly_rejected = split_by_verdict(validated, APPLIED)
    unchanged = result.kept.union(newly_rejected.select(f"{OLD_ROW}.*"))
    return StatementResult(
        unchanged, applied.select(*result.written.columns), rejected.union(validated)
    )


def apply_reload_rules(
    get_reloaded_table: Callable[[str], DataFrame],
    table: str,
    checked_changes: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Validate captured changes against the tables as they would be after the reload.

    A new realtor can be rejected as ``bad_name``. A sale is ``incomplete`` if a value is missing on
    insert or is set to null, and a new sale can be ``low_rated``; resales cannot be detected, since
    an export includes its own statuses. Rooms have no key, so an area change appears as a delete
    and an insert. All changes to a listing's rooms are therefore rejected as ``over_capacity`` if
    they add net area and leave the listing over capacity.
    """
    if table not in TABLES_WITH_RULES:
        return checked_changes
    changes = _add_missing_columns(
        _add_missing_columns(checked_changes, table, "old_"), table, "new_"
    )
    if table == "realtors":
        enriched = changes.withColumns(
            {part: F.col(f"new_{part}") for part in NAME_PARTS}
        )
        rules = {"bad_name": op_is(INSERT) & ~name_is_valid()}
    elif table == "deals":
        keyed_changes = deal_rules.with_object_id(changes)
        low_rated = deal_rules.find_low_rated_listings(get_reloaded_table("ratings"))
        enriched = skew_join(keyed_changes, low_rated, ["object_id"])
        missing_value_checks = (
            F.isnull(f"new_{name}")
            & (op_is(INSERT) | F.array_contains("changed", name))
            for name in DEAL_VALUE_COLUMNS
        )
        rules = {
            "incomplete": any_of(missing_value_checks),
            "low_rated": op_is(INSERT) & F.col("low_rated"),
        }
    else:
        keyed_changes = deal_rules.with_object_id(changes)
        area_delta = (F.zeroifnull("new_square") - F.zeroifnull("old_square")) * F.col(
            "copies"
        )
        applied = split_by_verdict(keyed_changes, APPLIED).accepted
        area_increases = (
            applied.groupBy("object_id")
            .agg(F.sum(area_delta).alias("gain"))
            .where("gain > 0")
        )
        over_capacity = _find_over_capacity_listings(
            area_increases,
            get_reloaded_table("listing_rooms"),
            get_reloaded_table("listings"),
        )
        enriched = skew_join(keyed_changes, over_capacity, ["object_id"])
        rules = {"over_capacity": F.col("_overfull")}
    return materialize(
        _apply_rejection_rules(enriched, rules).select(*checked_changes.columns)
    )


def _add_missing_columns(df: DataFrame, table: str, prefix: str = "") -> DataFrame:
    null_columns = {
        prefix + field.name: F.lit(None).cast(field.dataType)
        for field in SCHEMAS[table]
    }
    return df.withColumns(
        {name: null_columns[name] for name in null_columns if name not in df.columns}
    )


def _apply_rejection_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set each row's verdict to the first rule it violates, unless it is already rejected."""
    first_violation = F.when(F.col("verdict") == APPLIED, first_matching_label(rules))
    return df.withColumn("verdict", F.coalesce(first_violation, "verdict"))


def _validate_new_sales(
    sales: DataFrame, tables: Tables, scratch: ScratchDir
) -> DataFrame:
    changes = sales.select(
        "seq",
        F.lit(INSERT).alias("op"),
        F.lit(None).cast("long").alias("old_object_id"),
        *[F.col(name).alias(f"new_{name}") for name in DEAL_VALUE_COLUMNS],
    )
    rejection_reason = F.coalesce(
        "objection", F.when(is_absurd("new_cost"), "absurd_price")
    )
    enriched = deal_rules.with_validation_context(changes, tables).withColumn(
        "objection", rejection_reason
    )
    return deal_rules.validate_deal_changes(scratch.keep(enriched))


def _validate_new_rooms(
    rooms: DataFrame, tables: Tables, scratch: ScratchDir
) -> DataFrame:
    requests = rooms.select("seq", *ROOM_VALUE_COLUMNS)
    enriched = room_rules.with_capacity(requests, tables.listings, tables.listing_rooms)
    return room_rules.validate_room_requests(scratch.keep(enriched), scratch)


def _validate_changed_rooms(
    changed_rooms: DataFrame, unchanged_rooms: DataFrame, listings: DataFrame
) -> DataFrame:
    """Reject rooms that grow or move in if their listing would end up over capacity.

    Totals are recomputed from scratch, so replacing a very large area leaves no rounding error.
    """
    old_row = F.col(OLD_ROW)
    area_cols = ["object_id", "square"]
    is_moved = ~F.col("object_id").eqNullSafe(old_row["object_id"])
    adds_area = F.col("square") > F.zeroifnull(F.when(~is_moved, old_row["square"]))
    moved_out_areas = changed_rooms.where(is_moved).select(
        *[old_row[name] for name in area_cols]
    )
    unchanged_areas = prefilter_by_batch_keys(
        changed_rooms, unchanged_rooms, "object_id"
    ).select(*area_cols)
    occupied_areas = (
        changed_rooms.select(*area_cols).union(moved_out_areas).union(unchanged_areas)
    )
    over_capacity = _find_over_capacity_listings(
        changed_rooms.where(adds_area).select("object_id").distinct(),
        occupied_areas,
        listings,
    )
    flagged = skew_join(changed_rooms, over_capacity, ["object_id"])
    return _apply_rejection_rules(
        flagged, {"over_capacity": adds_area & F.col("_overfull")}
    )


def _find_over_capacity_listings(
    candidates: DataFrame, rooms: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the candidate listings whose rooms exceed their area, flagged ``_overfull``.

    ``candidates`` holds distinct ``object_id`` values.
    """
    totals = room_totals(rooms).join(candidates, "object_id", "left_semi")
    excess = room_rules.excess_area(F.col("room_area"), F.col("area"))
    over_capacity = join_listings(totals, listings, area="square").where(excess > 0)
    return broadcast_if_few_rows(
        over_capacity.select("object_id", F.lit(True).alias("_overfull"))
    )
