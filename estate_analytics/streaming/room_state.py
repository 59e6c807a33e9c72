"""Track each listing's allocated area in keyed state, so in-order requests need no table lookup.

The state holds four values per listing, regardless of request volume. Requests are processed from
state as long as they arrive in ``seq`` order. A late or duplicate request, or an oversized batch,
makes the listing fall back to the stored ledger, which can revalidate any request and distributes a
hot key across many tasks.

The stored tables remain the source of truth: state is reinitialized from them on every stream
start. This resets listings that fell back to the ledger, picks up changes made by other jobs, and
ensures that a redelivered batch is detected as a duplicate.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from math import isnan, nan

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType

from estate_analytics.functions.conditions import any_of, is_true
from estate_analytics.operators.integrity import room_range_violations
from estate_analytics.operators.joins import find_hot_keys, select_with_key
from estate_analytics.operators.room_rules import MIN_EXCESS_AREA
from estate_analytics.operators.summaries import room_totals
from estate_analytics.sources.schemas import DOUBLE, build_schema
from estate_analytics.sources.tables import Tables

# Maximum requests per listing that a task sorts in one batch. Above this, the ledger is used.
MAX_REQUESTS_HELD = 10_000
STATE_SCHEMA = "run string, last_seq long, held double, handed_over boolean"
# Requests pass through pandas as a single JSON column. Groups are small, so each extra column or
# DataFrame operation would cost more than the validation, and integers could be coerced to floats.
OUTPUT_SCHEMA = "line string"
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}

PandasBatches = Iterator[pd.DataFrame]


def build_initial_states(tables: Tables, ledger_df: DataFrame) -> DataFrame:
    """Return each listing's ``area``, ``room_area`` and the ``last_seq`` recorded in the ledger."""
    last_seq_df = ledger_df.groupBy("object_id").agg(F.max("seq").alias("last_seq"))
    areas_df = select_with_key(tables.listings, "object_id", area="square").withColumn(
        "known", F.lit(True)
    )
    allocated_df = areas_df.join(room_totals(tables.listing_rooms), "object_id", "left")
    return allocated_df.join(last_seq_df, "object_id", "left")


def process_requests_in_order(
    requests_df: DataFrame, initial_state_df: DataFrame, sample: DataFrame
) -> DataFrame:
    """Return a stream of all requests, with ``area`` and prior ``room_area`` for ``settled`` ones.

    Listings that are hot keys in ``sample`` bypass the stateful operator and its shuffle.
    """
    is_hot_key = find_hot_keys(sample, ["object_id"])
    bypasses_state = F.isnull("object_id") | F.lit(
        False if is_hot_key is None else is_hot_key
    )
    has_nan = any_of(map(F.isnan, ("square", "area", "room_area")))
    needs_fallback = is_true(
        F.isnull("known") | has_nan | (F.col("seq") <= F.col("last_seq"))
    )
    enriched_df = (
        requests_df.where(~bypasses_state)
        .join(initial_state_df, "object_id", "left")
        .select(
            F.struct(*requests_df.columns).alias("request"),
            F.when(
                ~is_true(any_of(room_range_violations().values())), F.col("square")
            ).alias("claim"),
            "area",
            "room_area",
            needs_fallback.alias("is_hard"),
        )
    )
    json_col = F.to_json(F.struct(*enriched_df.columns), LOSSLESS_JSON_OPTIONS).alias(
        "line"
    )
    serialized_df = enriched_df.select("request.object_id", json_col)
    processed_df = serialized_df.groupBy("object_id").applyInPandasWithState(
        _make_state_update_fn(uuid.uuid4().hex),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    result_schema = build_schema(
        sent=enriched_df.schema, held=DOUBLE, settled=BooleanType()
    )
    parsed_col = F.from_json(
        "line", result_schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    results_df = processed_df.select(F.inline(F.array(parsed_col))).select(
        "sent.request.*", "sent.area", F.col("held").alias("room_area"), "settled"
    )
    bypassed_df = requests_df.where(bypasses_state).withColumn("settled", F.lit(False))
    return results_df.unionByName(bypassed_df, allowMissingColumns=True)


def _make_state_update_fn(
    run: str,
) -> Callable[[tuple, PandasBatches, GroupState], PandasBatches]:
    """Build the per-listing state update function. Missing areas are NaN, so comparisons fail."""
    columns = pd.Index(["line"])

    def serialize_result(
        line: str, allocated_area: float = nan, settled: bool = False
    ) -> str:
        allocated_json = json.dumps(None if isnan(allocated_area) else allocated_area)
        return (
            f'{{"sent":{line},"held":{allocated_json},"settled":{json.dumps(settled)}}}'
        )

    def to_pandas(results: Iterable[str]) -> pd.DataFrame:
        return pd.DataFrame(
            np.array(list(results), object), columns=columns, dtype=object
        )

    def update_state(
        key: tuple, pdf_iter: PandasBatches, state: GroupState
    ) -> PandasBatches:
        batches = (pdf["line"].tolist() for pdf in pdf_iter)
        lines = next(batches)
        while (
            len(lines) <= MAX_REQUESTS_HELD
            and (next_lines := next(batches, None)) is not None
        ):
            lines += next_lines
        rows = [json.loads(line) for line in lines]
        rows_by_seq = {
            row["request"]["seq"]: (row, line) for row, line in zip(rows, lines)
        }
        allocated_area = float(rows[0].get("room_area", nan))
        use_ledger = False
        if state.exists and state.get[0] == run:
            _, last_seq, allocated_area, use_ledger = state.get
            use_ledger = use_ledger or min(rows_by_seq) <= last_seq
        if (
            use_ledger
            or len(rows) > MAX_REQUESTS_HELD
            or any(row["is_hard"] for row in rows)
        ):
            state.update((run, None, None, True))
            for batch in chain([lines], batches):
                yield to_pandas(map(serialize_result, batch))
            return
        results = []
        for _, (row, line) in sorted(rows_by_seq.items()):
            results.append(serialize_result(line, allocated_area, settled=True))
            requested_area = float(row.get("claim", nan))
            listing_area = float(row.get("area", nan))
            if not (
                isnan(requested_area)
                or requested_area + allocated_area - listing_area >= MIN_EXCESS_AREA
            ):
                allocated_area = (
                    requested_area
                    if isnan(allocated_area)
                    else allocated_area + requested_area
                )
        state.update((run, max(rows_by_seq), allocated_area, False))
        yield to_pandas(results)

    return update_state
