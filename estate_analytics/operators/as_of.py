"""As-of (point-in-time) join of events to facts by key, without a many-to-many join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import prefilter_by_batch_keys
from estate_analytics.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
)
from estate_analytics.sources.scratch import Materializer


def as_of(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    materialize: Materializer,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the facts with each event's key, up to and including its time.

    Facts with equal times are ordered by ``seq``, which the events must also have. Null keys and
    times never match. Both tables are unioned and sorted into one timeline, so the cost scales with
    the sum of their row counts rather than the product, and hot keys are split into slices.
    """
    relevant_facts = prefilter_by_batch_keys(
        events, facts.dropna(subset=[key, time_col]), key
    )
    input_cols = [agg.value.alias(f"_{name}") for name, agg in aggregates.items()]
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        relevant_facts.select(
            key, time_col, *{"seq"}.intersection(facts.columns), *input_cols
        ),
        allowMissingColumns=True,
    )
    running_aggs = {
        name: agg._replace(value=F.col(f"_{name}")) for name, agg in aggregates.items()
    }
    aggregated = with_running_aggregates(
        materialize(timeline), [key], [time_col, "_is_event", "seq"], **running_aggs
    )
    return aggregated.where("_is_event").select(*events.columns, *aggregates)
