"""Streaming jobs for business rules whose outcome depends on earlier rows.

These jobs accept arbitrarily late data, so none uses a watermark. Each keeps a small state per key
and a stored ledger of validated rows. A late row triggers revalidation of only the later rows with
the same key, so the final tables match those produced by in-order processing.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.jobs import effects
from estate_analytics.jobs.backlog import Ledger, restated
from estate_analytics.operators import bonuses, room_rules, sale_checks
from estate_analytics.operators.feeds import filter_row_changes
from estate_analytics.operators.joins import join_listings
from estate_analytics.operators.screening import is_accepted, split_by_verdict
from estate_analytics.operators.summaries import room_totals
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, WriteOperation
from estate_analytics.sources.warehouse import Warehouse
from estate_analytics.streaming import room_state
from estate_analytics.streaming.runner import (
    AVAILABLE_NOW,
    FolderPath,
    StreamRunner,
    TriggerConfig,
)


def stream_sale_rules(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the resale, rating and bonus rules to incoming sales, correcting for late arrivals.

    Returns each change's verdict and the realtor's balance immediately after it. A late change can
    alter the verdicts for its listing, and in turn the balances of several realtors. That state
    spans two keys, so it is kept in the stored listings and balances tables.
    """

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        ledger = Ledger(warehouse, "sale_verdicts", "object_id", scratch)
        new_changes_df = scratch.keep(warehouse.not_yet_in(ledger.name, batch_df))
        validated_df, previous_df = effects.judge_sales(
            warehouse, ledger, new_changes_df, scratch
        )
        accepted_df, rejected_df = split_by_verdict(
            validated_df.select(*batch_df.columns, "verdict")
        )
        return warehouse.prepared(
            partial(effects.status_writes, warehouse, accepted_df),
            partial(
                effects.running_bonus_writes,
                warehouse,
                validated_df,
                previous_df,
                scratch,
            ),
            partial(restated, "rejected_sales", rejected_df, previous_df),
            partial(restated, ledger.name, validated_df, previous_df),
        )

    runner = StreamRunner(spark, source, target, pace)
    changes_df = filter_row_changes(runner.read("deal_changes"))
    output_tables = runner.run("sale_rules", changes_df, build_writes)
    verdicts_df = output_tables.table("sale_verdicts").withColumn(
        "realtor_id", bonuses.payee()
    )
    balances_df = output_tables.table(effects.RUNNING_LEDGER).select("seq", "bonus")
    return verdicts_df.select("seq", "verdict", "realtor_id").join(
        balances_df, "seq", "left"
    )


def stream_room_capacity(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Add requested rooms to listings while capacity allows, correcting for late requests.

    Returns one row per listing that has received a request, with accepted and refused counts and
    its total room area. The ledger is shared with ``admit_room_requests``, so the two jobs can be
    run alternately.
    """

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        ledger = Ledger(warehouse, effects.ROOM_LEDGER, "object_id", scratch)
        incoming_df = scratch.keep(batch_df)
        previous_df = None
        settled_df = incoming_df.where("settled").withColumnRenamed("settled", "known")
        validated_df = room_rules.with_capacity_verdict(settled_df)
        fallback_df = incoming_df.where("NOT settled").select(
            *SCHEMAS["room_requests"].names
        )
        if not fallback_df.isEmpty():
            new_requests_df = scratch.keep(
                warehouse.not_yet_in(ledger.name, fallback_df)
            )
            fallback_verdicts_df, previous_df = effects.judge_rooms(
                warehouse, ledger, new_requests_df, scratch
            )
            validated_df = fallback_verdicts_df.unionByName(validated_df)
        return effects.room_writes_with_ledger(validated_df, previous_df, strict=False)

    runner = StreamRunner(spark, source, target, pace)
    requests_df = runner.read("room_requests")
    initial_tables = runner.tables_now()
    with ScratchDir(spark) as scratch:
        ledger_df = initial_tables.stored_or_empty(
            effects.ROOM_LEDGER, requests_df.schema
        )
        initial_state_df = scratch.keep(
            room_state.build_initial_states(initial_tables, ledger_df)
        )
        processed_df = room_state.process_requests_in_order(
            requests_df, initial_state_df, initial_tables.room_requests
        )
        output_tables = runner.run("room_capacity", processed_df, build_writes)
    counts_df = (
        output_tables.table(effects.ROOM_LEDGER)
        .groupBy("object_id")
        .agg(
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("refused"),
            F.min(F.when(~is_accepted(), F.col("seq"))).alias("first_refused_seq"),
        )
    )
    allocated_df = room_totals(output_tables.listing_rooms).withColumnRenamed(
        "room_area", "held_area"
    )
    return join_listings(counts_df, output_tables.listings).join(
        allocated_df, "object_id", "left"
    )


def stream_sales_as_of(
    spark: SparkSession,
    source: FolderPath,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Check each incoming sale against the asking price and ratings as of the time of sale.

    Sales, listing changes and ratings are three streams. Each batch joins its sales to all offers
    and ratings so far, and its offers and ratings to all earlier sales. A native stream-stream join
    would pair a sale with every earlier row for its listing and drop rows behind the watermark.
    """
    table = "checked_sales"
    input_names = ("deal_changes", "listing_changes", "ratings")

    def build_writes(
        batch_df: DataFrame, warehouse: Warehouse, scratch: ScratchDir
    ) -> list[WriteOperation]:
        incoming_df = scratch.keep(batch_df)
        deals_df, listings_df, ratings_df = (
            incoming_df.dropna(subset=n).select(f"{n}.*") for n in input_names
        )
        sales_df = warehouse.not_yet_in(table, sale_checks.extract_sales(deals_df))
        previous_df = None
        increments = {
            "listing_offers": sale_checks.extract_offers(listings_df),
            "daily_lowest_rates": scratch.keep(
                sale_checks.get_daily_min_ratings(ratings_df)
            ),
        }
        if table in warehouse.folder:
            recheck_df = sale_checks.find_sales_to_recheck(
                warehouse.table(table), *increments.values(), scratch.keep
            )
            previous_df = scratch.keep(recheck_df.select(*sales_df.columns))
            sales_df = sales_df.unionByName(previous_df)
        history_dfs = [
            warehouse.stored_or_empty(n, df.schema).union(df)
            for n, df in increments.items()
        ]
        checked_df = sale_checks.check_sales(
            scratch.keep(sales_df),
            *history_dfs,
            warehouse.inputs.listings,
            scratch.keep,
        )
        return [
            *map(Append, increments, increments.values()),
            *restated(table, checked_df, previous_df),
        ]

    def read_as_struct(name: str) -> DataFrame:
        df = runner.read(name).drop("actor", "address", "description")
        return df.select(F.struct(*df.columns).alias(name))

    runner = StreamRunner(spark, source, target, pace)
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_as_struct, input_names),
    )
    return (
        runner.run("sales_as_of", combined_df, build_writes)
        .table(table)
        .select(
            "seq",
            "object_id",
            "asking_price",
            "price_warning",
            "lowest_rate",
            "low_rated",
        )
    )
