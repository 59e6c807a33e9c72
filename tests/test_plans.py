"""Test physical plans for scalability problems."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from estate_analytics.catalog import JOB_MODULES, QUERIES, REPORT_MODULES
from estate_analytics.operators import joins
from estate_analytics.operators.deal_rules import sync_listing_status
from estate_analytics.sources.schemas import conform_schema
from estate_analytics.sources.snapshots import Replace, SnapshotStore, Upsert
from estate_analytics.sources.tables import open_tables
from tests.compare import assert_matches_sql
from tests.tables import make_deal_insert

REPORT_NAMES = [
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) in REPORT_MODULES
]
JOB_NAMES = [
    name for name, query in QUERIES.items() if inspect.getmodule(query) in JOB_MODULES
]


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


def get_plan_string(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_is_scalable(plan):
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, awkward, name
):
    assert_plan_is_scalable(get_plan_string(QUERIES[name](spark, awkward)))


def test_job_write_plans_are_scalable(spark, awkward, monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_plan_is_scalable(get_plan_string(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: QUERIES[name](spark, awkward), JOB_NAMES))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_plan_string(QUERIES["min_flat_sale"](spark, awkward))
    assert "GreaterThanOrEqual(date,2017-10-21), LessThan(date,2017-10-25)" in plan
    assert "ReadSchema: struct<id:bigint,type_id:bigint>" in plan


def test_below_district_unit_price_shuffles_only_aggregates(spark, awkward):
    plan = get_plan_string(QUERIES["below_district_unit_price"](spark, awkward))
    assert re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan) == [
        "HashAggregate"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "below_district_unit_price",
        "unit_price_vs_district",
        "load_listing_files",
    ],
)
def test_no_broadcast_above_size_limits(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = QUERIES[name](spark, awkward)
    assert "Broadcast" not in get_plan_string(result_df)
    assert_matches_sql(result_df, QUERIES[name], awkward)


def test_small_batch_shuffles_only_matching_listings_after_large_upsert(
    spark, source, target, batches_are_small
):
    store = SnapshotStore(spark, target)
    listings_df = conform_schema(spark.range(50_000), "listings")
    store.publish(
        Replace("listings", listings_df),
        Upsert("listings", listings_df.where("id % 2 = 0")),
    )
    batch_df = open_tables(
        spark, source(deal_changes=[make_deal_insert(1, 1), make_deal_insert(2, 2)])
    ).deal_changes

    updated_df = sync_listing_status(store.read("listings"), batch_df, newer_only=True)

    assert len(updated_df.collect()) == 2
    plan = spark._jvm.PythonSQLUtils.explainString(
        updated_df._jdf.queryExecution(), "formatted"
    )
    assert set(re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)) == {"2"}


def test_small_batch_prefilters_large_table_without_shuffle(spark):
    filtered_df = joins.prefilter_by_batch_keys(
        spark.range(3), spark.range(10_000_000), "id"
    )
    assert "Exchange hashpartitioning" not in get_plan_string(filtered_df)
    assert filtered_df.count() == 3


@pytest.mark.parametrize(
    "name", ["price_gaps", "room_area_ratio", "room_breakdown", "sale_outcomes"]
)
def test_partitions_stay_balanced_with_hot_key_and_duplicate_rows(
    spark, settings, few_rows_are_hot, name
):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    skewed_df = spark.range(0, 30_000, numPartitions=16).withColumns(
        {
            "object_id": skewed_key,
            "realtor_id": skewed_key,
            "floor": F.lit(2),
            "square": F.lit(5.0),
        }
    )

    result_df = QUERIES[name](
        spark,
        dict.fromkeys(["deals", "listing_rooms", "listings", "realtors"], skewed_df),
    )

    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize("name", ["price_gaps", "max_flat_price_gap"])
def test_deals_are_scanned_once_with_hot_keys(spark, awkward, few_rows_are_hot, name):
    assert (
        len(
            re.findall(
                r"FileScan.*deals\.parquet",
                get_plan_string(QUERIES[name](spark, awkward)),
            )
        )
        == 1
    )
