"""Test bucket pruning, shuffle-free joins and point-in-time queries on listing versions."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.jobs import records
from estate_analytics.operators.versions import get_listings_as_of
from estate_analytics.sources import listing_store
from estate_analytics.sources.listing_store import ListingStore, join_listing_columns
from estate_analytics.sources.schemas import LISTING_VALUE_COLUMNS
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.conftest import Stopped
from tests.replay import deduplicate_and_sort_by_seq
from tests.tables import make_change, with_sequential_ids, read_stored_table


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def test_lookup_prunes_buckets_and_join_avoids_shuffle(
    spark, data_dir, target, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    warehouse = Warehouse(spark, data_dir / "sf0.01", target)
    store = ListingStore(warehouse)
    ratings_df = warehouse.ratings
    ids = [
        key
        for (key,) in collect_rows(
            ratings_df.select("object_id").dropna().distinct().limit(2)
        )
    ]

    matched_df = store.lookup(ids)["ratings"]
    joined_df = join_listing_columns(
        store.table("ratings"), store.table("listings"), price="cost"
    )

    expected = collect_rows(ratings_df.where(F.col("object_id").isin(ids)))
    assert_same_rows(collect_rows(matched_df, *ratings_df.columns), expected)
    scan = get_executed_plan(matched_df).collectLeaves().head()
    num_files_read = sum(
        len(partition.files()) for partition in scan.inputRDD().partitions()
    )
    assert num_files_read <= 2 and len(store.table("ratings").inputFiles()) == 32
    assert scan.metrics().apply("numOutputRows").value() < ratings_df.count() / 5
    assert "Exchange hashpartitioning" not in get_executed_plan(joined_df).toString()
    assert joined_df.count() == ratings_df.count()


def test_store_is_reused_without_catalog_entries_and_refreshes_on_source_change(
    spark, source, tmp_path
):
    target = str(tmp_path / "the agency's store")
    source_dir = source(
        listings=with_sequential_ids({"cost": 5.0}),
        ratings=[],
        deals=with_sequential_ids({"object_id": 9}),
    )

    def lookup_rows(*ids):
        matched_df = records.lookup_listing_records(
            spark, source_dir, target=target, ids=ids
        )
        return sorted(
            collect_rows(matched_df, "table_name", "object_id", "asking_price")
        )

    assert lookup_rows() == []
    store_name = SnapshotStore(spark, target).marks[listing_store.STORE_MARKER_KEY][
        "name"
    ]
    for table in listing_store.BUCKETED_TABLES:
        spark.sql(f"DROP TABLE {table}_by_listing_{store_name}")
    assert lookup_rows(1, 1, 9, 4) == [("deals", 9, None), ("listings", 1, 5.0)]
    assert SnapshotStore(spark, target).version == 1

    source(ratings=with_sequential_ids({"object_id": 1}))
    assert lookup_rows(1) == [("listings", 1, 5.0), ("ratings", 1, 5.0)]


def test_hot_listings_span_buckets_and_large_id_lookups_use_join(
    spark, awkward, target, few_rows_are_hot, monkeypatch
):
    monkeypatch.setattr(listing_store, "MAX_LISTED_IDS", 2)
    monkeypatch.setattr(listing_store, "MIN_BUCKETS", 4)

    matched_df = records.lookup_listing_records(spark, awkward, target=target)

    assert_matches_sql(matched_df, records.lookup_listing_records, awkward)
    hot_key_ratings_df = ListingStore(Warehouse(spark, awkward, target)).lookup([1])[
        "ratings"
    ]
    assert hot_key_ratings_df.select(F.input_file_name()).distinct().count() == 4


def test_out_of_order_changes_produce_correct_versions_and_as_of_snapshots(
    spark, awkward_rows, source, target, stop_at_publish
):
    changes = awkward_rows["listing_changes"]
    source_dir = source(listings=awkward_rows["listings"], listing_changes=changes[::2])
    stop_at_publish(2, visible=True)
    with pytest.raises(Stopped):
        records.keep_listing_versions(spark, source_dir, target=target, increments=1)
    source(listing_changes=changes[1::2])

    versions_df = records.keep_listing_versions(spark, source_dir, target=target)

    assert_matches_sql(versions_df, records.keep_listing_versions, source_dir)
    listings_by_id = {row["id"]: row for row in awkward_rows["listings"]}
    for index, row in enumerate(deduplicate_and_sort_by_seq(changes)):
        listings_by_id[row["object_id"]] = None if row["op"] == "DELETE" else row
        if index % 12 == 0:
            assert_same_rows(
                collect_rows(
                    get_listings_as_of(
                        read_stored_table(spark, target, "listing_versions"), row["seq"]
                    )
                ),
                [
                    (key, *map(listing.get, LISTING_VALUE_COLUMNS))
                    for key, listing in listings_by_id.items()
                    if listing
                ],
            )


def test_late_change_reevaluates_which_changes_are_no_ops(spark, source, target):
    def make_price_update(seq, object_id, cost):
        return make_change(seq, "UPDATE", object_id=object_id, cost=cost)

    initial_changes = [
        make_price_update(5, 1, 1.0),
        make_price_update(6, 2, 2.0),
        make_change(7, "DELETE", object_id=3),
    ]
    source_dir = source(
        listings=with_sequential_ids(*[{"cost": 1.0}] * 3),
        listing_changes=initial_changes,
    )
    records.keep_listing_versions(spark, source_dir, target=target, increments=1)
    late_changes = [
        make_price_update(1, 1, 2.0),
        make_price_update(2, 2, 2.0),
        make_change(3, "DELETE", object_id=3),
    ]
    source(listing_changes=[*late_changes, make_price_update(9, 3, 1.0)])

    versions_df = records.keep_listing_versions(
        spark, source_dir, target=target, increments=1
    )

    assert sorted(
        collect_rows(versions_df, "object_id", "version", "from_seq", "to_seq", "cost")
    ) == [
        (1, 1, None, 1, 1.0),
        (1, 2, 1, 5, 2.0),
        (1, 3, 5, None, 1.0),
        (2, 1, None, 2, 1.0),
        (2, 2, 2, None, 2.0),
        (3, 1, None, 3, 1.0),
        (3, 2, 9, None, 1.0),
    ]
    snapshot_df = records.listings_as_of(spark, source_dir, target=target, seq=3)
    assert dict(collect_rows(snapshot_df, "id", "cost")) == {1: 2.0, 2: 2.0}
