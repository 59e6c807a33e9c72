"""Tests for reading CSV exports and legacy schemas, and generating load-test data."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from estate_analytics.jobs.loading import generate_dataset
from estate_analytics.plans.market import district_market_report
from estate_analytics.sources import synthetic
from estate_analytics.sources.schemas import SCHEMAS, conform_schema
from estate_analytics.sources.tables import open_tables
from tests.compare import collect_rows
from tests.tables import with_sequential_ids


def test_csv_with_legacy_column_names_conforms_to_current_schema(spark, tmp_path):
    lines = [
        "reo_id,date,object_desc,status",
        '1,7.3.2019,"two\nlines, ""quoted""",TRUE',
        "2,,,",
    ]
    (tmp_path / "listings.csv").write_text("\n".join(lines))

    listings = open_tables(spark, tmp_path).listings

    assert listings.dtypes == spark.createDataFrame([], SCHEMAS["listings"]).dtypes
    assert collect_rows(listings, "id", "date", "description", "status", "cost") == [
        (1, date(2019, 3, 7), 'two\nlines, "quoted"', True, None),
        (2, None, None, None, None),
    ]


def test_malformed_csv_value_fails_query(spark, tmp_path):
    (tmp_path / "deals.csv").write_text("id,date\n1,31.2.2019\n")
    with pytest.raises(SparkRuntimeException, match="Unreadable date: 31.2.2019"):
        open_tables(spark, tmp_path).deals.collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="ratings"):
        open_tables(spark, tmp_path).table("ratings")


def test_conform_schema_adds_missing_columns_to_legacy_realtors(spark):
    legacy_df = spark.createDataFrame([(1, "123")], "realtor_id int, phone_num string")
    assert collect_rows(conform_schema(legacy_df, "realtors")) == [
        (1, None, None, None, "123", None, 0)
    ]


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame(
        [(1, 10, 20), (2, None, 5), (7, 0, 0)], "id long, a long, b long"
    )


def test_generated_tables_have_expected_counts_ranges_and_foreign_keys(
    spark, source, target
):
    counts_df = generate_dataset(
        spark,
        source(listings=with_sequential_ids(*[{}] * 1000)),
        target=target,
        scale=3,
    )
    tables = open_tables(spark, target)

    row_counts = dict(collect_rows(counts_df))
    assert row_counts.pop("listing_rooms") == pytest.approx(4.5 * 3000, rel=0.05)
    assert row_counts == {
        **{"types": 3, "districts": 4, "materials": 2, "criteria": 6, "realtors": 5},
        **{"listings": 3000, "ratings": 15_000, "deals": 9000},
    }
    base_price = "floor((2 * rooms + 6) * (1 + type_id / 10) * square / 65 * 1000000)"
    rooms = tables.listing_rooms
    for df, ranges in (
        (tables.listings, {"floor": (1, 10), "rooms": (1, 4), "square": (10, 120)}),
        (
            tables.listings,
            {f"cost - {base_price}": (1000, 100_000), "day(date)": (1, 28)},
        ),
        (
            tables.ratings,
            {"rate": (0, 10), "year(date)": (2010, 2022), "parameter_id": (301, 306)},
        ),
        (
            tables.deals,
            {
                "realtor_id": (1, 5),
                "floor(cost / 1000000)": (4, 49),
                "cost % 1000": (0, 0),
            },
        ),
        (rooms, {"object_id": (1, 3000), "room_type_id": (1, 4), "square": (5, 25)}),
        (rooms.groupBy("object_id").count(), {"count": (1, 8)}),
    ):
        actual_ranges = df.selectExpr(
            *[f"(min({expr}), max({expr}))" for expr in ranges]
        ).first()
        assert dict(zip(ranges, actual_ranges)) == ranges
    assert tables.listings.drop("cost_per_m2").dropna().count() == 3000
    assert district_market_report(spark, target).groupBy().sum(
        "listing_count", "deal_count"
    ).first() == (3000, 9000)


def test_generated_rows_depend_only_on_seed(spark, monkeypatch):
    def collect_sales(seed):
        return collect_rows(synthetic.generate_sales(spark, 100, seed))

    baseline = collect_sales(1)
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 7)
    assert collect_sales(1) == baseline != collect_sales(2)
