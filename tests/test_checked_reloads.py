"""Tests that reloads and scripts enforce key constraints and keep derived tables consistent."""

import pytest
from estate_analytics.jobs.reloads import TruncatedReloadError, sync_tables
from estate_analytics.operators.screening import RejectedRowsError
from estate_analytics.sources.snapshots import SnapshotStore
from estate_analytics.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.tables import HOME_ID, LOOKUPS, frame, with_sequential_ids, read_stored_table

LISTINGS_SCHEMA = "id long, district_id long, cost double"
DEALS_SCHEMA = "id long, object_id long, realtor_id long, cost double"


@pytest.fixture
def agency(spark, source, target):
    """Return a Warehouse factory. Listings 1 to 3 are sold, each in the deal with the same ID."""
    sold = {"district_id": HOME_ID, "status": False, "cost": 100.0, "square": 10.0}
    sales = [
        {"object_id": key, "realtor_id": 1, "cost": 1000.0 * key} for key in (1, 2, 3)
    ]
    folder = source(
        lookups=LOOKUPS,
        realtors=with_sequential_ids({}, {}),
        listings=with_sequential_ids(
            sold, sold, sold, sold | {"status": True, "district_id": 99}
        ),
        deals=with_sequential_ids(*sales),
    )
    return lambda: Warehouse(spark, folder, target)


def test_truncated_reload_or_strict_rejection_publishes_nothing(spark, agency, target):
    with pytest.raises(TruncatedReloadError, match="2 of the 3 rows of deals"):
        sync_tables(agency(), {"deals": agency().deals.where("id = 1")})
    updated_lookups = agency().lookups.replace("district", "type", "kind")
    with pytest.raises(RejectedRowsError, match="key_changed"):
        sync_tables(agency(), {"lookups": updated_lookups}, strict=True)
    assert SnapshotStore(spark, target).version == 0


def test_rejects_out_of_range_price_and_allows_correcting_stored_price(
    spark, agency, source, target
):
    source(deals=[{"id": 4, "realtor_id": 2, "cost": 1e36}])
    prices = frame(
        spark, "id long, cost double", (1, 1e36), (2, 2000.0), (3, 3000.0), (4, 20.0)
    )

    verdicts = sync_tables(agency(), {"deals": prices})["deals"]

    assert dict(collect_rows(verdicts, "id", "verdict")) == {
        1: "absurd_price",
        4: "applied",
    }
    assert collect_rows(
        read_stored_table(spark, target, "bonuses"), "realtor_id", "bonus"
    ) == [(2, 1)]
