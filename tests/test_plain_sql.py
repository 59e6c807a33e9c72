"""Test that every query matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from estate_analytics.catalog import QUERIES, load_reference_sql
from tests.compare import assert_matches_sql
from tests.tables import write_tables

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
TIME_DEPENDENT_QUERIES = [
    "asking_price_at_sale",
    "daily_timesheets",
    "hours_worked",
    "load_badge_files",
    "stream_deal_audit",
    "stream_weekly_hours",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward, awkward_rows, tmp_path_factory):
    """Run the selected comparisons concurrently, since no single one uses all cores."""
    empty_tables = dict.fromkeys(awkward_rows, [])
    source_dirs = {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **empty_tables),
    }

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, source_dirs[tables]),
            QUERIES[name],
            source_dirs[tables],
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", TIME_DEPENDENT_QUERIES)
def test_result_is_independent_of_session_time_zone(spark, awkward, settings, name):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    assert_matches_sql(QUERIES[name](spark, awkward), QUERIES[name], awkward)
