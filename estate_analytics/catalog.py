"""Registry of all reports, jobs and streams by name, with a loader for their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from estate_analytics.jobs import cascade, feeds, loading, maintenance, records, staff
from estate_analytics.plans import (
    asking_prices,
    audits,
    finance,
    market,
    ratings,
    realtors,
    sales,
    search,
    supply,
    working_time,
)
from estate_analytics.streaming import changes, rules, swipes

Query = Callable[..., DataFrame]

REPORT_MODULES = (
    search,
    supply,
    asking_prices,
    ratings,
    sales,
    market,
    realtors,
    working_time,
    finance,
    audits,
)
JOB_MODULES = (loading, maintenance, feeds, records, staff, cascade)
STREAM_MODULES = (changes, rules, swipes)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*REPORT_MODULES, *JOB_MODULES, *STREAM_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's default parameters, or None if it has no SQL equivalent.

    The file is read from the ``sql`` directory of the query's package. Reference SQL favours
    obvious correctness over scalability, and the tests compare the Spark results against it.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
