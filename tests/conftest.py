"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from estate_analytics.operators import joins, ordering
from estate_analytics.session import build_session
from estate_analytics.sources import files
from tests.awkward import generate_edge_case_tables
from tests.tables import Rows, write_tables


class Stopped(RuntimeError):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, Rows]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(
    awkward_rows: dict[str, Rows], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that appends rows to the source tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def batches_are_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the code paths used when joining a small batch to large stored tables."""
    monkeypatch.setattr(joins, "_is_lopsided", lambda batch, table: True)


@pytest.fixture
def few_rows_are_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that small tables exercise the hot-key code paths."""
    monkeypatch.setattr(joins, "MIN_SAMPLED_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(ordering, "SAMPLES_PER_SLICE", 4)


@pytest.fixture
def stop_at_publish(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Provide a function that fails a job once, just before or after its nth snapshot commit."""
    create_text = files.create_text

    def inject_failure(nth: int = 1, visible: bool = False) -> None:
        remaining = nth

        def create_or_fail(*args: object) -> None:
            nonlocal remaining
            remaining -= 1
            if remaining != 0 or visible:
                create_text(*args)
            if remaining == 0:
                raise Stopped

        monkeypatch.setattr(files, "create_text", create_or_fail)

    return inject_failure
