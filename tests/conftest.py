"""Shared SparkSession and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from haulsight.operators import joins
from haulsight.runtime import build_session, default_settings
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone with daylight saving, as results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        # Test tasks are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def without_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and lower the hot key threshold to a few rows."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    with default_settings(
        spark,
        {
            joins.BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def _generated_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _generated_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _generated_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _generated_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the data directory selected by an indirect parameter such as `"awkward"`."""
    return request.getfixturevalue(f"{request.param}_dir")
