"""Shared fixtures for the Spark session, datasets and temporary tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.odd_dataset import write_edge_case_dataset
from trendstar import storage
from trendstar.session import session_settings, start_session
from trendstar.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from trendstar.sinks.tables import StoredTable, cleaned_table
from trendstar.sinks.warehouse import Warehouse, in_process_warehouse

# Force small inputs through the code paths that normally run only for very large tables.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.name: "0",
    HOT_KEY_ROWS.name: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "trendstar tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            # Stop Spark from rendering and retaining the suite's thousands of plans in full.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def scratch_root(tmp_path: Path) -> Iterator[Path]:
    """Redirect all scratch storage to an empty directory for the duration of a test."""
    with patch.object(storage, "_scratch_root", return_value=str(tmp_path)):
        yield tmp_path


@pytest.fixture
def new_table(spark: SparkSession, tmp_path: Path) -> Callable[..., StoredTable]:
    """Return a factory for uniquely named tables of a given kind (`cleaned_table` by default)."""

    def make_table(
        kind: Callable[..., StoredTable] = cleaned_table, **kwargs: object
    ) -> StoredTable:
        name = f"test_{uuid.uuid4().hex}"
        return kind(spark, name, str(tmp_path / name), **kwargs)

    return make_table


@pytest.fixture
def warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    with in_process_warehouse(spark) as database:
        yield database
