"""Tests for loading the star schema over JDBC, using an embedded database."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.builders import day, make_df
from tests.compare import assert_rows_equal
from tests.faults import INJECTED_FAILURE_MESSAGE
from tests.odd_dataset import EDGE_CASE_TEXTS
from trendstar.errors import (
    LoadError,
)
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    DATE_DIM,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
)
from trendstar.sinks.warehouse import TableLoad, Warehouse, with_table_name

STAR = {
    VIDEO_DIM: [
        (2**40 + n, "v", title)
        for n, title in enumerate((*EDGE_CASE_TEXTS, "x" * 70_000))
    ],
    CHANNEL_DIM: [(1, "Channel"), (2, "Channel ")],
    CATEGORY_DIM: [(1, "Music")],
    REGION_DIM: [(1, "US")],
    DATE_DIM: [("20240101", day(1), 2024, 1, 1)],
    VIDEO_FACT: [(2**40, 1, 1, "20240101", 1, 2**62, -1, 0, 2, day(5), day(6))],
}


def _star(spark, overrides=None):
    tables = {**STAR, **(overrides or {})}
    return {table: make_df(spark, rows, table.schema) for table, rows in tables.items()}


def _count_staging_tables(warehouse: Warehouse) -> int:
    query = (
        "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'STAGED%') AS staged"
    )
    return warehouse.spark.read.jdbc(warehouse.url, query).count()


def test_has_table_returns_false_only_for_missing_table(warehouse):
    assert not warehouse.has_table(REGION_DIM)
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        warehouse.has_table(with_table_name(REGION_DIM, "select"))


@pytest.mark.parametrize(
    ("fault", "expected"),
    [("doubled", [{0, 1}, {2, 3}, {4}, {3}]), ("lost", [{0, 1}, {2, 3}, {2, 4}])],
)
def test_retries_only_duplicated_or_missing_chunks(spark, warehouse, fault, expected):
    chunked_warehouse = Warehouse(spark, warehouse.url, connections=2, chunk_rows=20)
    rows = [(key, f"channel {key}") for key in range(100)]
    original_jdbc = DataFrameWriter.jdbc
    chunks_per_write = []

    def inject_fault_on_second_write(writer, *args):
        chunks_per_write.append({row.chunk for row in writer._df.collect()})
        if len(chunks_per_write) == 2:
            original_jdbc(writer._df.filter("chunk = 3").write, *args)
            if fault == "lost":
                raise PySparkException(INJECTED_FAILURE_MESSAGE)
        original_jdbc(writer, *args)

    with patch.object(DataFrameWriter, "jdbc", inject_fault_on_second_write):
        chunked_warehouse.replace_rows(
            TableLoad(CHANNEL_DIM, make_df(spark, rows, CHANNEL_DIM.schema), len(rows))
        )
    assert chunks_per_write == expected
    assert_rows_equal(warehouse.read(CHANNEL_DIM), rows)


def test_detects_rows_committed_after_staging_count(spark, warehouse):
    load = TableLoad(
        REGION_DIM, make_df(spark, [(1, "US")], REGION_DIM.schema), 1, keeps_rules=False
    )
    original_stage = Warehouse._stage

    def stage_with_late_commit(self, load, staging):
        original_stage(self, load, staging)
        self.execute(f"INSERT INTO {staging} SELECT * FROM {staging}")

    with patch.object(Warehouse, "_stage", stage_with_late_commit), pytest.raises(
        LoadError
    ):
        warehouse.replace_rows(load)
    assert warehouse.read(REGION_DIM).isEmpty()


def test_persistent_failure_raises_load_error(spark, warehouse):
    df = make_df(spark, [(1, "US")] * 2, REGION_DIM.schema)
    with pytest.raises(LoadError, match="region_dim"):
        warehouse.replace_rows(TableLoad(REGION_DIM, df, 2))
    with patch.object(
        DataFrameWriter, "jdbc", side_effect=PySparkException(INJECTED_FAILURE_MESSAGE)
    ):
        with pytest.raises(LoadError, match="region_dim"):
            warehouse.replace_rows(TableLoad(REGION_DIM, df.distinct(), 1))


def test_rows_round_trip_over_parallel_connections(spark, warehouse):
    parallel_warehouse = Warehouse(spark, warehouse.url, connections=3, batch_rows=10)
    rows = [(key, f"channel {key}") for key in (*range(100), 2**50)]
    parallel_warehouse.replace_rows(
        TableLoad(CHANNEL_DIM, make_df(spark, rows, CHANNEL_DIM.schema), len(rows))
    )
    assert parallel_warehouse.read(CHANNEL_DIM).rdd.getNumPartitions() == 3
    assert_rows_equal(parallel_warehouse.read(CHANNEL_DIM), rows)


def test_repr_hides_credentials(spark):
    # The URL and password are dummy test values.
    warehouse = Warehouse(
        spark,
        "jdbc:postgresql://db.example/a?password=made-up",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(warehouse)
