"""End-to-end CLI tests, from landing files to the warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.builders import day, record, write_landing
from tests.compare import assert_rows_equal
from trendstar.cli import main
from trendstar.schemas import REGION_DIM, VIDEO_FACT


@pytest.fixture
def landing(tmp_path) -> list[str]:
    records = [record(), record(region="GB", views="7"), record(views="oops")]
    return ["--landing", write_landing(tmp_path / "landing", records)]


@pytest.fixture
def table(new_table) -> list[str]:
    cleaned_table = new_table()
    return ["--table", cleaned_table.name, "--location", cleaned_table.location]


def test_stages_run_independently_using_only_persisted_data(
    spark, landing, table, warehouse, tmp_path
):
    # Dummy credentials for this test.
    (tmp_path / "jdbc").write_text("# the warehouse\nuser=APP\npassword=made=up\n")
    jdbc_args = [
        "--jdbc-url",
        warehouse.url,
        "--jdbc-properties",
        str(tmp_path / "jdbc"),
    ]
    star_args = ["--star", str(tmp_path / "star")]

    assert main(["clean", *landing, *table, "--region", "US"]) == 0
    spark.sql(f"DROP TABLE {table[1]}")
    assert main(["publish-warehouse", *table, *jdbc_args]) == 0
    assert_rows_equal(warehouse.read(REGION_DIM), [(1, "US")])

    assert main(["merge", *landing, *table, "--region", "GB"]) == 0
    assert main(["compact", *table[:2]]) == 0
    assert main(["publish-csv", *table[:2], *star_args]) == 0
    assert main(["load", *star_args, *jdbc_args]) == 0
    assert_rows_equal(
        warehouse.read(VIDEO_FACT).select("region_key", "views"), [(1, 7), (2, 100)]
    )


def test_refresh_fails_fast_when_warehouse_is_unreachable(
    landing, table, tmp_path, caplog
):
    # Dummy URL and password for this test.
    jdbc_args = ["--jdbc-url", "jdbc:nowhere:trends?password=made-up"]
    assert (
        main(
            ["refresh", *landing, *table, "--star", str(tmp_path / "star"), *jdbc_args]
        )
        == 1
    )
    assert "cannot connect" in caplog.text and "made-up" not in caplog.text
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]


def test_track_updates_summary_with_rows_appended_by_follow(
    spark, landing, table, tmp_path
):
    sessions_dir = str(tmp_path / "sessions")
    summary_args = ["--summary", "sessions", "--folder", sessions_dir]
    for file_name, trending_date in (("b.csv", "24.06.01"), ("c.csv", "24.08.01")):
        write_landing(
            tmp_path / "landing", [record(trending_date=trending_date)], file_name
        )
        assert (
            main(
                ["follow", *landing, *table, "--checkpoint", str(tmp_path / "followed")]
            )
            == 0
        )
        assert (
            main(
                [
                    "track",
                    *table,
                    *summary_args,
                    "--checkpoint",
                    str(tmp_path / "tracked"),
                ]
            )
            == 0
        )
    summary_df = spark.read.parquet(sessions_dir).select(
        "region", "end_date", "row_count"
    )
    assert_rows_equal(summary_df, [("US", day(8), 3), ("GB", day(5), 1)])


def test_queries_command_lists_each_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "top_videos" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, table, tmp_path, caplog
):
    assert main(["publish-csv", *table, "--star", str(tmp_path / "star")]) == 1
    assert "there is no table" in caplog.text
