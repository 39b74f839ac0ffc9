"""Tests that compaction, release, repair and purge preserve unrelated data, even after a crash."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    as_tuples,
    data_files,
    day,
    make_df,
    make_listing,
    record,
    write_dataset,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)
from tests.faults import crash_in
from trendstar.errors import ConstraintError, MissingInputError
from trendstar.jobs import queries, sql
from trendstar.jobs.compact import compact_table
from trendstar.jobs.merge import stored_star_table
from trendstar.jobs.purge import Lake, purge_channel
from trendstar.jobs.releases import NAMED_FACTS, Releases, diff_facts
from trendstar.jobs.repair import UNKNOWN, repair_star
from trendstar.plans.star import build_star, denormalize_facts
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    CLEANED_SCHEMA,
    DATE_DIM,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
)
from trendstar.session import session_settings
from trendstar.settings import BROADCAST_BYTES
from trendstar.sinks.tables import StoredTable, raw_table
from trendstar.storage import materialize


def _populate_table(table: StoredTable, rows: list) -> StoredTable:
    table.create().rewrite(make_df(table.spark, rows, table.schema))
    return table


def _make_fact(
    video_key: int,
    channel_key: int,
    date_key: str = "20240101",
    views: int = 1,
    end: int = 2,
):
    return (video_key, 1, channel_key, date_key, 1, views, 0, 0, 0, day(2), day(end))


@pytest.mark.parametrize(
    "query",
    [
        queries.compact_cleaned_table,
        queries.repair_warehouse,
        queries.purge_channel,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path)).isEmpty()


def test_purge_counts_match_sql_for_skewed_channel(spark, odd_dataset, as_if_large):
    counts_df = queries.purge_channel(spark, odd_dataset, "Hot")
    assert_matches_sql(counts_df, odd_dataset, sql.purge_counts_sql("Hot"))


def test_purge_above_broadcast_threshold_does_not_shuffle_full_records(spark, tmp_path):
    banned_records = [
        record(video_id=f"own {n}", channel_title="Banned") for n in range(200)
    ]
    dataset = write_dataset(
        tmp_path, raw_snapshots=[*banned_records, record(video_id="own 0"), record()]
    )
    with session_settings(spark, {BROADCAST_BYTES.name: "8000"}), recorded_plans(
        spark
    ) as plans:
        counts_df = queries.purge_channel(spark, dataset, "Banned")
    assert_matches_sql(counts_df, dataset, sql.purge_counts_sql("Banned"))
    full_record_plans = "".join(plan for plan in plans if "tags#" in plan)
    assert full_record_plans and not re.findall(
        "Exchange|SortMergeJoin", full_record_plans
    )


def test_compaction_minimizes_file_count_and_preserves_rows(spark, new_table):
    table = new_table().create()
    initial_rows = [
        make_listing(region="007"),
        *(make_listing(region="GB", views=n) for n in range(5)),
    ]
    appended_rows = [
        make_listing(region=""),
        make_listing(region=""),
        make_listing(region="", views=7),
    ]
    for rows in (
        initial_rows + appended_rows,
        appended_rows,
        appended_rows[:1],
        appended_rows[1:],
    ):
        table.append(make_df(spark, rows, CLEANED_SCHEMA))
    files_before = data_files(table.location)

    with crash_in(StoredTable, "_insert"):
        compact_table(spark, table.name, rows_per_file=4)
    compact_table(spark, table.name, rows_per_file=4)
    files_after = data_files(table.location)
    assert_rows_equal(table.read(), as_tuples(initial_rows + appended_rows * 3))
    assert [file.parts[-4] for file in files_before & files_after] == ["region=007"]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(table.location).rglob("*.parquet")
    ]
    assert sorted(count for count in row_counts if count) == [1, 1, 1, 4, 4, 4]

    counts_df = compact_table(spark, table.name, rows_per_file=4).drop("year", "month")
    assert_rows_equal(counts_df, [("007", 1, 1), ("GB", 2, 2), ("", 3, 3)])
    assert data_files(table.location) == files_after


def test_releases_are_atomic_and_support_rollback(spark, new_table, tmp_path):
    releases = Releases(spark, str(tmp_path / "releases"))
    unchanged_row = make_listing(video_id="same")
    table = _populate_table(
        new_table(), [make_listing(), unchanged_row, make_listing(video_id="was")]
    )
    assert releases.publish(table.name) == 1

    _populate_table(table, [make_listing(views=None)])
    with pytest.raises(ConstraintError):
        releases.publish(table.name)
    _populate_table(
        table, [make_listing(views=500), unchanged_row, make_listing(video_id="new")]
    )
    with crash_in(Releases, "_record"):
        releases.publish(table.name)
    assert releases.current() == 1 and releases.publish(table.name) == 2
    assert_rows_equal(
        releases.changes().select("video_id", "change", "views"),
        [
            ("v", "before", 100),
            ("v", "after", 500),
            ("was", "removed", 100),
            ("new", "added", 100),
        ],
    )

    releases.make_current(1)
    for release_number, video_ids in (
        (None, ["same", "v", "was"]),
        (2, ["new", "same", "v"]),
    ):
        assert_rows_equal(
            releases.read(release_number)[VIDEO_DIM].drop("video_title"),
            enumerate(video_ids, 1),
        )
    with pytest.raises(MissingInputError, match="no release 3"):
        releases.make_current(3)


def test_large_releases_shuffle_denormalized_facts_only_once(spark, as_if_large):
    def count_shuffles(df, *columns):
        exchanges = re.findall(r"\) Exchange\nInput .*", get_physical_plan(df))
        return sum(
            all(f"{name}#" in exchange for name in columns) for exchange in exchanges
        )

    star = build_star(
        make_df(spark, [make_listing(), make_listing(title="Renamed")], CLEANED_SCHEMA)
    )
    # One shuffle each for category, region and channel; the aggregation and video join share one.
    assert count_shuffles(star[VIDEO_FACT], "video_id", "views") == 4
    materialized_star = {table: materialize(df) for table, df in star.items()}
    # Broadcast these three dimensions, which stay small regardless of the number of videos.
    broadcast_dims = {
        t: materialized_star[t].hint("broadcast")
        for t in (CATEGORY_DIM, REGION_DIM, DATE_DIM)
    }
    facts_df = denormalize_facts(materialized_star | broadcast_dims)
    assert count_shuffles(facts_df, "views", "video_title") == 0
    changes_df = diff_facts(facts_df, facts_df.filter("video_title = 'Renamed'"))
    assert count_shuffles(changes_df, "views", "video_title") == 1
    assert_rows_equal(
        changes_df.select("video_title", "change"), [("Title", "removed")]
    )
    assert_rows_equal(
        diff_facts(None, facts_df).select("change", "views"), [("added", 100)] * 2
    )


@pytest.mark.parametrize("by_title", [False, True])
def test_release_diff_works_without_stored_denormalized_facts(
    spark, new_table, tmp_path, by_title
):
    rows = [
        make_listing(),
        make_listing(title="Renamed", views=7),
        make_listing(video_id="w", region="GB"),
    ]
    table = _populate_table(new_table(), rows)
    full_store = Releases(spark, str(tmp_path / "whole"))
    full_store.publish(table.name, by_title=by_title)
    added_df = full_store.changes().drop("change")
    assert_rows_equal(
        added_df,
        collect_rows(denormalize_facts(full_store.read()).select(*added_df.columns)),
    )

    shutil.copytree(
        full_store.folder, tmp_path / "bare", ignore=shutil.ignore_patterns(NAMED_FACTS)
    )
    star_only_store = Releases(spark, str(tmp_path / "bare"))
    assert star_only_store.changes(
        star_only_store.publish(table.name, by_title=by_title)
    ).isEmpty()


def test_repair_recovers_from_crash_and_is_idempotent(spark, new_table, tmp_path):
    dates = [("20240101", day(1), 2024, 1, 1), ("20240102", day(2), 2024, 1, 2)]
    initial = {
        VIDEO_DIM: [
            (1, "v", "Title"),
            (2, "v", "Title"),
            (3, "v", None),
            (4, "v", None),
        ],
        CHANNEL_DIM: [(1, ""), (2, ""), (3, "Unused")],
        CATEGORY_DIM: [(1, "Music")],
        REGION_DIM: [(1, "US")],
        DATE_DIM: dates[:1],
        VIDEO_FACT: [
            _make_fact(1, 1, views=9),
            _make_fact(2, 2, end=8),
            _make_fact(4, 7, "20240102"),
            *[_make_fact(8, 2, "20240230")] * 2,
        ],
    }
    expected = initial | {
        VIDEO_DIM: [
            (1, "v", "Title"),
            (3, "v", UNKNOWN),
            (4, "v", UNKNOWN),
            (8, UNKNOWN, UNKNOWN),
        ],
        CHANNEL_DIM: [(1, ""), (3, "Unused"), (7, UNKNOWN)],
        DATE_DIM: dates,
        VIDEO_FACT: [_make_fact(1, 1, views=9, end=8), _make_fact(4, 7, "20240102")],
    }
    tables = {
        t: _populate_table(new_table(stored_star_table, table=t), rows)
        for t, rows in initial.items()
    }
    with crash_in(StoredTable, "exchange", after=True):
        repair_star(tables, str(tmp_path))
    repair_star(tables, str(tmp_path))
    files_before = [data_files(table.location) for table in tables.values()]
    repair_star(tables, str(tmp_path))

    assert files_before == [data_files(table.location) for table in tables.values()]
    for table, rows in expected.items():
        assert_rows_equal(tables[table].read(), rows)
    merged_keys_df = spark.read.parquet(f"{tmp_path}/merged_keys")
    assert_rows_equal(merged_keys_df, [("video_dim", 2, 1), ("channel_dim", 2, 1)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"), [_make_fact(8, 1, "20240230")] * 2
    )


def test_resumed_purge_removes_channel_from_all_data_files(spark, new_table, tmp_path):
    def create_star_table(table, rows):
        return _populate_table(new_table(stored_star_table, table=table), rows)

    # Each of the channel's three videos is linked to the channel in only one table.
    raw_records = [
        record(video_id=video_id, channel_title="Banned")
        for video_id in ("banned 1", "", None)
    ]
    cleaned_rows = [
        make_listing(region="GB"),
        make_listing(video_id="banned 1", region="DE"),
        make_listing(video_id="banned 2", channel_title="Banned"),
        make_listing(video_id="banned 3"),
        make_listing(video_id=""),
    ]
    lake = Lake(
        _populate_table(
            new_table(raw_table),
            [*raw_records, record(video_id=None, channel_title=None)],
        ),
        _populate_table(new_table(), cleaned_rows),
        create_star_table(
            VIDEO_FACT,
            [
                _make_fact(1, 1),
                _make_fact(2, 1),
                _make_fact(3, 2),
                _make_fact(9, 2),
                _make_fact(9, 9),
            ],
        ),
        create_star_table(
            VIDEO_DIM, [(1, "v", None), (2, "banned 2", None), (3, "banned 3", None)]
        ),
        create_star_table(CHANNEL_DIM, [(1, "Channel"), (2, "Banned")]),
    )
    files_before = data_files(lake.cleaned.location)
    journal_dir = str(tmp_path / "journal")
    with crash_in(StoredTable, "rewrite", call=2):
        purge_channel(lake, "Banned", journal_dir)
    counts_df = purge_channel(lake, "Banned", journal_dir)

    assert_rows_equal(
        counts_df.filter("rows_after > 0").drop("rows_before"),
        [
            ("raw_snapshots", None, 1),
            ("cleaned_videos", "v", 1),
            ("cleaned_videos", "", 1),
            ("dw_video_fact", "v", 1),
            ("dw_video_fact", None, 1),
            ("dw_video_dim", "v", 1),
            ("dw_channel_dim", None, 1),
        ],
    )
    assert [
        file.parts[-4] for file in files_before & data_files(lake.cleaned.location)
    ] == ["region=GB"]
    for table in lake:
        for file in Path(table.location).rglob("*.parquet"):
            assert "banned" not in str(pq.ParquetFile(file).read().to_pylist()).lower()
