"""Tests for catalog tables, scratch storage, and merge recovery after a crash at any step."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CATEGORIES_SCHEMA,
    as_tuples,
    data_files,
    day,
    make_df,
    make_listing,
    record,
)
from tests.compare import assert_rows_equal, recorded_plans
from tests.faults import crash_in
from trendstar import storage
from trendstar.errors import MissingInputError, SchemaMismatchError, SettingError
from trendstar.jobs import merge
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    CLEANED_SCHEMA,
    DATE_DIM,
    RAW_RECORD_SCHEMA,
    REGION_DIM,
    STAR_TABLES,
    VIDEO_DIM,
    VIDEO_FACT,
)
from trendstar.session import session_settings, run_concurrently
from trendstar.settings import ROWS_PER_EXTRA_FILE
from trendstar.sinks.tables import StoredTable, cleaned_table


def _populate_table(table: StoredTable, rows: list) -> StoredTable:
    table.create().overwrite(make_df(table.spark, rows, table.schema))
    return table


def test_attach_reregisters_dropped_table_from_its_location(spark, new_table):
    rows = [make_listing(), make_listing(region="a/b c=%")]
    table = _populate_table(new_table(), rows)
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows_equal(table.attach().create().read(), as_tuples(rows))


def test_rejects_mismatched_or_missing_table(spark, new_table, tmp_path):
    table = new_table().create()
    with pytest.raises(SettingError, match="location"):
        cleaned_table(spark, table.name, str(tmp_path / "elsewhere")).create()
    with pytest.raises(SchemaMismatchError, match="copies"):
        merge.deduped_table(spark, table.name, table.location).create()
    with pytest.raises(MissingInputError):
        new_table().attach()


def test_read_prunes_unselected_partitions(spark, new_table):
    table = _populate_table(new_table(), [make_listing(), make_listing(region="GB")])
    for file in Path(table.location).glob("region=GB/**/*.parquet"):
        file.write_text("corrupted on purpose for the test")
    partitions = table.partitions_of(make_df(spark, [make_listing()], CLEANED_SCHEMA))
    assert_rows_equal(table.read(partitions), as_tuples([make_listing()]))


@pytest.mark.parametrize(("rows_per_extra_file", "files"), [(4, 4), (5, 1)])
def test_rewrite_shuffles_only_to_avoid_small_files(
    spark, new_table, rows_per_extra_file, files
):
    table = new_table().create()
    rows = [make_listing(views=n) for n in range(12)]
    repartitioned_df = make_df(spark, rows, CLEANED_SCHEMA).repartitionByRange(
        4, "views"
    )
    with session_settings(spark, {ROWS_PER_EXTRA_FILE.name: str(rows_per_extra_file)}):
        table.rewrite(repartitioned_df)
    assert_rows_equal(table.read(), as_tuples(rows))
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in data_files(table.location)
    ]
    assert [group.column(0).compression for group in row_groups] == ["ZSTD"] * files


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        assert Path(storage.create_scratch_dir(spark, "rows")).parent == tmp_path


def test_frees_scratch_keeps_only_tables_referenced_by_result(spark, scratch_root):
    input_df = storage.materialize(spark.range(3))
    dirs_before = set(scratch_root.iterdir())

    @storage.frees_scratch
    def union_copies(df):
        copies = run_concurrently(spark, lambda _: storage.materialize(df), range(3))
        return storage.materialize(copies[0]).union(copies[1])

    result_df = union_copies(input_df)
    assert (
        len(set(scratch_root.iterdir()) ^ dirs_before) == 2 and result_df.count() == 6
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(storage, "is_single_process", return_value=False),
        pytest.raises(SettingError, match="spark.checkpoint.dir"),
    ):
        storage.create_scratch_dir(spark, "rows")


class TestMergingDeliveries:
    UNTOUCHED = make_listing(region="GB")
    OLDER_DAY = make_listing(trending_date=day(2))
    # The only row in its partition. Correcting its publish date moves it to another partition.
    MISDATED = make_listing(publish_time=day(-5), views=999)
    RECORDS = (
        record(views="500", delivered_at=datetime(2024, 1, 6)),
        record(views="400", delivered_at=datetime(2024, 1, 9)),
    )
    MERGED = as_tuples([UNTOUCHED, OLDER_DAY, make_listing(views=400)])

    @pytest.fixture
    def table(self, new_table) -> StoredTable:
        return _populate_table(
            new_table(), [self.UNTOUCHED, self.OLDER_DAY, self.MISDATED]
        )

    def _merge(self, table: StoredTable, records=RECORDS, **options: bool) -> None:
        categories_df = make_df(table.spark, [("US", 1, "Music")], CATEGORIES_SCHEMA)
        merge.merge_deliveries(
            make_df(table.spark, records, RAW_RECORD_SCHEMA),
            categories_df,
            table,
            **options,
        )

    @pytest.mark.parametrize("is_deduped", [False, True])
    def test_upserts_latest_delivery_and_preserves_other_partitions(
        self, table, is_deduped
    ):
        files_before = data_files(table.location)
        for records in (self.RECORDS, self.RECORDS, []):
            self._merge(table, records, is_deduped=is_deduped)
            assert_rows_equal(table.read(), self.MERGED)
        assert len(files_before & data_files(table.location)) == 1
        assert table.spark.read.parquet(table.location).count() == len(self.MERGED)

    def test_writes_merged_rows_without_second_shuffle(
        self, spark, new_table, as_if_large
    ):
        regions = ("CA", "DE", "FR", "GB", "IN", "US")
        rows = [
            make_listing(region=region, video_id=str(n))
            for region in regions
            for n in range(20)
        ]
        table = _populate_table(new_table(), rows * 2)
        with (
            session_settings(spark, {ROWS_PER_EXTRA_FILE.name: "15"}),
            recorded_plans(spark) as plans,
        ):
            self._merge(table)
        assert_rows_equal(table.read(), as_tuples([*rows, make_listing(views=400)]))
        assert "REBALANCE" not in "".join(plans)

    @pytest.mark.parametrize("step", ["rewrite", "_insert", "_empty"])
    def test_interrupted_merge_can_be_rerun(self, table, step):
        with crash_in(StoredTable, step):
            self._merge(table)
        self._merge(table)
        assert_rows_equal(table.read(), self.MERGED)

    def test_interrupted_merge_blocks_attach_and_is_not_replayed_over_newer_rows(
        self, spark, table
    ):
        with crash_in(StoredTable, "_insert"):
            self._merge(table)
        with pytest.raises(MissingInputError, match="has to be run again"):
            table.attach()
        newer_row = make_listing(video_id="newer")
        table.overwrite_partitions(make_df(spark, [newer_row], CLEANED_SCHEMA))
        self._merge(table, [])
        assert_rows_equal(table.attach().read(), as_tuples([self.UNTOUCHED, newer_row]))

    def test_restores_partition_lost_during_overwrite(self, table):
        with crash_in(StoredTable, "_insert"):
            self._merge(table)
        for file in Path(table.location).glob("region=US/year=2024/**/*.parquet"):
            file.unlink()
        self._merge(table)
        assert_rows_equal(table.read(), self.MERGED)


def test_star_merge_recovers_from_crash_and_is_idempotent(spark, new_table):
    existing_fact = (4, 1, 2, "20240101", 1, 50, 99, 1, 2, day(2), day(3))
    # This fact's video key has no dimension row and must not be reused for a new video.
    orphan_fact = (9, 1, 2, "20231231", 1, 1, 1, 1, 1, day(2), day(2))
    initial = {
        VIDEO_DIM: [(4, "v", "Title"), (6, "v", "Title"), (7, "w", None)],
        CHANNEL_DIM: [(2, "Channel")],
        CATEGORY_DIM: [(1, "Music")],
        REGION_DIM: [(1, "US")],
        DATE_DIM: [],
        VIDEO_FACT: [existing_fact, orphan_fact, orphan_fact],
    }
    expected = {
        **initial,
        VIDEO_DIM: [*initial[VIDEO_DIM], (10, "w", "Title")],
        REGION_DIM: [(1, "US"), (2, "GB")],
        DATE_DIM: [("20240101", day(1), 2024, 1, 1)],
        VIDEO_FACT: [
            (4, 1, 2, "20240101", 1, 100, 99, 1, 2, day(2), day(5)),
            (10, 1, 2, "20240101", 2, 100, 10, 1, 2, day(5), day(5)),
            orphan_fact,
        ],
    }
    tables = {
        t: _populate_table(new_table(merge.stored_star_table, table=t), initial[t])
        for t in STAR_TABLES
    }
    cleaned_df = make_df(
        spark, [make_listing(), make_listing(video_id="w", region="GB")], CLEANED_SCHEMA
    )

    with crash_in(StoredTable, "_insert", call=3, after=True):
        merge.merge_into_star(cleaned_df, tables)
    assert_rows_equal(tables[VIDEO_FACT].read(), initial[VIDEO_FACT])

    for outcomes in (("updated", "inserted", "unchanged"), ("unchanged",) * 3):
        result_df = merge.merge_into_star(cleaned_df, tables)
        assert_rows_equal(
            result_df,
            [(*fact, outcome) for fact, outcome in zip(expected[VIDEO_FACT], outcomes)],
        )
        for table in STAR_TABLES:
            assert_rows_equal(tables[table].read(), expected[table])
