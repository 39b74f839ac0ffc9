"""Tests for streaming queries with late data, failures and restarts."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.builders import (
    make_arrow_table,
    as_tuples,
    data_files,
    day,
    make_df,
    make_listing,
    record,
    write_dataset,
    write_landing,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import crash_in
from trendstar.errors import SettingError
from trendstar.schemas import CLEANED_SCHEMA, RAW_RECORD_SCHEMA
from trendstar.sinks.tables import StoredTable
from trendstar.sources.landing import Landing
from trendstar.streaming import ingest, sql, summaries
from trendstar.streaming.runner import StreamRun

REFERENCE_SQL = {
    "facts": sql.FACTS_BY_NAME,
    "windows": sql.CATEGORY_WINDOWS,
    "sessions": sql.CHANNEL_SESSIONS,
    "milestones": sql.VIEW_MILESTONES,
    "top": sql.DAILY_TOP_VIDEOS,
}

ON_TIME_ROWS = [
    make_listing(trending_date=day(29)),
    make_listing(trending_date=day(35), views=2_000_000),
    *(
        make_listing(video_id=f"w{n}", trending_date=day(90), views=n)
        for n in range(12)
    ),
]
LATE_ROWS = [
    # Merges two sessions across a month boundary.
    make_listing(trending_date=day(32)),
    # Moves a video's milestones to an earlier month.
    make_listing(trending_date=day(-20), views=1_000_000, region="GB"),
    # Moves a previously evicted video back into the daily top N.
    make_listing(video_id="w0", trending_date=day(90), views=50),
    *ON_TIME_ROWS[:2],
]


@dataclass
class FileStreamSource:
    """Test source that writes rows to a Parquet directory and reads them back as a stream."""

    spark: SparkSession
    folder: Path
    schema: StructType

    def deliver(self, rows: list[dict]) -> None:
        self.folder.mkdir(exist_ok=True)
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.mark.parametrize("summary", summaries.SUMMARIES)
def test_late_batch_replay_is_idempotent(spark, new_table, tmp_path, run, summary):
    (start_query, table_factory), expected_sql = (
        summaries.SUMMARIES[summary],
        REFERENCE_SQL[summary],
    )
    table = new_table(table_factory)
    source = FileStreamSource(spark, tmp_path / "inbox", CLEANED_SCHEMA)

    def process_available(checkpoint: str = run.checkpoint) -> None:
        start_query(source.stream(), table, StreamRun(checkpoint)).awaitTermination()

    source.deliver(ON_TIME_ROWS)
    process_available()
    assert_matches_sql(
        table.read(), write_dataset(tmp_path, cleaned_videos=ON_TIME_ROWS), expected_sql
    )

    source.deliver(LATE_ROWS)
    with crash_in(StoredTable, "_insert", after=True):
        process_available()
    process_available(f"file:{run.checkpoint}/")
    full_dataset = write_dataset(tmp_path, cleaned_videos=ON_TIME_ROWS + LATE_ROWS)
    assert_matches_sql(table.read(), full_dataset, expected_sql)


def test_batch_rewrites_only_affected_partitions(spark, new_table, tmp_path, run):
    table = new_table(summaries.facts_table, period="day")
    source = FileStreamSource(spark, tmp_path / "inbox", CLEANED_SCHEMA)
    files = []
    for rows in (
        [make_listing(), make_listing(publish_time=day(2))],
        [make_listing(views=500)],
    ):
        source.deliver(rows)
        summaries.track_facts(source.stream(), table, run).awaitTermination()
        files.append(data_files(table.location))
    assert [file.parent.name for file in files[0] & files[1]] == [f"day={day(2)}"]
    assert_rows_equal(
        table.read().select("publish_time", "views"), [(day(1), 500), (day(2), 100)]
    )


@pytest.mark.parametrize("summary", ["facts", "sessions", "milestones"])
def test_late_row_does_not_scan_or_rewrite_unrelated_partitions(
    spark, new_table, tmp_path, run, summary
):
    def make_row(index: int, trending_day: int, **overrides: object) -> dict:
        keys = {"video_id": f"v{index}", "channel_title": f"c{index}"}
        dates = {
            "publish_time": day(trending_day - 5),
            "trending_date": day(trending_day),
        }
        return make_listing(**keys | dates | {"views": 200_000} | overrides)

    on_time_rows = [make_row(index, 15 + index % 3 * 30) for index in range(90)]
    late_rows = [make_row(1, 45, trending_date=day(43), views=300_000)]
    start_query, table_factory = summaries.SUMMARIES[summary]
    table = new_table(table_factory, buckets=4)
    source = FileStreamSource(spark, tmp_path / "inbox", CLEANED_SCHEMA)
    source.deliver(on_time_rows)
    start_query(source.stream(), table, run).awaitTermination()

    files = data_files(table.location)
    column, value = (
        ("channel_title", "c1") if summary == "sessions" else ("video_id", "v1")
    )
    (affected_file,) = (
        f for f in files if value in pq.ParquetFile(f).read()[column].to_pylist()
    )
    unrelated_files = {file: file.read_bytes() for file in files - {affected_file}}
    for file, content in unrelated_files.items():
        # Deliberately corrupt the file so the batch fails if it reads it.
        file.write_bytes(bytes(len(content)))
    source.deliver(late_rows)
    start_query(source.stream(), table, run).awaitTermination()

    assert len(unrelated_files) == 11 and unrelated_files.keys() < data_files(
        table.location
    )
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    full_dataset = write_dataset(tmp_path, cleaned_videos=on_time_rows + late_rows)
    assert_matches_sql(table.read(), full_dataset, REFERENCE_SQL[summary])


def test_small_fact_updates_are_appended_until_compaction(
    spark, new_table, tmp_path, run
):
    table = new_table(summaries.facts_table)
    source = FileStreamSource(spark, tmp_path / "inbox", CLEANED_SCHEMA)

    def process_available() -> None:
        summaries.track_facts(source.stream(), table, run).awaitTermination()

    source.deliver([make_listing(video_id=f"v{index}") for index in range(10)])
    process_available()
    base_files = data_files(table.location)
    source.deliver([make_listing(video_id="v0", views=500)])
    with crash_in(StoredTable, "append", after=True):
        process_available()
    process_available()

    expected = [(500,)] + [(100,)] * 9
    assert base_files < data_files(table.location)
    assert_rows_equal(table.read().select("views"), expected)
    table.settle()
    assert_rows_equal(spark.read.parquet(table.location).select("views"), expected)


def test_restarted_cleaning_stream_processes_only_new_files(
    spark, new_table, tmp_path, run
):
    table = new_table()
    records_by_file = {
        "a.csv": [record(), record(views="oops")],
        "b.csv": [record(), record(region="GB")],
    }
    for file_name, records in records_by_file.items():
        landing = Landing(
            spark, write_landing(tmp_path / "landing", records, file_name)
        )
        query = ingest.append_cleaned(
            landing.arriving_records(), landing.categories(), table, run
        )
        query.awaitTermination()
    assert_rows_equal(
        table.read(),
        as_tuples([make_listing(), make_listing(), make_listing(region="GB")]),
    )
    with pytest.raises(SettingError, match="a stream appends"):
        table.overwrite_partitions(make_df(spark, [make_listing()], CLEANED_SCHEMA))


def test_stream_rejects_table_written_by_batch_jobs(spark, new_table, tmp_path, run):
    table = new_table().create()
    table.overwrite(make_df(spark, [make_listing()], CLEANED_SCHEMA))
    landing = Landing(spark, write_landing(tmp_path / "landing", [record()]))
    with pytest.raises(SettingError, match="batch jobs"):
        ingest.append_cleaned(
            landing.arriving_records(), landing.categories(), table, run
        )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "inbox", RAW_RECORD_SCHEMA)
    output_dir = str(tmp_path / "first")
    source.deliver([record()] * 30_000)
    query = ingest.append_deduplicated(source.stream(), output_dir, run)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert spark.read.parquet(output_dir).count() == 1


def test_stream_config_does_not_leak_into_session(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", RAW_RECORD_SCHEMA)
    original_conf = spark.conf.getAll
    source.deliver([record()])
    stream_config = StreamRun(str(tmp_path / "checkpoint"), partitions=2)
    query = ingest.append_deduplicated(
        source.stream(), str(tmp_path / "first"), stream_config
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_deduplicates_redelivered_records_after_restart(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "inbox", RAW_RECORD_SCHEMA)
    output_dir = str(tmp_path / "first")
    first_batch = [record(), record(), record(likes=None)]
    second_batch = [
        record(source_file="US/again.csv", tags="new"),
        record(likes=None),
        record(likes=""),
    ]
    for records in (first_batch, second_batch):
        source.deliver(records)
        ingest.append_deduplicated(source.stream(), output_dir, run).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(output_dir).select("likes"), [("10",), (None,), ("",)]
    )
