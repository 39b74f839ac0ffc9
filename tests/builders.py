"""Builders for small test inputs. All videos, channels and links are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendstar.schemas import (
    CLEANED_SCHEMA,
    RAW_RECORD_SCHEMA,
    SNAPSHOT_COLUMNS,
    STAR_TABLES,
    TEXT,
    struct_of,
)

Rows = Iterable[Mapping | tuple]

CATEGORIES_SCHEMA = "region string, category_id int, category_title string"
DATASET_SCHEMAS = {
    "raw_snapshots": RAW_RECORD_SCHEMA,
    "cleaned_videos": CLEANED_SCHEMA,
    "category_files": struct_of(region=TEXT, path=TEXT, body=TEXT),
    "snapshot_files": struct_of(path=TEXT, region=TEXT, body=TEXT),
    "export_files": struct_of(path=TEXT, body=TEXT),
    **{f"dw_{table.name}": table.schema for table in STAR_TABLES},
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def record(**overrides: object) -> dict:
    """Build a valid raw record with optional overrides. The default cleans to `make_listing()`."""
    return {
        "video_id": "v",
        "trending_date": "24.05.01",
        "title": "Title",
        "channel_title": "Channel",
        "category_id": "1",
        "publish_time": "2024-01-01T23:13:01.000Z",
        "tags": "[none]",
        "views": "100",
        "likes": "10",
        "dislikes": "1",
        "comment_count": "2",
        "description": None,
        "region": "US",
        "source_file": "US/a.csv",
        "delivered_at": datetime(2024, 1, 6),
        **overrides,
    }


def make_listing(**overrides: object) -> dict:
    """Build a row of the cleaned table with optional overrides."""
    publish_date = overrides.get("publish_time", day(1))
    return {
        "video_id": "v",
        "title": "Title",
        "channel_title": "Channel",
        "category_title": "Music",
        "publish_time": publish_date,
        "trending_date": day(5),
        "views": 100,
        "likes": 10,
        "dislikes": 1,
        "comment_count": 2,
        "region": "US",
        "year": publish_date.year,
        "month": publish_date.month,
        **overrides,
    }


def as_tuples(rows: Iterable[Mapping]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def make_category_json(*categories: tuple[object, str | None]) -> str:
    """Serialize (id, title) pairs as a category JSON document."""
    items = [
        {"kind": "item", "id": id_, "snippet": {"title": title}}
        for id_, title in categories
    ]
    return json.dumps({"kind": "list", "items": items}, indent=1)


def make_snapshot_csv(records: Iterable[Mapping]) -> str:
    """Serialize records as the contents of a snapshot CSV file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, SNAPSHOT_COLUMNS, extrasaction="ignore", quoting=csv.QUOTE_ALL
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_landing(folder: Path, records: list[dict], file_name: str = "a.csv") -> str:
    """Write records to per-region landing folders, each with a file mapping category 1 to Music."""
    for region in {row["region"] for row in records}:
        files = {
            file_name: make_snapshot_csv(
                row for row in records if row["region"] == region
            ),
            f"{region}_category_id.json": make_category_json(("1", "Music")),
        }
        write_files(folder / region, files)
    return str(folder)


def write_dataset(folder: Path, **tables: Rows) -> str:
    """Write a Parquet dataset with the given rows. Unspecified tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def data_files(folder: str) -> set[Path]:
    """Return the Parquet files in a table's partitions. Spark file names are unique per write."""
    return set(Path(folder).glob("*=*/**/*.parquet"))
