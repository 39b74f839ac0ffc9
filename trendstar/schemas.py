"""Schema definitions for the raw, cleaned and star schema layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from trendstar.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatchError` unless column names and types match, ignoring order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"{table_name} differs from its declared schema: "
            f"missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )


# A video's cumulative worldwide counts as of a trending day.
COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
COUNT_TYPES = dict.fromkeys(COUNT_COLUMNS, BIGINT)

# The columns of a source CSV record, in file order.
SNAPSHOT_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    *COUNT_COLUMNS,
    "description",
)
# The columns required by the cleaning step.
REQUIRED_COLUMNS = tuple(
    name for name in SNAPSHOT_COLUMNS if name not in ("tags", "description")
)

RAW_RECORD_SCHEMA = struct_of(
    **dict.fromkeys(SNAPSHOT_COLUMNS, TEXT),
    region=TEXT,
    source_file=TEXT,
    delivered_at=TimestampNTZType(),
)

# Items are parsed individually from JSON strings so a malformed item does not affect the others.
CATEGORY_DOCUMENT_SCHEMA = struct_of(items=ArrayType(TEXT))
CATEGORY_ITEM_SCHEMA = struct_of(id=TEXT, snippet=struct_of(title=TEXT))

CLEANED_SCHEMA = struct_of(
    video_id=TEXT,
    title=TEXT,
    channel_title=TEXT,
    category_title=TEXT,
    publish_time=DATE,
    trending_date=DATE,
    **COUNT_TYPES,
    region=TEXT,
    year=INT,
    month=INT,
)
CLEANED_PARTITION_COLUMNS = ("region", "year", "month")

# A listing is one video on one region's trending list on one day.
LISTING_KEY = ("region", "video_id", "trending_date")


@dataclass(frozen=True)
class StarTable:
    """A star schema table definition: warehouse name, export directory, schema and primary key."""

    name: str
    folder: str
    schema: StructType
    primary_key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The first primary key column, which for a dimension is the entire primary key."""
        return self.primary_key[0]

    @property
    def attributes(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [name for name in self.columns if name not in self.primary_key]


def _define_dimension(
    name: str, schema: StructType, folder: str | None = None
) -> StarTable:
    return StarTable(name, folder or name, schema, (schema.fieldNames()[0],))


VIDEO_DIM = _define_dimension(
    "video_dim", struct_of(video_key=BIGINT, video_id=TEXT, video_title=TEXT)
)
CHANNEL_DIM = _define_dimension(
    "channel_dim", struct_of(channel_key=BIGINT, channel_title=TEXT)
)
CATEGORY_DIM = _define_dimension(
    "category_dim", struct_of(category_key=BIGINT, category_title=TEXT)
)
REGION_DIM = _define_dimension("region_dim", struct_of(region_key=BIGINT, region=TEXT))
DATE_DIM = _define_dimension(
    "date_dim",
    struct_of(publish_time_key=TEXT, publish_time=DATE, year=INT, month=INT, day=INT),
    folder="publish_date_dim",
)
VIDEO_FACT = StarTable(
    name="video_fact",
    folder="video_fact",
    schema=struct_of(
        video_key=BIGINT,
        category_key=BIGINT,
        channel_key=BIGINT,
        publish_time_key=TEXT,
        region_key=BIGINT,
        **COUNT_TYPES,
        start_trending_date=DATE,
        end_trending_date=DATE,
    ),
    primary_key=(
        "video_key",
        "category_key",
        "channel_key",
        "publish_time_key",
        "region_key",
    ),
)

# Dimensions with sequential surrogate keys; the date dimension's key is derived from its date.
NUMBERED_DIMENSIONS = (VIDEO_DIM, CHANNEL_DIM, CATEGORY_DIM, REGION_DIM)
DIMENSIONS = (*NUMBERED_DIMENSIONS, DATE_DIM)
STAR_TABLES = (*DIMENSIONS, VIDEO_FACT)

# Columns used only to partition star schema tables stored in the data lake.
PUBLISH_MONTH = "publish_month"
KEY_BLOCK = "key_block"
