"""Readers for a dataset directory, which stores each pipeline stage as a `<name>.parquet` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendstar.functions.paths import unescape_partition_columns
from trendstar.schemas import (
    CLEANED_SCHEMA,
    KEY_BLOCK,
    PUBLISH_MONTH,
    RAW_RECORD_SCHEMA,
    TEXT,
    StarTable,
    struct_of,
)
from trendstar.sources.categories import parse_category_documents
from trendstar.storage import HadoopPath, literal_path

RAW_TABLE = "raw_snapshots"
CATEGORY_TABLE = "category_files"
CLEANED_TABLE = "cleaned_videos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def warehouse_table_name(table: StarTable) -> str:
    """Return the name of a star schema table within a dataset."""
    return f"dw_{table.name}"


def read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the `schema` columns of a table stored as a single file or a partitioned directory."""
    path = table_path(data_dir, name)
    df = (
        spark.read.schema(schema)
        .parquet(literal_path(path))
        .select(*schema.fieldNames())
    )
    return unescape_partition_columns(df, HadoopPath(spark, path).partition_columns())


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned records, with CSV fields as strings."""
    return read(spark, data_dir, RAW_TABLE, RAW_RECORD_SCHEMA)


def cleaned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned table written by previous runs."""
    return read(spark, data_dir, CLEANED_TABLE, CLEANED_SCHEMA)


def read_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each region's category document as an unparsed JSON string."""
    return read(spark, data_dir, CATEGORY_TABLE, struct_of(region=TEXT, body=TEXT))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the category items of all regions."""
    return parse_category_documents(read_category_documents(spark, data_dir))


def read_archived_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that stores one file's path and contents per row."""
    return read(spark, data_dir, name, struct_of(path=TEXT, body=TEXT))


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *tables: StarTable
) -> list[DataFrame]:
    """Read the given warehouse tables as of the latest load."""
    return [
        read(spark, data_dir, warehouse_table_name(table), table.schema)
        for table in tables
    ]


def read_unvalidated_warehouse_table(
    spark: SparkSession, data_dir: str, table: StarTable
) -> DataFrame:
    """Read a warehouse table with the schema inferred from its files, for validation."""
    df = spark.read.parquet(
        literal_path(table_path(data_dir, warehouse_table_name(table)))
    )
    return df.drop(PUBLISH_MONTH, KEY_BLOCK)
