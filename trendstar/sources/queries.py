"""Queries that read a dataset's source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar.sandbox import Sandbox
from trendstar.schemas import SNAPSHOT_COLUMNS


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all regions' multiline CSV records as strings, with their source path and region."""
    landing = Sandbox(spark, data_dir).landing_of_files()
    return landing.records().selectExpr(
        "source_file AS path", "region", *SNAPSHOT_COLUMNS
    )


def read_category_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all regions' nested category documents into one lookup table."""
    return Sandbox(spark, data_dir).landing_of_categories().categories()
