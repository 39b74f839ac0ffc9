"""Flatten per-region category JSON documents into a single lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.cells import int32
from trendstar.schemas import CATEGORY_DOCUMENT_SCHEMA, CATEGORY_ITEM_SCHEMA

# A malformed document is treated as having no items.
JSON_READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def explode_category_items(documents_df: DataFrame) -> DataFrame:
    """Explode each document's `items` into (region, category_id, category_title) rows.

    Non-integer IDs and missing titles become null. Duplicate IDs are preserved.
    """
    items_df = documents_df.select("region", F.explode("items").alias("item"))
    parsed_df = items_df.withColumn(
        "item", F.from_json("item", CATEGORY_ITEM_SCHEMA, JSON_READ_OPTIONS)
    )
    return parsed_df.select(
        "region",
        int32(F.col("item.id")).alias("category_id"),
        F.col("item.snippet.title").alias("category_title"),
    )


def parse_category_documents(files_df: DataFrame) -> DataFrame:
    """Parse the JSON in (region, body) rows and flatten it with `explode_category_items`."""
    document = F.from_json("body", CATEGORY_DOCUMENT_SCHEMA, JSON_READ_OPTIONS)
    return explode_category_items(
        files_df.select("region", document["items"].alias("items"))
    )
