"""Parse raw text records into typed rows and enrich them with category titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions import cells
from trendstar.operators.joins import lookup_join
from trendstar.schemas import CLEANED_SCHEMA, COUNT_COLUMNS

# Required columns and their parsers, in the order that validation errors are reported.
CELL_PARSERS = {
    "video_id": cells.text,
    "title": cells.trimmed_text,
    "channel_title": cells.text,
    "category_id": cells.int32,
    "publish_time": cells.utc_date,
    "trending_date": cells.trending_day,
    **dict.fromkeys(COUNT_COLUMNS, cells.int64),
}

# Category ids are region-specific.
CATEGORY_KEY = ("region", "category_id")


def parse_cell(name: str) -> Column:
    """Parse the named column, returning null for missing or malformed values."""
    return CELL_PARSERS[name](F.col(name))


def clean(
    records: DataFrame, categories: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Transform batch or streaming records into rows of the cleaned table.

    Records with a missing or malformed required value are dropped. Every other record produces
    one row per category item that matches its region and category id and has a title. Duplicates
    are retained. The columns in `keep` are passed through.
    """
    return clean_typed_records(parse_records(records, keep), categories, keep)


def parse_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply `parse_cell` to each required column, passing through `region` and `keep` columns."""
    # Use a generator, or Spark would parse each value twice: in the filter and in the projection.
    values = F.struct(*(parse_cell(name).alias(name) for name in CELL_PARSERS))
    return records.select("region", *keep, F.inline(F.array(values)))


def clean_typed_records(
    parsed_df: DataFrame, categories: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build cleaned rows from `parse_records` output, dropping those with a null required value."""
    valid_df = parsed_df.dropna(subset=list(CELL_PARSERS))
    titled_categories = categories.filter("category_title IS NOT NULL")
    return (
        lookup_join(valid_df, titled_categories, CATEGORY_KEY)
        .withColumns({"year": F.year("publish_time"), "month": F.month("publish_time")})
        .select(*CLEANED_SCHEMA.fieldNames(), *keep)
    )


def titled_items(categories: DataFrame) -> DataFrame:
    """Count the cleaned rows a record produces (join fan-out) by region and numeric category id."""
    valid_categories = categories.filter("category_id IS NOT NULL")
    return valid_categories.groupBy(*CATEGORY_KEY).agg(
        F.count("category_title").alias("titled_items")
    )


def find_duplicate_category_ids(categories: DataFrame) -> DataFrame:
    """Return category ids that are duplicated within a region and therefore cause join fan-out."""
    return titled_items(categories).filter("titled_items > 1")
