"""Build the star schema from cleaned rows: five dimensions and a fact table of peak counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.dates import date_key
from trendstar.functions.measures import max_counts
from trendstar.operators.joins import lookup_join
from trendstar.operators.ranking import with_global_row_number
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    COUNT_COLUMNS,
    DATE_DIM,
    DIMENSIONS,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
    StarTable,
)
from trendstar.session import run_concurrently
from trendstar.storage import materialize

# Maps some or all of the star schema's tables to their DataFrames.
StarSchema = Mapping[StarTable, DataFrame]

# The natural key of a fact row, excluding the video title.
FACT_NATURAL_KEY = (
    "video_id",
    "category_title",
    "channel_title",
    "publish_time",
    "region",
)
# The natural key columns that correspond to the fact table's five foreign keys.
NATURAL_KEY_COLUMNS = (
    "video_id",
    "video_title",
    "channel_title",
    "category_title",
    "region",
    "publish_time",
)
# Dimensions with a single-column natural key, with the small tables first.
SINGLE_ATTRIBUTE_DIMENSIONS = (CATEGORY_DIM, REGION_DIM, CHANNEL_DIM)


def build_star(
    cleaned_df: DataFrame, *, by_title: bool = False, with_names: bool = False
) -> StarSchema:
    """Build all six tables from a single scan of the cleaned rows. See `build_fact` for options."""
    summary_df = materialize(summarize(cleaned_df))
    dimensions = build_dimensions(summary_df)
    fact_df = build_fact(
        summary_df, dimensions, by_title=by_title, with_names=with_names
    )
    return {**dimensions, VIDEO_FACT: fact_df}


def fact_measures() -> list[Column]:
    """Return the aggregate expressions for fact rows. Each count's maximum is taken independently."""
    return [
        *max_counts(*COUNT_COLUMNS),
        F.min("start_trending_date").alias("start_trending_date"),
        F.max("end_trending_date").alias("end_trending_date"),
    ]


def to_daily_facts(cleaned_df: DataFrame) -> DataFrame:
    """Convert cleaned rows to facts that start and end on their trending date."""
    trending_date = F.col("trending_date")
    return cleaned_df.withColumns(
        {"start_trending_date": trending_date, "end_trending_date": trending_date}
    )


def summarize(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate across dates to one row per `FACT_NATURAL_KEY` and title.

    The result contains everything needed to build the star schema.
    """
    return (
        to_daily_facts(cleaned_df)
        .groupBy(*FACT_NATURAL_KEY, "title")
        .agg(*fact_measures())
    )


def get_distinct_dimension_values(df: DataFrame, dimension: StarTable) -> DataFrame:
    """Return a dimension's distinct values from cleaned or summarised rows, without keys."""
    if dimension == DATE_DIM:
        return df.select("publish_time").distinct()
    return (
        df.withColumnRenamed("title", "video_title")
        .select(*dimension.attributes)
        .distinct()
    )


def assign_dimension_keys(
    values_df: DataFrame, dimension: StarTable, first_key: int = 1
) -> DataFrame:
    """Assign keys to distinct values: sequential surrogate keys in code point order, or date keys."""
    if dimension == DATE_DIM:
        keyed_df = values_df.withColumns(
            {
                "publish_time_key": date_key("publish_time"),
                "year": F.year("publish_time"),
                "month": F.month("publish_time"),
                "day": F.dayofmonth("publish_time"),
            }
        )
    else:
        keyed_df = with_global_row_number(
            values_df, dimension.attributes, dimension.key, first_key
        )
    return keyed_df.select(*dimension.columns)


def build_dimension(df: DataFrame, dimension: StarTable) -> DataFrame:
    """Build a dimension table. Keys depend only on its values, not on row order or partitioning."""
    return assign_dimension_keys(
        get_distinct_dimension_values(df, dimension), dimension
    )


def build_dimensions(df: DataFrame) -> StarSchema:
    """Build the five dimension tables concurrently."""
    return run_concurrently(
        df.sparkSession, lambda table: build_dimension(df, table), DIMENSIONS
    )


def resolve_keys(
    df: DataFrame, dimensions: StarSchema, *, by_title: bool = False
) -> DataFrame:
    """Add the five dimension keys to rows that contain natural keys.

    Each row is repeated for every title of its video. With `by_title`, it matches only its own.
    """
    keyed_df = _with_video_and_date_keys(
        _with_single_attribute_keys(df, dimensions), dimensions, by_title, df
    )
    return keyed_df.drop("video_title")


def build_fact(
    summary_df: DataFrame,
    dimensions: StarSchema,
    *,
    by_title: bool = False,
    with_names: bool = False,
) -> DataFrame:
    """Build the fact table from the output of `summarize`.

    All titles of a renamed video share the same facts, so a report on any title covers the whole
    video. With `by_title`, each title keeps only its own date range and peak counts. Rows are
    aggregated before the video key join, which produces the same facts from far fewer joined rows.
    `with_names` also retains `NATURAL_KEY_COLUMNS`, which is cheaper than joining them back later.
    """
    fact_df = _with_single_attribute_keys(summary_df, dimensions)
    if not by_title:
        # A single shuffle on video_id serves both this aggregation and the following join.
        natural_keys = FACT_NATURAL_KEY if with_names else ("video_id", "publish_time")
        surrogate_keys = (table.key for table in SINGLE_ATTRIBUTE_DIMENSIONS)
        fact_df = (
            fact_df.repartition("video_id")
            .groupBy(*natural_keys, *surrogate_keys)
            .agg(*fact_measures())
        )
    keyed_df = _with_video_and_date_keys(fact_df, dimensions, by_title, summary_df)
    return keyed_df.select(
        *VIDEO_FACT.columns, *(NATURAL_KEY_COLUMNS if with_names else ())
    )


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join the natural key columns onto every fact row. They are null for orphaned foreign keys."""
    denormalized_df = fact_df = star[VIDEO_FACT]
    # Run the joins that may shuffle first, adding the long video titles only in the last of those.
    for table in (CHANNEL_DIM, VIDEO_DIM, CATEGORY_DIM, REGION_DIM, DATE_DIM):
        denormalized_df = lookup_join(
            denormalized_df, star[table], [table.key], "left", keys_from=fact_df
        )
    return denormalized_df.select(*VIDEO_FACT.columns, *NATURAL_KEY_COLUMNS)


def _with_single_attribute_keys(df: DataFrame, dimensions: StarSchema) -> DataFrame:
    keyed_df = df
    for table in SINGLE_ATTRIBUTE_DIMENSIONS:
        keyed_df = lookup_join(
            keyed_df, dimensions[table], table.attributes, keys_from=df
        )
    return keyed_df


def _with_video_and_date_keys(
    df: DataFrame, dimensions: StarSchema, by_title: bool, keys_from: DataFrame
) -> DataFrame:
    """Add the video and date keys. Apply this last, because the video join can fan out rows."""
    videos_df = dimensions[VIDEO_DIM].withColumn("title", F.col("video_title"))
    join_keys = ["video_id", "title"] if by_title else ["video_id"]
    titles_df = videos_df.select("video_key", "video_title", *join_keys)
    keyed_df = lookup_join(df, titles_df, join_keys, keys_from=keys_from)
    return keyed_df.withColumn("publish_time_key", date_key("publish_time"))
