"""Recover records rejected during cleaning by imputing invalid values from matching records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.operators.joins import lookup_join
from trendstar.plans.cleaning import clean_typed_records, parse_records
from trendstar.schemas import COUNT_COLUMNS
from trendstar.storage import materialize

VIDEO_DAY_KEY = ("video_id", "trending_date")
# For a given video and day, these values apply in every region. The category id does not.
REGION_INDEPENDENT_COLUMNS = (*COUNT_COLUMNS, "title", "channel_title", "publish_time")


def repair_records(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Impute invalid region-independent values in rejected records and return the cleaned rows.

    Values come from the most viewed record of the same video and day, in any region, that has all
    region-independent values. `repaired_columns` lists the imputed columns.
    """
    parsed_df = materialize(parse_records(records).dropna(subset=list(VIDEO_DAY_KEY)))
    null_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in REGION_INDEPENDENT_COLUMNS)
    )
    invalid_df = parsed_df.withColumn("repaired_columns", null_columns).filter(
        "repaired_columns <> ''"
    )
    keys_to_repair = materialize(invalid_df.select(*VIDEO_DAY_KEY).distinct())
    donors_df = (
        lookup_join(
            parsed_df.dropna(subset=list(REGION_INDEPENDENT_COLUMNS)),
            keys_to_repair,
            VIDEO_DAY_KEY,
            "left_semi",
        )
        .groupBy(*VIDEO_DAY_KEY)
        .agg(F.max(F.struct(*REGION_INDEPENDENT_COLUMNS)).alias("donor"))
    )
    repaired_df = lookup_join(
        invalid_df, materialize(donors_df), VIDEO_DAY_KEY
    ).withColumns(
        {name: F.coalesce(name, f"donor.{name}") for name in REGION_INDEPENDENT_COLUMNS}
    )
    return clean_typed_records(repaired_df, categories, keep=["repaired_columns"])
