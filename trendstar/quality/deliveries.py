"""Profile raw delivered records and audit the results of cleaning them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions import cells
from trendstar.functions.measures import row_count, totals
from trendstar.operators.joins import lookup_join
from trendstar.plans.cleaning import (
    CATEGORY_KEY,
    CELL_PARSERS,
    parse_cell,
    titled_items,
)
from trendstar.schemas import SNAPSHOT_COLUMNS

DECIMAL_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
UTC_TIMESTAMP = cells.ISO_DATE + cells.ISO_MINUTE + cells.ISO_SECOND + "Z"
# One bit flag per inferable column type, narrowest type first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}

# Cells longer than this are replaced by their SHA-256 digest before the shuffle.
LONG_CELL_BYTES = 128


def find_rejected_records(raw_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Return the full records rejected by cleaning, with `bad_column`, `bad_value` and `problem`.

    These columns describe the first invalid cell: a missing value, an unparseable value, or an
    id that is unknown in the region's category document.
    """
    is_invalid = {name: parse_cell(name).isNull() for name in CELL_PARSERS}
    is_invalid["category_id"] = F.col("titled_items") == 0
    bad_column = F.coalesce(*(F.when(is_invalid[name], name) for name in CELL_PARSERS))
    bad_value = F.coalesce(
        *(F.when(F.col("bad_column") == name, F.col(name)) for name in is_invalid)
    )
    rejection_reason = (
        F.when(cells.text(F.col("bad_value")).isNull(), "missing")
        .when(
            F.expr("bad_column = 'category_id' AND category_number IS NOT NULL"),
            "unknown",
        )
        .otherwise("unreadable")
    )
    return (
        _with_category_match_count(raw_df, categories_df)
        .withColumn("bad_column", bad_column)
        .filter("bad_column IS NOT NULL")
        .withColumn("bad_value", bad_value)
        .select(
            *raw_df.columns,
            "bad_column",
            "bad_value",
            rejection_reason.alias("problem"),
        )
    )


def reconcile_row_counts(raw_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Reconcile row counts per source file: cleaned_rows = raw_rows - dropped_rows + extra_rows.

    Extra rows come from duplicate ids in a category document.
    """
    invalid_cell_count = sum(
        parse_cell(name).isNull().cast("int") for name in CELL_PARSERS
    )
    return (
        _with_category_match_count(raw_df, categories_df)
        .withColumn(
            "gives", F.when(invalid_cell_count == 0, F.col("titled_items")).otherwise(0)
        )
        .groupBy("region", "source_file")
        .agg(
            row_count("raw_rows"),
            F.expr("count_if(gives = 0) AS dropped_rows"),
            F.sum("gives").alias("cleaned_rows"),
        )
        .withColumn("extra_rows", F.expr("cleaned_rows - (raw_rows - dropped_rows)"))
    )


def audit_categories(raw_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Classify each region's category ids as ok, missing, repeated or unused.

    `titles_worldwide` above 1 indicates an id whose title differs between regions.
    """
    records_by_category = raw_df.groupBy(
        "region", parse_cell("category_id").alias("category_id")
    )
    title_counts_df = categories_df.groupBy("category_id").agg(
        F.count_distinct("category_title").alias("titles_worldwide")
    )
    status = (
        F.when(F.col("titled_items") == 0, "missing")
        .when(F.col("titled_items") > 1, "repeated")
        .when(F.col("raw_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        records_by_category.agg(row_count("raw_rows"))
        .unionByName(titled_items(categories_df), allowMissingColumns=True)
        .filter("category_id IS NOT NULL")
        .groupBy(*CATEGORY_KEY)
        .agg(*totals("titled_items", "raw_rows"))
        .join(title_counts_df, "category_id", "left")
        .fillna(0, ["titled_items", "raw_rows", "titles_worldwide"])
        .withColumn("status", status)
        .select(*CATEGORY_KEY, "titled_items", "raw_rows", "status", "titles_worldwide")
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per region and column."""
    cell = F.col("cell")
    value_key = F.when(
        F.octet_length(cell) > LONG_CELL_BYTES, F.sha2(cell, 256)
    ).otherwise(cell)
    return (
        raw_df.unpivot("region", list(SNAPSHOT_COLUMNS), "column_name", "cell")
        .groupBy("region", "column_name", F.length(cell).alias("length"), value_key)
        .agg(row_count("cells"))
        .groupBy("region", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.expr("sum(if(length IS NULL, cells, 0)) AS null_cells"),
            F.expr("sum(if(length = 0, cells, 0)) AS empty_cells"),
            F.count("length").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all of a column's non-empty cells, per source file.

    This shows where a single malformed cell would make schema inference fall back to string.
    """
    common_type_mask = F.bit_and("fitting_types")
    candidate_types = (
        F.when(common_type_mask.bitwiseAND(bit) != 0, name)
        for name, bit in TYPE_BITS.items()
    )
    return (
        raw_df.unpivot("source_file", list(CELL_PARSERS), "column_name", "cell")
        .withColumn("cell", cells.trimmed_text(F.col("cell")))
        .withColumn("fitting_types", _compatible_type_mask(F.col("cell")))
        .groupBy("source_file", "column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count("fitting_types").alias("cells"),
        )
    )


def build_delivery_calendar(
    raw_df: DataFrame, allowed_delay_days: int = 1
) -> DataFrame:
    """Report row counts and delays for every day from a region's first to last trending date.

    A row is late if it arrived more than `allowed_delay_days` after its trending date.
    """
    next_day = F.lead("day").over(Window.partitionBy("region").orderBy("day"))
    return (
        raw_df.select(
            "region", parse_cell("trending_date").alias("day"), "delivered_at"
        )
        .withColumn("delay", F.expr("datediff(CAST(delivered_at AS date), day)"))
        .groupBy("region", "day")
        .agg(
            row_count("rows"),
            F.count_if(F.col("delay") > allowed_delay_days).alias("late"),
            F.max("delay").alias("delay"),
        )
        .filter("delay IS NOT NULL")
        .withColumn("gap_end", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("gap_end", "day")))
        )
        .selectExpr(
            "region",
            "date_add(day, offset) AS trending_date",
            "if(offset = 0, rows, 0) AS row_count",
            "if(offset = 0, late, 0) AS late_rows",
            "if(offset = 0, delay, NULL) AS max_delay_days",
        )
    )


def _with_category_match_count(
    raw_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Add the number of titled category items matching each record's category id, or 0 if none."""
    item_counts_df = titled_items(categories_df).withColumnRenamed(
        "category_id", "category_number"
    )
    parsed_df = raw_df.withColumn("category_number", parse_cell("category_id"))
    joined_df = lookup_join(
        parsed_df, item_counts_df, ["region", "category_number"], "left"
    )
    return joined_df.fillna(0, ["titled_items"])


def _compatible_type_mask(cell: Column) -> Column:
    """Return the `TYPE_BITS` bitmask of all types that can hold a cell, or null for a null cell."""
    double_mask = TYPE_BITS["double"]
    bigint_mask = TYPE_BITS["bigint"] | double_mask
    int_mask = TYPE_BITS["int"] | bigint_mask
    is_timestamp = (
        cells.matches_pattern(cell, UTC_TIMESTAMP)
        & cell.try_cast("timestamp_ltz").isNotNull()
    )
    integral_mask = (
        F.when(cell.try_cast("int").isNotNull(), int_mask)
        .when(cell.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        F.when(cells.matches_pattern(cell, cells.INTEGER_PATTERN), integral_mask)
        .when(cells.matches_pattern(cell, DECIMAL_NUMBER), double_mask)
        .when(is_timestamp, TYPE_BITS["timestamp"])
        .when(cell.isNotNull(), 0)
    )
