"""Compact the small files left by table appends into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join
from trendstar.sinks.tables import (
    FILE_NUMBER,
    Partition,
    StoredTable,
    get_catalog_table,
)
from trendstar.storage import frees_scratch, materialize

ROWS_PER_FILE = 1_000_000


@frees_scratch
def compact_table(
    spark: SparkSession, table_name: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each catalog table partition into the fewest files of at most `rows_per_file` rows.

    The data is unchanged, and already compacted partitions are skipped. Safe to rerun after an
    interruption. Returns `files_before` and `files_after` for each partition.
    """
    table = get_catalog_table(spark, table_name)
    if rows_per_file < 1 or not table.partition_by:
        raise SettingError(
            "compaction takes a partitioned table, and at least one row per file"
        )
    table.finish_rewrite()
    counts_before = materialize(_count_files_per_partition(table, "files_before"))
    file_row_counts = materialize(
        _with_file_metadata(table.read()).groupBy(*table.partition_by, "file").count()
    )
    partition_stats = file_row_counts.groupBy(*table.partition_by).agg(
        F.ceil(F.sum("count") / rows_per_file).alias("fewest"),
        F.max("count").alias("fullest"),
    )
    is_compact = F.expr(f"files_before <=> fewest AND fullest <= {rows_per_file}")
    to_compact = counts_before.join(
        partition_stats, list(table.partition_by), "left"
    ).filter(~is_compact)
    if partitions := table.partitions_of(to_compact):
        numbered_df = _with_file_numbers(
            table, partitions, file_row_counts, rows_per_file
        )
        table.rewrite(numbered_df, may_empty=partitions, rows_per_file=rows_per_file)
    table.forget_staged_rows()
    return materialize(
        counts_before.join(
            _count_files_per_partition(table, "files_after"), list(table.partition_by)
        )
    )


def _count_files_per_partition(table: StoredTable, alias: str) -> DataFrame:
    return table.data_files().groupBy(*table.partition_by).agg(row_count(alias))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "_metadata.file_path AS file", "_metadata.row_index")


def _with_file_numbers(
    table: StoredTable,
    partitions: set[Partition],
    file_row_counts: DataFrame,
    rows_per_file: int,
) -> DataFrame:
    """Assign output file numbers per partition, using input file offsets to avoid sorting rows."""
    running_total = F.sum("count").over(
        Window.partitionBy(*table.partition_by).orderBy("file")
    )
    file_offsets = file_row_counts.select(
        "file", (running_total - F.col("count")).alias("rows_before")
    )
    file_number = F.expr(f"(rows_before + row_index) DIV {rows_per_file}").alias(
        FILE_NUMBER
    )
    joined_df = lookup_join(
        _with_file_metadata(table.read(partitions)), file_offsets, ["file"]
    )
    return joined_df.select(*table.schema.fieldNames(), file_number)
