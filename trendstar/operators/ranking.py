"""Row numbers and running totals that avoid sorting an entire group in a single task.

Rows are range-partitioned, which splits large groups as needed. The partitions are materialized
so that their boundaries cannot change between reads. Each row's result is its result within the
partition plus an offset accumulated over the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join
from trendstar.storage import materialize

SortKeys = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so group size
    does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n}")


def with_global_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in global sort order, beginning at `start`."""
    partitioned = _range_partition_and_sort(df, order_by)
    stats = _collect_partition_aggregates(partitioned, F.count("*"), F.min("_id"))
    first_row_numbers = accumulate((size for size, _ in stats.values()), initial=start)
    offsets = {
        partition_id: first - stats[partition_id][1]
        for partition_id, first in zip(stats, first_row_numbers)
    }
    return partitioned.withColumn(
        output_col, F.col("_id") + _lookup_by_partition(offsets, "bigint")
    ).drop("_slice", "_id")


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Group columns must not be null. `order_by` should have no ties, since tied rows all land in
    the same partition.
    """
    partitioned = _range_partition_and_sort(df, [*group_by, *order_by])
    join_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned.groupBy(*join_keys)
        .agg(row_count("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *join_keys,
            (preceding_rows + 1 - F.col("_first_id")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return lookup_join(partitioned, materialize(offsets), join_keys).select(
        *df.columns, F.expr("_id + _shift AS position"), "group_size"
    )


def with_running_totals(
    df: DataFrame, order_by: SortKeys, columns: Sequence[str]
) -> DataFrame:
    """Add a cumulative `running_<column>` and a grand `total_<column>` for integer `columns`.

    `order_by` must have no ties. Sums use 38-digit decimals to avoid overflow.
    """
    sum_type = "decimal(38, 0)"
    partitioned = _range_partition_and_sort(df, order_by)
    sums = [F.sum(F.col(column).cast(sum_type)) for column in columns]
    partition_sums = _collect_partition_aggregates(partitioned, *sums)
    running_window = Window.partitionBy("_slice").orderBy(*order_by)
    new_columns = {}
    for index, column in enumerate(columns):
        *offsets, total = accumulate(
            (int(row[index]) for row in partition_sums.values()), initial=0
        )
        offset = _lookup_by_partition(dict(zip(partition_sums, offsets)), sum_type)
        new_columns[f"running_{column}"] = offset + sums[index].over(running_window)
        new_columns[f"total_{column}"] = F.expr(f"CAST({total} AS {sum_type})")
    return partitioned.withColumns(new_columns).drop("_slice", "_id")


def _range_partition_and_sort(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Materialize sorted rows with a partition id (`_slice`) and an `_id` consecutive within it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _collect_partition_aggregates(
    partitioned: DataFrame, *aggregates: Column
) -> dict[int, tuple]:
    """Collect one row of aggregates per shuffle partition, keyed and ordered by partition id."""
    rows = partitioned.groupBy("_slice").agg(*aggregates).collect()
    return {row[0]: row[1:] for row in sorted(rows)}


def _lookup_by_partition(values: dict[int, int], dtype: str) -> Column:
    """Return an expression that looks up each row's partition id in `values`."""
    values_sql = ", ".join(
        str(values.get(i, 0)) for i in range(max(values, default=0) + 1)
    )
    return F.expr(f"CAST(array({values_sql}) AS array<{dtype}>)[_slice]")
