"""CSV writer with options for a lossless round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trendstar.functions.paths import escape_partition_columns

# Nulls are written as empty fields and empty strings as "". Surrounding whitespace is preserved.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so cap each file at a size that one task can read.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `output_dir` with `df` as CSV, optionally partitioned by the given columns."""
    if partition_by:
        df = escape_partition_columns(df, partition_by).hint("rebalance", *partition_by)
    writer = (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**CSV_WRITE_OPTIONS)
    )
    writer.options(
        maxRecordsPerFile=RECORDS_PER_FILE, partitionOverwriteMode="static"
    ).csv(output_dir)
