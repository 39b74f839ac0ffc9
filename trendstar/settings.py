"""Size thresholds for choosing execution strategies. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured in-memory size of a table that can be broadcast.
BROADCAST_BYTES = Setting("spark.trendstar.broadcastBytes", 32 * 2**20)
# Minimum row count at which a skewed join key is worth splitting.
HOT_KEY_ROWS = Setting("spark.trendstar.hotKeyRows", 10_000)
# Splitting a multiline CSV file across tasks costs far more than reading it in one task. A file is
# split for size only if it exceeds both this size and this multiple of the average bytes per task.
WHOLE_CSV_BYTES = Setting("spark.trendstar.wholeCsvBytes", 2**30)
WHOLE_CSV_SHARES = Setting("spark.trendstar.wholeCsvShares", 16)
# Materialized rows are written to a partition without a shuffle if that adds at most one extra
# file per this many rows.
ROWS_PER_EXTRA_FILE = Setting("spark.trendstar.rowsPerExtraFile", 2_500)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
