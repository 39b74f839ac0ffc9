"""Report on the web hosts linked from trending video descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.cells import text
from trendstar.functions.text import hosts_in, plain_host


def aggregate_link_hosts(records: DataFrame) -> DataFrame:
    """Count the distinct videos, regions and channels that link to each web host."""
    return (
        records.filter("video_id <> ''")
        .withColumn("host", F.explode(hosts_in(F.col("description"))))
        .withColumn("host", plain_host(F.col("host")))
        .filter("host <> ''")
        .groupBy("host")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("region").alias("regions"),
            F.count_distinct(text(F.col("channel_title"))).alias("channels"),
        )
    )
