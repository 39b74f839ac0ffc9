"""Helpers to start streaming queries, deduplicate streams and upsert micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendstar.operators.joins import lookup_join
from trendstar.session import session_settings
from trendstar.settings import SHUFFLE_PARTITIONS
from trendstar.sinks.tables import StoredTable
from trendstar.storage import HadoopPath, drop_materialized, materialize

# State never expires, so store it on disk in RocksDB rather than on the heap. Changelog
# checkpointing uploads only the state changes after each micro-batch.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger and shuffle settings for a streaming query.

    Without an `interval`, such as "10 minutes", the query processes all available data and stops.
    `partitions` overrides the session's shuffle partition count. Each partition has its own state
    store, and the count is fixed when the query first starts.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {SHUFFLE_PARTITIONS.name: str(self.partitions)} if self.partitions else {}
        )
        with session_settings(spark, {**ROCKSDB_STATE_STORE_CONF, **shuffle_conf}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow
    batch is deduplicated first to reduce skew from heavily duplicated rows. The state store
    holds only each row's SHA-224 digest, which distinguishes nulls from empty strings.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    digest = F.unhex(F.sha2(F.to_json(F.struct(*stream.columns)), 224))
    hashed_df = stream.mapInArrow(deduplicate_arrow_batches, stream.schema).withColumn(
        "row_digest", digest
    )
    return hashed_df.dropDuplicates(["row_digest"]).drop("row_digest")


def merge_batches(
    stream: DataFrame,
    table: StoredTable,
    config: StreamRun,
    *,
    key: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    reach: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into `table`, rewriting only affected partitions.

    `summarize` aggregates a batch into updates with the table's columns. `combine` merges them
    with existing rows that have the same `key`. Existing rows are looked up in `reach(updates)`
    if `reach` is given, and otherwise in the partitions that the updates belong to.
    """

    def upsert_batch(updates: DataFrame, batch_label: str) -> None:
        existing_df = (
            reach(updates) if reach else table.read(table.partitions_of(updates))
        )
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*key).alias("key")
        keyed_df = existing_df.select("*", join_key)
        matched_df = lookup_join(
            keyed_df, updates.select(join_key), ["key"], "left_semi"
        ).drop("key")
        table.exchange(
            matched_df,
            combine(matched_df.union(updates.select(*matched_df.columns))),
            batch_label,
        )

    return foreach_batch_idempotent(stream, table, config, summarize, upsert_batch)


def foreach_batch_idempotent(
    stream: DataFrame,
    table: StoredTable,
    config: StreamRun,
    summarize: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch's summary and label to `write_batch`.

    `write_batch` must end by rewriting the table with that label, which records the last batch.
    If Spark replays a batch after a failure, any pending rewrite is completed, but the batch is
    never merged twice.
    """
    spark = table.create().spark
    checkpoint = HadoopPath(spark, config.checkpoint).path

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch: evaluating it is what commits the stream's state.
        updates = materialize(summarize(batch_df), read_in=spark)
        batch_label = f"batch {batch_id} of {checkpoint}"
        table.finish_rewrite()
        if table.last_label() != batch_label:
            write_batch(updates, batch_label)
        drop_materialized(updates)

    return config.start(
        spark, stream.writeStream.outputMode("update").foreachBatch(process_batch)
    )
