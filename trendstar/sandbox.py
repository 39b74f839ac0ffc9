"""A temporary data lake for running jobs against a read-only dataset.

Jobs consume landing files, catalog tables, streams and a database. A sandbox stages all of a
dataset's rows, unchanged, in whichever form a job requires.
"""

from __future__ import annotations

import atexit
import math
import uuid
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.functions.dates import week_start
from trendstar.functions.paths import escape_file_name, escape_partition_columns
from trendstar.jobs.merge import stored_star_table
from trendstar.schemas import SNAPSHOT_COLUMNS, StarTable
from trendstar.session import run_concurrently
from trendstar.sinks.csv_files import RECORDS_PER_FILE, CSV_WRITE_OPTIONS
from trendstar.sinks.files import unpack_files
from trendstar.sinks.tables import StoredTable, TableFactory, cleaned_table, raw_table
from trendstar.sinks.warehouse import Warehouse, in_process_warehouse
from trendstar.sources import dataset
from trendstar.sources.landing import CATEGORY_FILE_SUFFIX, Landing
from trendstar.storage import (
    PARQUET_CODEC,
    HadoopPath,
    count_input_files,
    literal_path,
    create_scratch_dir,
)
from trendstar.streaming.runner import StreamRun

# Isolates sandbox tables from production tables. Safe to drop when no sandbox is in use.
SANDBOX_DATABASE = "trendstar_sandbox"
# Session config key for a scratch database's JDBC URL. Its star schema tables are overwritten.
SANDBOX_JDBC_URL = "spark.trendstar.sandbox.jdbcUrl"
REPLAY_BATCHES = 3


class Sandbox:
    """An isolated workspace with directories in shared scratch space and unique table names."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_dir(spark, "sandbox")
        self._suffix = uuid.uuid4().hex[:12]

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, factory: TableFactory) -> StoredTable:
        """Define a sandbox table using `factory` without creating it. It is dropped at exit."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {SANDBOX_DATABASE} LOCATION :location",
            args={"location": HadoopPath(self.spark, self.folder("database")).path},
        )
        table = factory(
            self.spark, f"{SANDBOX_DATABASE}.{name}_{self._suffix}", self.folder(name)
        )
        atexit.register(_unregister_table, table)
        return table

    def new_cleaned_table(self) -> StoredTable:
        return self.table("cleaned_videos", cleaned_table)

    def filled_cleaned_table(self) -> StoredTable:
        """Write the dataset's cleaned rows and register them as a partitioned external table."""
        table = self.new_cleaned_table()
        df = dataset.cleaned_videos(self.spark, self.data_dir)
        return _register_table(table, table.clustered(df))

    def weekly_cleaned_table(self) -> StoredTable:
        """Like `filled_cleaned_table`, but write one file per trending week to simulate appends."""
        table = self.new_cleaned_table()
        df = dataset.cleaned_videos(self.spark, self.data_dir)
        week = week_start("trending_date")
        weeks = [row[0] for row in df.select(week).distinct().collect()] or [None]
        partition_id = F.array_position(F.lit(weeks).cast("array<date>"), week).cast(
            "int"
        )
        return _register_table(table, df.repartitionById(len(weeks), partition_id))

    def filled_raw_table(self) -> StoredTable:
        """Copy the dataset's raw records into a sandbox table."""
        table = self.table("raw_snapshots", raw_table)
        df = dataset.read_raw_records(self.spark, self.data_dir)
        return _register_table(table, table.clustered(df))

    def star_tables(self, *tables: StarTable) -> dict[StarTable, StoredTable]:
        """Copy the given warehouse tables from the dataset into sandbox tables."""

        def copy_table(table: StarTable) -> StoredTable:
            stored_table = self.table(
                table.name, partial(stored_star_table, table=table)
            ).create()
            stored_table.overwrite(
                *dataset.read_warehouse_tables(self.spark, self.data_dir, table)
            )
            return stored_table

        return run_concurrently(self.spark, copy_table, tables)

    def landing_of_categories(self, *regions: str) -> Landing:
        """Create a landing zone with all category documents and a directory per given region."""
        root = self.folder("landing")
        for folder in (
            root,
            *(f"{root}/{escape_file_name(region)}" for region in regions),
        ):
            HadoopPath(self.spark, folder).make_folder()
        path = F.concat("region", F.lit("/"), "region", F.lit(CATEGORY_FILE_SUFFIX))
        documents = dataset.read_category_documents(self.spark, self.data_dir)
        unpack_files(documents.withColumn("path", path), root)
        return Landing(self.spark, root)

    def landing_of_files(self, *regions: str) -> Landing:
        """Extend `landing_of_categories` with the snapshot files for `regions` (default: all)."""
        landing = self.landing_of_categories(*regions)
        files = dataset.read_archived_files(self.spark, self.data_dir, "snapshot_files")
        if regions:
            files = files.filter(F.substring_index("path", "/", 1).isin(*regions))
        unpack_files(files, landing.root)
        return landing

    def landing_of_records(self) -> Landing:
        """Extend `landing_of_categories` with the raw records as CSV, partitioned by region."""
        landing = self.landing_of_categories()
        records = dataset.read_raw_records(self.spark, self.data_dir).select(
            *SNAPSHOT_COLUMNS, "region"
        )
        # Landing file readers strip leading whitespace, so fields must be quoted to preserve it.
        writer = escape_partition_columns(records, ["region"]).write.options(
            **CSV_WRITE_OPTIONS
        )
        writer = writer.options(quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE)
        writer.mode("append").partitionBy("region").csv(landing.root)
        return landing

    def exported_star(self, prefix: str = "") -> str:
        """Unpack the export files whose path starts with `prefix` and return their directory."""
        folder = self.folder("exports")
        files = dataset.read_archived_files(self.spark, self.data_dir, "export_files")
        unpack_files(files.filter(F.col("path").startswith(prefix)), folder)
        return folder

    def replay(self, df: DataFrame) -> DataFrame:
        """Replay `df` as a file stream, split round-robin so every micro-batch has late data."""
        folder = self.folder("arrivals")
        batched_df = df.withColumn(
            "arrival", F.monotonically_increasing_id() % REPLAY_BATCHES
        )
        batched_df.write.partitionBy("arrival").parquet(folder)
        options = {"path": literal_path(folder), "recursiveFileLookup": "true"}
        staged_df = self.spark.read.load(format="parquet", schema=df.schema, **options)
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch(staged_df)
        )
        return reader.load(format="parquet", schema=df.schema, **options)

    def stream_run(self) -> StreamRun:
        """Configure a first run with one state store per core; more only add per-batch overhead."""
        cores = self.spark.sparkContext.defaultParallelism
        return StreamRun(self.folder("checkpoint"), partitions=cores)

    def warehouse(self) -> AbstractContextManager[Warehouse]:
        """Open the configured scratch database, falling back to a new in-process one."""
        url = self.spark.conf.get(SANDBOX_JDBC_URL, None)
        return (
            nullcontext(Warehouse(self.spark, url))
            if url
            else in_process_warehouse(self.spark)
        )


def _register_table(table: StoredTable, df: DataFrame) -> StoredTable:
    writer = escape_partition_columns(df, table.partition_by).write
    writer.partitionBy(*table.partition_by).parquet(
        table.location, compression=PARQUET_CODEC
    )
    return table.create()


def _unregister_table(table: StoredTable) -> None:
    """Drop the table so a persistent metastore does not point to a deleted scratch directory."""
    if SparkContext._active_spark_context is table.spark.sparkContext:
        table.spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def files_per_batch(df: DataFrame) -> int:
    """Return the number of files per trigger needed to replay `df` in `REPLAY_BATCHES` batches."""
    return max(1, math.ceil(count_input_files(df) / REPLAY_BATCHES))
