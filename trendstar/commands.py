"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import importlib
import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.jobs import clean, compact, merge, publish, purge, repair
from trendstar.jobs.releases import Releases
from trendstar.jobs.resumable import ResumableRun
from trendstar.schemas import (
    CHANNEL_DIM,
    CLEANED_PARTITION_COLUMNS,
    STAR_TABLES,
    VIDEO_DIM,
    VIDEO_FACT,
    StarTable,
)
from trendstar.sinks.csv_files import write_csv
from trendstar.sinks.tables import (
    StoredTable,
    get_catalog_table,
    cleaned_table,
    raw_table,
)
from trendstar.sinks.warehouse import Warehouse
from trendstar.sources import dataset
from trendstar.sources.landing import Landing
from trendstar.streaming.ingest import append_cleaned
from trendstar.streaming.runner import StreamRun
from trendstar.streaming.summaries import SUMMARIES

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "quality",
    "reports",
    "tags",
    "streaming",
    "models",
)


def run_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean landing files and overwrite the affected partitions of the cleaned table."""
    clean.clean_deliveries(
        _get_landing(spark, args), _get_cleaned_table(spark, args), args.region
    )


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from landing files into the cleaned table, preserving earlier dates."""
    landing = _get_landing(spark, args)
    records_df = landing.records(args.region)
    categories_df = landing.categories(args.region)
    merge.merge_deliveries(
        records_df,
        categories_df,
        _get_cleaned_table(spark, args),
        is_deduped=args.is_deduped,
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the cleaned table's small files into larger ones without changing its data."""
    compact.compact_table(
        spark, _get_cleaned_table(spark, args).create().name, args.rows_per_file
    )


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new landing files into the cleaned table, appending each exactly once."""
    landing = _get_landing(spark, args)
    stream_config = StreamRun(args.checkpoint, args.every)
    records_df = landing.arriving_records()
    categories_df = landing.categories()
    append_cleaned(
        records_df, categories_df, _get_cleaned_table(spark, args), stream_config
    ).awaitTermination()


def run_track(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a summary from the rows that `follow` appends to the cleaned table."""
    source = _get_cleaned_table(spark, args).attach()
    if not source.is_fed_by_stream():
        raise SettingError(
            f"batch jobs rewrite {source.name}, so its rows would count twice"
        )
    start_stream, summary_factory = SUMMARIES[args.summary]
    summary = summary_factory(
        spark, f"{source.name}_{args.summary}", args.folder, args.period, args.buckets
    )
    stream_config = StreamRun(args.checkpoint, args.every)
    start_stream(source.read_stream(), summary, stream_config).awaitTermination()


def run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write records rejected during cleaning to Parquet, each with its rejection reason."""
    landing = _get_landing(spark, args)
    clean.quarantine(
        landing.records(args.region), landing.categories(args.region), args.folder
    )


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw records and category documents to a dataset for querying."""
    clean.archive_deliveries(_get_landing(spark, args), args.dataset)


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the cleaned table as CSV, partitioned by region, year and month."""
    write_csv(
        _get_cleaned_table(spark, args).attach().read(),
        args.folder,
        CLEANED_PARTITION_COLUMNS,
    )


def run_publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the cleaned table and publish it as six CSV directories."""
    table_name = _get_cleaned_table(spark, args).attach().name
    publish.publish_csv(spark, table_name, args.star, by_title=args.by_title)


def run_publish_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the cleaned table and write it directly to the warehouse."""
    table_name = _get_cleaned_table(spark, args).attach().name
    publish.publish_warehouse(
        table_name, _connect_warehouse(spark, args), by_title=args.by_title
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema's published CSV exports into the warehouse."""
    warehouse = _connect_warehouse(spark, args)
    strict = not args.allow_faults
    publish.load_exports(
        args.star, warehouse, strict=strict, table_names=dict(args.into)
    )


def run_release(spark: SparkSession, args: Namespace) -> None:
    """Publish a new star schema release from the cleaned table and print the release number."""
    table_name = _get_cleaned_table(spark, args).attach().name
    print(Releases(spark, args.releases).publish(table_name, by_title=args.by_title))


def run_roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to an earlier release."""
    Releases(spark, args.releases).make_current(args.number)


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run `clean`, `publish-csv` and `load` in sequence."""
    landing = _get_landing(spark, args)
    warehouse = _connect_warehouse(spark, args)
    publish.refresh_warehouse(
        landing, _get_cleaned_table(spark, args), args.star, warehouse
    )


def run_resume(spark: SparkSession, args: Namespace) -> None:
    """Run `clean` and `publish-csv`, skipping steps that the journal marks as complete."""
    landing = _get_landing(spark, args)
    table = _get_cleaned_table(spark, args)
    ResumableRun(landing, table, args.star, args.journal, args.regions_per_pass).run()


def run_merge_star(spark: SparkSession, args: Namespace) -> None:
    """Upsert the cleaned table into a dataset's star schema, preserving its surrogate keys."""
    cleaned_df = _get_cleaned_table(spark, args).attach().read()
    if args.since:
        cleaned_df = cleaned_df.filter(F.col("trending_date") >= args.since)
    merge.merge_into_star(
        cleaned_df, _get_star_tables(spark, args), is_deduped=args.is_deduped
    )


def run_repair_star(spark: SparkSession, args: Namespace) -> None:
    """Repair a dataset's star schema: fill missing names and rows, deduplicate dimensions and facts."""
    repair.repair_star(_get_star_tables(spark, args), args.journal)


def run_purge(spark: SparkSession, args: Namespace) -> None:
    """Delete a channel and its videos from the cleaned table and a dataset's archive and star schema."""
    location = dataset.table_path(args.dataset, dataset.RAW_TABLE)
    raw = raw_table(spark, f"{args.database}.{dataset.RAW_TABLE}", location)
    star = _get_star_tables(spark, args)
    lake = purge.Lake(
        raw,
        _get_cleaned_table(spark, args),
        star[VIDEO_FACT],
        star[VIDEO_DIM],
        star[CHANNEL_DIM],
    )
    counts_df = purge.purge_channel(lake, args.channel, args.journal)
    counts_df.groupBy("table_name").agg(
        F.expr("sum(rows_before - rows_after) AS removed")
    ).show()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, data quality check or model on a dataset, or dry-run a job against it."""
    result_df = discover_queries()[args.name](spark, args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"trendstar.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing(spark, args.landing, getattr(args, "by_header", False))


def _get_cleaned_table(spark: SparkSession, args: Namespace) -> StoredTable:
    location = args.location or get_catalog_table(spark, args.table).location
    return cleaned_table(spark, args.table, location)


def _get_star_tables(
    spark: SparkSession, args: Namespace
) -> dict[StarTable, StoredTable]:
    def get_stored_table(table: StarTable) -> StoredTable:
        table_name = dataset.warehouse_table_name(table)
        location = dataset.table_path(args.dataset, table_name)
        return merge.stored_star_table(
            spark, f"{args.database}.{table_name}", location, table
        )

    return {table: get_stored_table(table) for table in STAR_TABLES}


def _connect_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.jdbc_url, args.jdbc_properties, args.connections)
    return warehouse.require_connection()
