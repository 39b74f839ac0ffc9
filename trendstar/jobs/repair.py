"""Repair a stored star schema to restore its constraints and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendstar.errors import ConstraintError
from trendstar.functions.dates import parse_date_key
from trendstar.operators.joins import lookup_join
from trendstar.plans.star import StarSchema, fact_measures, assign_dimension_keys
from trendstar.quality.warehouse import orphan_keys, require_rules
from trendstar.schemas import (
    BIGINT,
    DATE_DIM,
    NUMBERED_DIMENSIONS,
    TEXT,
    VIDEO_FACT,
    StarTable,
    struct_of,
)
from trendstar.session import run_concurrently
from trendstar.sinks.tables import StoredTable
from trendstar.storage import HadoopPath, frees_scratch, literal_path, materialize

UNKNOWN = "(unknown)"
MERGED_KEYS_SCHEMA = struct_of(dimension=TEXT, old_key=BIGINT, new_key=BIGINT)


@frees_scratch
def repair_star(tables: Mapping[StarTable, StoredTable], folder: str) -> None:
    """Repair the six tables in place, rewriting only the partitions that change.

    Orphan foreign keys get an inferred dimension row, and null attributes become `UNKNOWN`.
    Dimension rows with identical, fully known attributes are deduplicated to their smallest key,
    and their facts are remapped and re-aggregated. Facts whose date key is both missing from the
    date dimension and unparseable are quarantined.

    `folder` accumulates the `merged_keys` and `quarantine` output of all repairs. These are written
    first, then the fact table, then the dimensions, so an interrupted repair is safe to rerun.
    """
    fact_table = tables[VIDEO_FACT]
    spark = fact_table.spark
    for table in tables.values():
        table.create().finish_rewrite()
    facts = fact_table.read()
    all_facts = facts.union(
        _read_checkpoint(spark, f"{folder}/quarantine", VIDEO_FACT.schema)
    )

    def repair_dimension(dimension: StarTable) -> DataFrame:
        return materialize(
            _with_new_keys(dimension, tables[dimension].read(), all_facts)
        )

    repaired_dims = run_concurrently(spark, repair_dimension, NUMBERED_DIMENSIONS)
    dates = materialize(_add_inferred_dates(tables[DATE_DIM].read(), facts))
    remapped_facts = materialize(_remap_fact_keys(facts, repaired_dims))
    valid_facts, quarantined_facts = (
        lookup_join(remapped_facts, dates, [DATE_DIM.key], how).select(
            *VIDEO_FACT.columns
        )
        for how in ("left_semi", "left_anti")
    )
    _record(_build_key_mapping(repaired_dims), f"{folder}/merged_keys")
    _record(quarantined_facts, f"{folder}/quarantine")
    fact_table.exchange(
        facts, valid_facts.groupBy(*VIDEO_FACT.primary_key).agg(*fact_measures())
    )

    deduped_dims = {DATE_DIM: dates} | {
        t: df.filter(f"{t.key} = new_key") for t, df in repaired_dims.items()
    }
    run_concurrently(
        spark,
        lambda t: tables[t].exchange(tables[t].read(), deduped_dims[t]),
        deduped_dims,
    )
    _require_referential_integrity(
        {table: stored_table.read() for table, stored_table in tables.items()}
    )


def _with_new_keys(
    dimension: StarTable, dim_df: DataFrame, facts: DataFrame
) -> DataFrame:
    """Add rows for orphan keys, fill null attributes and add each row's canonical `new_key`."""
    key = dimension.key
    attributes = dimension.attributes
    missing_keys = facts.select(key).distinct().join(dim_df, key, "left_anti")
    filled_df = materialize(
        dim_df.unionByName(missing_keys, allowMissingColumns=True).fillna(
            UNKNOWN, attributes
        )
    )
    known_df = filled_df.filter(~F.lit(UNKNOWN).isin(*map(F.col, attributes)))
    canonical_keys = known_df.groupBy(*attributes).agg(F.min(key).alias("new_key"))
    joined_df = lookup_join(filled_df, canonical_keys, attributes, "left")
    return joined_df.withColumn("new_key", F.coalesce("new_key", key))


def _add_inferred_dates(dim_df: DataFrame, facts: DataFrame) -> DataFrame:
    missing_keys = (
        facts.select(DATE_DIM.key).distinct().join(dim_df, DATE_DIM.key, "left_anti")
    )
    parsed_dates = missing_keys.select(
        parse_date_key(F.col(DATE_DIM.key)).alias("publish_time")
    ).dropna()
    return dim_df.union(assign_dimension_keys(parsed_dates, DATE_DIM))


def _remap_fact_keys(facts: DataFrame, repaired_dims: StarSchema) -> DataFrame:
    remapped_facts = facts
    for table, dim_df in repaired_dims.items():
        key_mapping = dim_df.filter(f"{table.key} <> new_key").select(
            table.key, "new_key"
        )
        remapped_facts = lookup_join(
            remapped_facts, key_mapping, [table.key], "left", keys_from=facts
        )
        remapped_facts = remapped_facts.withColumn(
            table.key, F.coalesce("new_key", table.key)
        ).drop("new_key")
    return remapped_facts


def _build_key_mapping(repaired_dims: StarSchema) -> DataFrame:
    mappings = (
        df.select(F.lit(t.name), t.key, "new_key") for t, df in repaired_dims.items()
    )
    return (
        reduce(DataFrame.union, mappings)
        .toDF(*MERGED_KEYS_SCHEMA.names)
        .filter("old_key <> new_key")
    )


def _read_checkpoint(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    HadoopPath(spark, folder).make_folder()
    return spark.read.schema(schema).parquet(literal_path(folder))


def _record(df: DataFrame, folder: str) -> None:
    """Append rows to a checkpoint directory, skipping any already written by an earlier run."""
    new_df = df.exceptAll(_read_checkpoint(df.sparkSession, folder, df.schema))
    if not new_df.isEmpty():
        new_df.write.mode("append").parquet(folder)


def _require_referential_integrity(star: StarSchema) -> None:
    require_rules(star)
    if orphan := orphan_keys(star).filter("problem = 'orphan'").first():
        raise ConstraintError(
            f"no {orphan.dimension} has the key {orphan.key_value} of a fact"
        )
