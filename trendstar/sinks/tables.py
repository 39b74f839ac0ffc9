"""Read and write operations for partitioned external Parquet tables in the catalog.

`overwrite` replaces all rows, while `overwrite_partitions` does a dynamic partition overwrite.
`rewrite` overwrites partitions with rows derived from the same table, as a merge requires, and
`exchange` determines which partitions to rewrite. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trendstar.errors import MissingInputError, SettingError
from trendstar.functions.measures import row_count
from trendstar.functions.paths import escape_partition_value, unescape_partition_columns
from trendstar.schemas import (
    BIGINT,
    CLEANED_SCHEMA,
    CLEANED_PARTITION_COLUMNS,
    RAW_RECORD_SCHEMA,
    TEXT,
    require_schema,
)
from trendstar.settings import ROWS_PER_EXTRA_FILE
from trendstar.storage import (
    PARQUET_CODEC,
    HadoopPath,
    drop_materialized,
    literal_path,
    materialize,
)

# Column that assigns rows to output files when a rewrite limits the rows per file.
FILE_NUMBER = "file_number"

# A partition is identified by its column values, encoded as a JSON object.
Partition = str
# Builds a table definition from a session, a table name and a location.
TableFactory = Callable[[SparkSession, str, str], "StoredTable"]


def get_catalog_table(spark: SparkSession, name: str) -> StoredTable:
    """Look up a table by name. If it is missing, raise an error listing the database's tables."""
    database, _, table_name = name.rpartition(".")
    query = f"SHOW TABLES IN {database}" if database else "SHOW TABLES"
    existing_tables = sorted(row.tableName for row in spark.sql(query).collect())
    if table_name.lower() not in map(str.lower, existing_tables):
        available = ", ".join(existing_tables) or "none"
        raise MissingInputError(
            f"the catalog has no table {name}; its tables are: {available}"
        )
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    partition_by = tuple(metadata.get("partition_columns", ()))
    location = metadata.get("location", "")
    return StoredTable(spark, name, location, spark.table(name).schema, partition_by)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return get_catalog_table(spark, name).read()


def cleaned_table(spark: SparkSession, name: str, location: str) -> StoredTable:
    """Define the cleaned table, partitioned by region, publish year and publish month."""
    return StoredTable(spark, name, location, CLEANED_SCHEMA, CLEANED_PARTITION_COLUMNS)


def raw_table(spark: SparkSession, name: str, location: str) -> StoredTable:
    """Define the archive table of raw source records, partitioned by region."""
    return StoredTable(spark, name, location, RAW_RECORD_SCHEMA, ("region",))


@dataclass(frozen=True)
class StoredTable:
    """A partitioned external Parquet table in the catalog.

    `derived` maps each partition column that is not in `schema` to its SQL expression.
    These columns are computed on write and dropped on read.
    """

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    partition_by: tuple[str, ...]
    derived: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> StoredTable:
        """Register the table if it does not exist, recovering any partitions at its location."""
        if self.spark.catalog.tableExists(self.name):
            self._require_same_definition()
            return self
        table_dir = HadoopPath(self.spark, self.location)
        if table_dir.exists() and table_dir.has_own_files():
            raise SettingError(
                f"{self.location} has files outside the partitions of {self.name}"
            )
        table_dir.make_folder()
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.name} ({self._stored_schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION :location",
            args={"location": table_dir.path},
        )
        if table_dir.subfolders():
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def attach(self) -> StoredTable:
        """Register the table for reads; fail if its location is missing or a merge is incomplete."""
        if not HadoopPath(self.spark, self.location).exists():
            raise MissingInputError(f"there is no table {self.name} at {self.location}")
        if self._is_half_rewritten():
            raise MissingInputError(
                f"a merge into {self.name} is running, or has to be run again"
            )
        return self.create()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned."""
        predicate = (
            F.lit(True) if partitions is None else self._partition.isin(*partitions)
        )
        return self.read_where(predicate)

    def read_except(self, partitions: Collection[Partition]) -> DataFrame:
        """Read all partitions except the given ones."""
        return self.read_where(~self._partition.isin(*partitions))

    def read_where(self, predicate: Column) -> DataFrame:
        """Read the partitions whose stored (escaped) column values match `predicate`."""
        self.spark.catalog.refreshTable(self.name)
        return self._as_given(self.spark.table(self.name).filter(predicate))

    def read_stream(self) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        return self._as_given(self.spark.readStream.table(self.name))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the target partitions of `df`. Collects one row per partition to the driver."""
        return set(self.rows_by_partition(df))

    def belongs_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching incoming rows that belong to one of the given partitions."""
        values = (self._stored_value(name).alias(name) for name in self.partition_by)
        return _encode_partition_values(*values).isin(*partitions)

    def rows_by_partition(self, df: DataFrame) -> Counter[Partition]:
        """Count the rows of `df` by target partition."""
        counts_df = self._as_stored(df).groupBy(*self.partition_by).count()
        return Counter(dict(counts_df.select(self._partition, "count").collect()))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance only the table partitions that would otherwise get many small files.

        `df` is scanned more than once, so it should be materialized. Collects at most one hash
        per partition to the driver.
        """
        hashed_df = df.withColumn(
            "_place", F.xxhash64(*map(self._stored_value, self.partition_by))
        )
        fragmented_df = (
            hashed_df.groupBy(F.spark_partition_id(), "_place")
            .count()
            .groupBy("_place")
            .agg(row_count("files"), F.sum("count").alias("size"))
            .filter(f"(files - 1) * {ROWS_PER_EXTRA_FILE.of(self.spark)} > size")
            .select("_place")
        )
        hash_literals = ", ".join(
            f"{partition_hash}L" for (partition_hash,) in fragmented_df.collect()
        )
        if not hash_literals:
            return df
        needs_shuffle = F.expr(f"_place IN ({hash_literals})")
        rebalanced_df = hashed_df.filter(needs_shuffle).hint("rebalance", "_place")
        return hashed_df.filter(~needs_shuffle).union(rebalanced_df).drop("_place")

    def data_files(self) -> DataFrame:
        """List the `path` and partition columns of each data file at the table's location."""
        if not HadoopPath(self.spark, self.location).partition_columns():
            return self.read(()).select(F.lit("").alias("path"), *self.partition_by)
        partition_fields = [self._stored_schema[name] for name in self.partition_by]
        reader = self.spark.read.format("binaryFile")
        reader = reader.schema(StructType([*reader.load([]).schema, *partition_fields]))
        files_df = reader.load(literal_path(self.location)).select(
            "path", *self.partition_by
        )
        return unescape_partition_columns(files_df, self.partition_by)

    def is_fed_by_stream(self) -> bool:
        """Return whether a streaming file sink log exists. If so, readers see only logged files."""
        return HadoopPath(self.spark, f"{self.location}/_spark_metadata").exists()

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self.finish_rewrite()
        self._insert(df, "static")

    def overwrite_partitions(self, df: DataFrame, *, is_stored: bool = False) -> None:
        """Overwrite the partitions present in `df`, leaving other partitions' files untouched.

        Set `is_stored` if `df` is cheap to rescan, so that `clustered` can shuffle it selectively.
        """
        self.finish_rewrite()
        self._insert(df, "dynamic", is_stored=is_stored)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.finish_rewrite()
        self.spark.sql(
            f"INSERT INTO {self.name} TABLE {{rows}}", rows=self._for_writing(df)
        )

    def rewrite(
        self,
        df: DataFrame,
        may_empty: Collection[Partition] = (),
        label: str | None = None,
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Overwrite the partitions present in `df`, where `df` is derived from this table.

        Partitions in `may_empty` that receive no rows are dropped. If `rows_per_file` is set, `df`
        must have a `FILE_NUMBER` column with at most that many rows per value in each partition.

        Rows are first staged in a hidden directory under the table. If the overwrite is
        interrupted, `finish_rewrite` recovers from the staged data; a merge must call it before
        reading the table. Returns the staged rows, including any extra columns, which remain
        readable until the next rewrite.
        """
        self._marker("staged").write_text("")
        df.write.mode("overwrite").parquet(self._staging, compression=PARQUET_CODEC)
        manifest = {
            "id": uuid.uuid4().hex,
            "label": label,
            "may_empty": sorted(may_empty),
            "rows_per_file": rows_per_file,
        }
        self._marker("staged").write_text(json.dumps(manifest))
        self.finish_rewrite()
        return self._staged_rows(df.schema)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the existing rows in `old_df` with those in `new_df`, using `rewrite`.

        Rows present in both cancel out, so only partitions with a net change are written.
        """
        columns = self.schema.fieldNames()
        deltas_df = old_df.select(*columns, F.lit(-1).alias("gain")).union(
            new_df.select(*columns, F.lit(1))
        )
        net_deltas_df = deltas_df.groupBy(*columns).agg(F.sum("gain").alias("gain"))
        changes_df = materialize(net_deltas_df.filter("gain <> 0"))
        partitions = self.partitions_of(changes_df)
        exploded_df = changes_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.abs("gain")))
        )
        deletes_df, inserts_df = (
            exploded_df.filter(predicate).select(*columns)
            for predicate in ("gain < 0", "gain > 0")
        )
        self.rewrite(
            self.read(partitions).exceptAll(deletes_df).union(inserts_df),
            partitions,
            label,
        )
        drop_materialized(changes_df)

    def finish_rewrite(self) -> None:
        """Complete a pending or interrupted rewrite from its staged data."""
        if not self._is_half_rewritten():
            return
        manifest = self._last_rewrite()
        staged_df = self._staged_rows(
            StructType([*self.schema, StructField(FILE_NUMBER, BIGINT)])
        )
        self._insert(
            staged_df, "dynamic", manifest.get("rows_per_file", 0), is_stored=True
        )
        if may_empty := set(manifest["may_empty"]):
            for partition in may_empty - self.partitions_of(staged_df):
                self._empty(partition)
        self._marker("finished").write_text(manifest["id"])

    def forget_staged_rows(self) -> None:
        """Clear the data staged by the last rewrite."""
        self.finish_rewrite()
        if self._marker("rows").exists() and not self._marker("rows/_EMPTY").exists():
            self.read(()).write.mode("overwrite").parquet(self._staging)
            self._marker("rows/_EMPTY").write_text("")

    def last_label(self) -> str | None:
        """Return the label of the last rewrite that finished staging its rows."""
        return self._last_rewrite().get("label")

    def _last_rewrite(self) -> dict:
        try:
            return json.loads(self._marker("staged").read_text())
        except json.JSONDecodeError:
            # A missing or incomplete manifest means that no partition has been modified.
            return {}

    def _is_half_rewritten(self) -> bool:
        manifest = self._last_rewrite()
        return bool(manifest) and manifest["id"] != self._marker("finished").read_text()

    @property
    def _stored_schema(self) -> StructType:
        """The schema in catalog order, with partition columns last."""
        data_fields = [
            column for column in self.schema if column.name not in self.partition_by
        ]
        partition_fields = [
            StructField(name, TEXT) if name in self.derived else self.schema[name]
            for name in self.partition_by
        ]
        return StructType(data_fields + partition_fields)

    @property
    def _partition(self) -> Column:
        return _encode_partition_values(*self.partition_by)

    @property
    def _staging(self) -> str:
        return f"{self.location}/_rewrite/rows"

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location}/_rewrite/{name}")

    def _staged_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(literal_path(self._staging))

    def _as_given(self, stored_df: DataFrame) -> DataFrame:
        return unescape_partition_columns(
            stored_df.select(*self.schema.fieldNames()), self.partition_by
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: self._stored_value(name) for name in self.partition_by}
        )

    def _stored_value(self, name: str) -> Column:
        value = (
            F.expr(self.derived[name]).cast("string")
            if name in self.derived
            else F.col(name)
        )
        return (
            escape_partition_value(value)
            if self._stored_schema[name].dataType == TEXT
            else value
        )

    def _for_writing(
        self, df: DataFrame, rows_per_file: int = 0, is_stored: bool = False
    ) -> DataFrame:
        if self.is_fed_by_stream():
            raise SettingError(
                f"a stream appends to {self.name}; batch writes would go unseen"
            )
        stored_df = self._as_stored(df)
        if rows_per_file:
            partitioned_df = stored_df.repartition(*self.partition_by, FILE_NUMBER)
        elif is_stored:
            partitioned_df = self._as_stored(self.clustered(df))
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            partitioned_df = stored_df.hint("rebalance", *self.partition_by)
        return partitioned_df.select(*self._stored_schema.fieldNames())

    def _insert(
        self, df: DataFrame, mode: str, rows_per_file: int = 0, is_stored: bool = False
    ) -> None:
        # Set the options per statement because other threads may share the session.
        limit_option = f", maxRecordsPerFile = {rows_per_file}" if rows_per_file else ""
        options = f"partitionOverwriteMode = '{mode}', compression = '{PARQUET_CODEC}'{limit_option}"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} WITH ({options}) TABLE {{rows}}",
            rows=self._for_writing(df, rows_per_file, is_stored),
        )

    def _empty(self, partition: Partition) -> None:
        spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        nulls = ", ".join(
            ["NULL"] * (len(self._stored_schema) - len(self.partition_by))
        )
        for statement in (
            f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {nulls} WHERE false",
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})",
        ):
            self.spark.sql(statement, args=json.loads(partition))

    def _require_same_definition(self) -> None:
        existing_table = get_catalog_table(self.spark, self.name)
        require_schema(self.name, existing_table.schema, self._stored_schema)
        definition_matches = (
            existing_table.schema.fieldNames() == self._stored_schema.fieldNames()
            and existing_table.partition_by == self.partition_by
            and HadoopPath(self.spark, existing_table.location).path
            == HadoopPath(self.spark, self.location).path
        )
        if not definition_matches:
            raise SettingError(
                f"the catalog already has a table {self.name} whose location, partitioning or "
                f"column order is not that of {self.location}"
            )


def _encode_partition_values(*values: Column | str) -> Column:
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
