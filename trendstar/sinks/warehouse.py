"""JDBC access to the relational warehouse."""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.errors import LoadError, SettingError
from trendstar.schemas import TEXT, StarTable
from trendstar.session import is_single_process, run_concurrently
from trendstar.storage import frees_scratch, materialize

log = logging.getLogger(__name__)

# Unbounded string types for databases that do not use TEXT.
LONG_TEXT_TYPES = {"jdbc:derby:": "CLOB", "jdbc:h2:": "CLOB"}
# Not every database can index unbounded strings. The only string key is a yyyyMMdd date.
TEXT_KEY_TYPE = "VARCHAR(255)"
LOAD_ATTEMPTS = 3
# SQLSTATE codes for a missing table or schema in Derby, PostgreSQL, MySQL and H2.
TABLE_NOT_FOUND_SQLSTATES = (
    "42X05",
    "42Y07",
    "42P01",
    "3F000",
    "42S02",
    "42S03",
    "42S04",
)
# Table names are interpolated into SQL unescaped, so they must be plain identifiers, optionally
# schema-qualified.
TABLE_NAME_PATTERN = r"(?:[A-Za-z][A-Za-z0-9_]*\.)?[A-Za-z][A-Za-z0-9_]*"


def with_table_name(table: StarTable, name: str) -> StarTable:
    """Validate `name` and return a copy of the star schema table definition with that name."""
    if not re.fullmatch(TABLE_NAME_PATTERN, name):
        raise SettingError(f"{name!r} is not a plain table name")
    return replace(table, name=name)


@dataclass(frozen=True, eq=False)
class TableLoad:
    """The new `rows` to load into a table, with their expected `row_count`.

    If `keeps_rules` is false, the primary key and NOT NULL constraints are dropped until the next
    load that sets it to true.
    """

    table: StarTable
    rows: DataFrame
    row_count: int
    keeps_rules: bool = True


@dataclass(frozen=True)
class Warehouse:
    """A JDBC client for a database that supports standard SQL, such as PostgreSQL.

    `properties` holds Spark's JDBC options, including credentials. `connections` limits the
    concurrent read or write tasks per table. Each task writes up to roughly `chunk_rows` rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 20_000
    chunk_rows: int = 2_000_000

    def require_connection(self) -> Warehouse:
        """Fail fast if the database is unreachable, rather than after hours of processing."""
        try:
            self._connect().close()
        except Py4JJavaError as error:
            reason = error.java_exception.toString().replace(self.url, "its URL")
            raise SettingError(f"cannot connect to the warehouse: {reason}") from None
        return self

    def create_table(self, table: StarTable) -> None:
        """Create the table if it does not exist.

        It has a primary key, NOT NULL columns, 64-bit numbers and unbounded non-key strings.
        """
        if self.has_table(table):
            return
        columns = [
            f'"{name}" {self._column_type(table, name)} NOT NULL'
            for name in table.columns
        ]
        self.execute(
            f"CREATE TABLE {table.name} ({', '.join(columns)}, {_primary_key_clause(table)})"
        )

    def has_table(self, table: StarTable) -> bool:
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table.name} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in TABLE_NOT_FOUND_SQLSTATES:
                    return False
                raise
        return True

    def replace_rows(self, *loads: TableLoad) -> None:
        """Atomically replace the contents of the tables. On failure, all keep their existing rows.

        Tasks write to staging tables, then a single transaction loads the targets in the given
        order. Missing tables are created; existing ones are truncated to preserve grants and views.
        """
        for load in loads:
            self.create_table(load.table)
        with ExitStack() as stack:
            staging_tables = {
                load: stack.enter_context(self._staging_table(load.table))
                for load in loads
            }
            run_concurrently(
                self.spark, lambda load: self._stage(load, staging_tables[load]), loads
            )
            with self._transaction() as connection:
                for load in loads:
                    _load_from_staging(connection, load, staging_tables[load])

    def read(self, table: StarTable) -> DataFrame:
        """Read the table, using parallel range-partitioned queries if its key is numeric."""
        reader = self.spark.read.options(fetchsize=self.batch_rows)
        if table.schema[table.key].dataType != TEXT:
            key = f'"{table.key}"'
            ((row_count, min_key, max_key),) = self._numbers(
                f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {table.name}"
            )
            # Keys are nearly contiguous. Large outliers fall into the last, open-ended partition.
            reader = reader.options(
                partitionColumn=table.key,
                lowerBound=min_key,
                upperBound=min(max_key, min_key + row_count),
                numPartitions=self._tasks_for(row_count),
            )
        df = reader.jdbc(self.url, table.name, properties=dict(self.properties))
        return df.select(*table.columns)

    def execute(self, statement: str) -> None:
        """Run one SQL statement in the database."""
        with closing(self._connect()) as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _staging_table(self, table: StarTable) -> Iterator[str]:
        """Create a staging table in the target's schema, yield its name and drop it on exit.

        The table has no constraints and an extra `chunk` column.
        """
        name = re.sub(r"[^.]+\Z", f"staged_{uuid.uuid4().hex}", table.name)
        # Spark binds null strings as the long text type, which Derby rejects for VARCHAR keys.
        keyless_table = replace(table, primary_key=())
        columns = [
            f'"{column}" {self._column_type(keyless_table, column)}'
            for column in table.columns
        ]
        self.execute(f"""CREATE TABLE {name} ({", ".join(columns)}, "chunk" INT)""")
        try:
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    @frees_scratch
    def _stage(self, load: TableLoad, staging_table: str) -> None:
        """Write to the staging table in chunks, retrying only missing or duplicated chunks.

        A chunk is duplicated if Spark loses a task just after it commits and then reruns it.
        """
        num_chunks = max(
            self._tasks_for(load.row_count), math.ceil(load.row_count / self.chunk_rows)
        )
        chunk_id = F.pmod(F.hash(*load.table.columns), F.lit(num_chunks)).alias("chunk")
        chunked_df = load.rows.select(*load.table.columns, chunk_id)
        if num_chunks > self.connections:
            # Sort by chunk so that each wave of tasks scans only its own part of the files.
            chunked_df = materialize(chunked_df.orderBy("chunk"))
        pending_chunks = list(range(num_chunks))
        last_error = None
        for attempt in range(1, LOAD_ATTEMPTS + 1):
            try:
                self._write_chunks(
                    chunked_df, pending_chunks, staging_table, load.table.primary_key
                )
            except (Py4JJavaError, PySparkException) as error:
                last_error = error
            else:
                if self._numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                    (load.row_count,)
                ]:
                    return
            log.warning("attempt %d to load %s failed", attempt, load.table.name)
            pending_chunks = self._clear_wrong_chunks(chunked_df, staging_table)
        raise LoadError(
            f"{load.table.name} did not get its {load.row_count} rows"
        ) from last_error

    def _write_chunks(
        self,
        df: DataFrame,
        chunks: list[int],
        staging_table: str,
        sort_columns: Sequence[str],
    ) -> None:
        """Write each chunk in its own task and transaction, up to `connections` at a time."""
        for offset in range(0, len(chunks), self.connections):
            wave_chunks = chunks[offset : offset + self.connections]
            partition_id = F.array_position(F.lit(wave_chunks), F.col("chunk")).cast(
                "int"
            )
            partitioned_df = df.filter(
                F.col("chunk").isin(wave_chunks)
            ).repartitionById(len(wave_chunks), partition_id)
            writer = partitioned_df.sortWithinPartitions(*sort_columns).write.options(
                batchsize=self.batch_rows
            )
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))

    def _clear_wrong_chunks(self, df: DataFrame, staging_table: str) -> list[int]:
        """Find chunks with mismatched row counts, delete their staged rows and return their IDs."""
        staged_counts = dict(
            self._numbers(
                f'SELECT "chunk", COUNT(*) FROM {staging_table} GROUP BY "chunk"'
            )
        )
        expected_counts = dict(df.groupBy("chunk").count().collect())
        mismatched_chunks = sorted(
            chunk
            for chunk, count in expected_counts.items()
            if staged_counts.get(chunk) != count
        )
        if chunks_to_delete := ", ".join(
            str(chunk) for chunk in mismatched_chunks if chunk in staged_counts
        ):
            self.execute(
                f'DELETE FROM {staging_table} WHERE "chunk" IN ({chunks_to_delete})'
            )
        return mismatched_chunks

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _numbers(self, query: str) -> list[tuple[int, ...]]:
        """Fetch a small query result as tuples of integers, with NULL read as 0."""
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getLong, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_class = self.properties.get("driver")
        if not driver_class:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # JARs added with --jars or --packages are visible only to the context class loader.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            loader.loadClass(driver_class).newInstance().connect(self.url, properties)
        )

    def _tasks_for(self, row_count: int) -> int:
        return min(self.connections, 1 + row_count // self.batch_rows)

    def _column_type(self, table: StarTable, name: str) -> str:
        data_type = table.schema[name].dataType
        if data_type != TEXT:
            return data_type.simpleString().upper()
        if name in table.primary_key:
            return TEXT_KEY_TYPE
        dialect_types = (
            sql_type
            for prefix, sql_type in LONG_TEXT_TYPES.items()
            if self.url.startswith(prefix)
        )
        return next(dialect_types, "TEXT")


def _load_from_staging(
    connection: JavaObject, load: TableLoad, staging_table: str
) -> None:
    table = load.table
    statement = connection.createStatement()
    statement.execute(f"TRUNCATE TABLE {table.name}")
    for alter_clause in _build_constraint_changes(
        load, _get_primary_key_name(connection, table)
    ):
        statement.execute(f"ALTER TABLE {table.name} {alter_clause}")
    columns = _quote_columns(table.columns)
    insert_sql = (
        f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table}"
    )
    try:
        inserted_count = statement.executeLargeUpdate(insert_sql)
    except Py4JJavaError as error:
        raise LoadError(
            f"{table.name} refused its rows: {error.java_exception}"
        ) from error
    # A task from a failed attempt may have committed its chunk after the last row count check.
    if inserted_count != load.row_count:
        raise LoadError(
            f"{table.name} would get {inserted_count} rows instead of {load.row_count}"
        )


def _build_constraint_changes(load: TableLoad, pk_name: str | None) -> list[str]:
    """Build the ALTER TABLE clauses that drop or restore the table's constraints.

    The primary key is dropped first and restored last, so its presence implies all are in place.
    """
    alter_columns = [f'ALTER COLUMN "{name}"' for name in load.table.columns]
    if not load.keeps_rules:
        drop_pk = [f'DROP CONSTRAINT "{pk_name}"'] if pk_name else []
        return drop_pk + [f"{clause} DROP NOT NULL" for clause in alter_columns]
    if pk_name:
        return []
    return [f"{clause} SET NOT NULL" for clause in alter_columns] + [
        f"ADD {_primary_key_clause(load.table)}"
    ]


def _get_primary_key_name(connection: JavaObject, table: StarTable) -> str | None:
    metadata = connection.getMetaData()
    normalize_case = str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
    schema, _, name = normalize_case(table.name).rpartition(".")
    with closing(
        metadata.getPrimaryKeys(None, schema or connection.getSchema(), name)
    ) as keys:
        return keys.getString("PK_NAME") if keys.next() else None


def _primary_key_clause(table: StarTable) -> str:
    return f"PRIMARY KEY ({_quote_columns(table.primary_key)})"


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


@contextmanager
def in_process_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty in-memory Derby database and drop it on exit. Requires no server or port."""
    if not is_single_process(spark):
        raise SettingError(
            "executors cannot reach an in-process database: give a JDBC URL"
        )
    # Derby would otherwise write a log file into the working directory.
    spark.sparkContext._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:star_{uuid.uuid4().hex}"
    Warehouse(spark, f"{url};create=true").execute("VALUES 1")
    try:
        yield Warehouse(spark, url)
    finally:
        # Derby signals a successful database drop by raising an exception.
        with suppress(Py4JJavaError):
            Warehouse(spark, f"{url};drop=true").execute("VALUES 1")
