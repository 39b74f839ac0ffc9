"""Directory, marker file and scratch storage utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar
from urllib.parse import quote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from trendstar.errors import SettingError
from trendstar.session import is_single_process

# A regex for names that Spark's file listing skips, and a glob for those plus all non-.csv names.
HIDDEN_NAME_PATTERN = r"\.|_[^=]*\Z"
HIDDEN_OR_NON_CSV_GLOB = "{[_.]*,*[!v],*[!s]v,*[!c]sv,*[!.]csv,v,sv,csv}"
# Directories where Spark's writers stage uncommitted files.
STAGING_DIRS = ("_temporary", ".spark-staging")
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
PARQUET_CODEC = "zstd"
ROW_OVERHEAD_BYTES = 64
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# The scratch directory backing each DataFrame returned by `materialize`.
_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames materialized so far in the innermost call to a `@frees_scratch` function.
_materialized_in_call: ContextVar[list[DataFrame]] = ContextVar("made_in_call")

Function = TypeVar("Function", bound=Callable)


class HadoopPath:
    """A local, HDFS or object store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter"
        )
        jvm_path = self._as_path(path)
        self._fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, as Spark reports it in `_metadata.file_path`."""
        return self._as_path(self.path).toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI in the format Arrow file systems expect, for tasks that open files directly."""
        return quote(self.uri, safe="/:%@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, excluding hidden ones."""
        entries = self._fs.listStatus(self._path)
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_own_files(self) -> bool:
        """Return whether this is a non-hidden file or a directory that directly contains one."""
        entries = self._fs.listStatus(self._path)
        names = (entry.getPath().getName() for entry in entries if entry.isFile())
        return any(not name.startswith(("_", ".")) for name in names)

    def partition_columns(self) -> list[str]:
        """Infer partition columns from Hive-style directories such as `region=US/year=2024`."""
        columns, current_dir = [], self._path
        while (entries := self._matching(current_dir, "*=*")) and entries[
            0
        ].isDirectory():
            current_dir = entries[0].getPath()
            columns.append(current_dir.getName().partition("=")[0])
        return columns

    def hidden_csv_files(self) -> Iterator[str]:
        """Recursively yield the CSV files that Spark's readers skip as hidden.

        Listings are filtered in the JVM, so only hidden entries and possible directories reach Python.
        """
        pending = [(self._path, False)]
        while pending:
            folder, in_hidden_dir = pending.pop()
            for entry in self._matching(
                folder, "*" if in_hidden_dir else HIDDEN_OR_NON_CSV_GLOB
            ):
                path = entry.getPath()
                name = path.getName()
                is_hidden = in_hidden_dir or bool(re.match(HIDDEN_NAME_PATTERN, name))
                if entry.isDirectory() and not name.startswith(STAGING_DIRS):
                    pending.append((path, is_hidden))
                elif is_hidden and name.endswith(".csv"):
                    yield path.toString()

    def _matching(self, folder: JavaObject, glob: str) -> Sequence[JavaObject]:
        return self._fs.listStatus(folder, self._as_filter(glob))

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def input_files_fit_in(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether `rows` has input files and their total size is at most `max_bytes`."""
    sc = rows.sparkSession.sparkContext
    uri_class = getattr(sc._jvm, "java.net.URI")
    path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = sc._jsc.hadoopConfiguration()
    # Keep the file list in the JVM and stop fetching paths once the limit is exceeded.
    files = rows._jdf.inputFiles()
    total_bytes = 0
    for file in files:
        path = path_class(uri_class(file))
        total_bytes += path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        if total_bytes > max_bytes:
            return False
    return len(files) > 0


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of `rows` without fetching their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` in a hash table. Runs in one task, so use on small inputs only."""
    size_exprs = [f"{ROW_OVERHEAD_BYTES + 8 * len(rows.columns)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    ]
    return rows.coalesce(1).selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendstar-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder inside `spark.checkpoint.dir` that lasts until the application ends."""
    path = f"{_scratch_root(spark).rstrip('/')}/trendstar-{label}-{uuid.uuid4().hex}"
    folder = HadoopPath(spark, path)
    folder.make_folder()
    # Delete only this new directory, never the configured checkpoint root.
    folder._fs.deleteOnExit(folder._path)
    return path


def materialize(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in shared scratch storage and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result
    supports column pruning and its size can be measured.
    A micro-batch has its own session; pass `read_in` to read the result in a different one.
    """
    spark = read_in or rows.sparkSession
    folder = create_scratch_dir(spark, "rows")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(
        folder, "append", compression=PARQUET_CODEC
    )
    materialized_df = spark.read.schema(rows.schema).parquet(literal_path(folder))
    _scratch_table_paths[materialized_df] = folder
    _materialized_in_call.get([]).append(materialized_df)
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer needed. Ignore other tables."""
    for table in tables:
        if path := _scratch_table_paths.pop(table, None):
            folder = HadoopPath(table.sparkSession, path)
            folder._fs.delete(folder._path, True)
            folder._fs.cancelDeleteOnExit(folder._path)


def frees_scratch(func: Function) -> Function:
    """Decorate `func` to drop, on return, the tables it materialized that its result does not read.

    The result must be a single DataFrame without subqueries, or contain no DataFrames.
    """

    @wraps(func)
    def wrapper(*args, **kwargs):
        outer_tables = _materialized_in_call.get([])
        created_tables = []
        token = _materialized_in_call.set(created_tables)
        try:
            result = func(*args, **kwargs)
        finally:
            _materialized_in_call.reset(token)
        referenced_tables = (
            _find_referenced_tables(result, created_tables)
            if isinstance(result, DataFrame)
            else []
        )
        outer_tables.extend(referenced_tables)
        drop_materialized(*set(created_tables).difference(referenced_tables))
        return result

    return wrapper


def _find_referenced_tables(
    rows: DataFrame, tables: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return the tables that share input files with `rows`. File lists are compared in the JVM."""
    array_seq = getattr(
        rows.sparkSession.sparkContext._jvm, "scala.collection.immutable.ArraySeq"
    )

    def get_input_files(df: DataFrame) -> JavaObject:
        return array_seq.unsafeWrapArray(df._jdf.inputFiles()).toSet()

    input_files = get_input_files(rows)
    return [
        table
        for table in tables
        if get_input_files(table).intersect(input_files).nonEmpty()
    ]
