"""Read CSV as string columns, supporting commas, doubled quotes and newlines in quoted fields.

Records end at LF, CRLF or EOF, and whitespace-only lines between records are skipped. By default,
each file is read unsplit by Spark's native reader. Very large files, and files where that reader
would drop a carriage return or keep a blank line, are split into records before parsing. Both
read paths follow the same parsing rules.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendstar.functions.cells import matches_pattern, text
from trendstar.operators.joins import lookup_join
from trendstar.schemas import TEXT, struct_of
from trendstar.settings import SHUFFLE_PARTITIONS, WHOLE_CSV_BYTES, WHOLE_CSV_SHARES
from trendstar.sources.large_csv import WHITESPACE_PATTERN, assemble_csv_records
from trendstar.storage import HadoopPath, literal_path, materialize

log = logging.getLogger(__name__)

# Match all .csv files recursively.
CSV_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# When auto-detecting the line separator, Spark normalizes quoted newlines and merges records in
# files that mix LF and CRLF. Use LF explicitly and strip any trailing CR afterwards.
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
CSV_READ_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
}
# By default, Spark reads a quoted empty field as null. Setting nullValue to a sentinel that never
# occurs in text (Unicode noncharacters) leaves only unquoted empty fields null.
KEEP_EMPTY_TEXT = {"nullValue": "\uffff\ufffe\uffff"}
SKIP_LEADING_BLANKS = {"ignoreLeadingWhiteSpace": "true"}

FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_modification_time AS modified",
)
# Files to split are selected by path. Above this limit, all files are split instead.
MAX_NAMED_FILES = 10_000


def read_lines(spark: SparkSession, input_dirs: Sequence[str]) -> DataFrame:
    """Read the CSV files under `input_dirs` as raw text lines."""
    return spark.read.options(**CSV_LISTING_OPTIONS).text(
        list(map(literal_path, input_dirs)), lineSep="\n"
    )


class CsvFiles:
    """Reader for the CSV files under `input_dirs`. Warns about hidden files that Spark skips.

    A scan of the lines determines which files to split. With `keep_headers`, the scan result is
    materialized so that `headers` does not need a second pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dirs: Sequence[str],
        options: Mapping[str, str],
        *,
        keep_headers: bool = False,
    ):
        self._spark = spark
        self._folders = input_dirs
        self._options = options
        self._skips_blanks = SKIP_LEADING_BLANKS.items() <= options.items()
        for input_dir in input_dirs:
            for path in HadoopPath(spark, input_dir).hidden_csv_files():
                log.warning(
                    "%s is not read: rename the part that starts with _ or .", path
                )
        lines_df = read_lines(spark, input_dirs)
        file_stats_df = self._inspected(lines_df)
        self._files = materialize(file_stats_df) if keep_headers else file_stats_df
        self._cut_files = self._files_to_cut()
        self._texts = None
        if self._cut_files:
            split_lines_df = lines_df.filter(self._is_cut(F.col("_metadata.file_path")))
            self._texts = assemble_csv_records(
                split_lines_df, blanks_before_quotes=self._skips_blanks
            )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Read records with their `file` and its `modified` time, naming fields by position."""
        reader = self._spark.read.schema(_string_schema(columns)).options(
            **CSV_LISTING_OPTIONS, **CSV_READ_OPTIONS
        )
        unsplit_df = reader.options(**self._options).csv(
            list(map(literal_path, self._folders))
        )
        unsplit_df = unsplit_df.filter(~self._is_cut(F.col("_metadata.file_path")))
        records_df = _strip_carriage_returns(
            unsplit_df.selectExpr(*FILE_METADATA_COLUMNS, "*"), columns
        )
        if self._texts is None:
            return records_df
        parsed_record = F.from_csv(
            "record",
            _string_schema(columns).toDDL(),
            {**QUOTE_OPTIONS, **self._options},
        )
        split_df = self._texts.filter("NOT is_header")
        return records_df.unionByName(
            split_df.select("file", "modified", F.inline(F.array(parsed_record)))
        )

    def headers(self) -> DataFrame:
        """Return each non-empty `file` with the column `names` from its first record."""
        headers_df = self._files.filter(~self._is_cut(F.col("file"))).select(
            "file", "record"
        )
        if self._texts is not None:
            headers_df = headers_df.union(
                self._texts.filter("is_header").select("file", "record")
            )
        padding = WHITESPACE_PATTERN if self._skips_blanks else ""
        field_pattern = F.lit(rf'\G{padding}((?:"(?:[^"]++|"")*+")?[^,]*+),')
        fields = F.regexp_extract_all(F.concat("record", F.lit(",")), field_pattern, 1)
        return headers_df.select("file", F.transform(fields, _unquote).alias("names"))

    def records_at(self, layouts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read `records` from the files in `layouts_df`, using each file's own column order.

        `layouts_df` must be materialized. It holds each `file` and the 1-based `positions` of
        `columns` in that file, with 0 for a missing column.
        """
        num_columns = layouts_df.agg(F.max(F.array_max("positions"))).first()[0] or 1
        raw_columns = [f"cell_{position}" for position in range(1, num_columns + 1)]
        records_df = self.records(raw_columns).select(
            "file", "modified", F.array(*raw_columns).alias("cells")
        )
        field_exprs = (
            f"get(cells, positions[{index}] - 1) {name}"
            for index, name in enumerate(columns)
        )
        return lookup_join(records_df, layouts_df, ["file"]).selectExpr(
            "file", "modified", *field_exprs
        )

    def _inspected(self, lines_df: DataFrame) -> DataFrame:
        """Return each `file` with its `size`, first line (`record`) and `is_tricky` flag.

        The flag marks files whose carriage returns, blank lines or header need custom parsing.
        """
        line, first_line = F.col("value"), F.col("first")
        is_blank = matches_pattern(line, WHITESPACE_PATTERN)
        is_skipped = is_blank if self._skips_blanks else line == ""
        has_embedded_cr = line.contains("\r") & (F.instr(line, "\r") < F.length(line))
        is_retained_blank = is_blank & ~is_skipped & (line != "\r")
        file_stats_df = (
            lines_df.selectExpr(
                FILE_METADATA_COLUMNS[0], "_metadata.file_size AS size", "value"
            )
            .withColumn("number", F.monotonically_increasing_id())
            .groupBy("file", "size")
            .agg(
                F.min_by(line, F.when(~is_skipped, F.col("number"))).alias("first"),
                F.max_by(is_blank, "number").alias("ends_blank"),
                (F.sum(F.octet_length(line) + 1) - F.col("size")).alias("extra_bytes"),
                # Including collect_set makes Spark use hash-based instead of sort-based aggregation.
                F.collect_set(has_embedded_cr | is_retained_blank).alias("odd"),
            )
        )
        # Without a trailing newline, extra_bytes is 1, or -2 if a 3-byte BOM was also stripped.
        has_unterminated_blank = F.col("ends_blank") & F.col("extra_bytes").isin(1, -2)
        has_irregular_header = matches_pattern(first_line, WHITESPACE_PATTERN) | (
            F.regexp_count(first_line, F.lit('"')) % 2 == 1
        )
        needs_custom_parsing = (
            F.array_max("odd") | has_unterminated_blank | has_irregular_header
        )
        header = F.regexp_replace(first_line, r"\r\z", "")
        return file_stats_df.select(
            "file",
            "size",
            header.alias("record"),
            needs_custom_parsing.alias("is_tricky"),
        )

    def _files_to_cut(self) -> list[str]:
        """List files that need custom parsing or are large enough to cause straggler tasks."""
        spark = self._spark
        is_large = F.col("size") > WHOLE_CSV_BYTES.of(self._spark)
        if self._files.filter(F.col("is_tricky") | is_large).isEmpty():
            return []
        avg_task_bytes = self._files.agg(F.sum("size")).first()[
            0
        ] // SHUFFLE_PARTITIONS.of(spark)
        is_large &= F.col("size") > WHOLE_CSV_SHARES.of(spark) * avg_task_bytes
        split_files_df = self._files.filter(F.col("is_tricky") | is_large).select(
            "file"
        )
        return [row.file for row in split_files_df.take(MAX_NAMED_FILES + 1)]

    def _is_cut(self, path: Column) -> Column:
        return (
            F.lit(True)
            if len(self._cut_files) > MAX_NAMED_FILES
            else path.isin(self._cut_files)
        )


def stream_records(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    """Stream existing and newly arriving files with the same schema as `CsvFiles.records`.

    Files are always read unsplit, so a trailing CR is stripped from a record's last non-null
    field even if it is inside quotes.
    """
    reader = spark.readStream.schema(_string_schema(columns)).options(
        **CSV_LISTING_OPTIONS, **CSV_READ_OPTIONS, **options
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    records_df = reader.option("maxFileAge", "36500d").csv(literal_path(input_dir))
    return _strip_carriage_returns(
        records_df.selectExpr(*FILE_METADATA_COLUMNS, "*"), columns
    )


def _string_schema(columns: Sequence[str]) -> StructType:
    return struct_of(**dict.fromkeys(columns, TEXT))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(matches_pattern(field, '(?s)".*"'), unquoted).otherwise(field)


def _strip_carriage_returns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the CR that CRLF leaves on a record's last field, and drop blank CRLF lines."""
    non_null_names = (F.when(F.isnotnull(name), name) for name in reversed(columns))
    annotated_df = df.withColumn("last_field", F.coalesce(*non_null_names))

    def strip_trailing_cr(name: str) -> Column:
        has_cr = (F.col("last_field") == name) & F.col(name).endswith("\r")
        return F.when(has_cr, text(F.left(name, F.length(name) - 1))).otherwise(
            F.col(name)
        )

    is_blank_line = F.col(columns[0]).eqNullSafe("\r") & (
        F.col("last_field") == columns[0]
    )
    cleaned_columns = {name: strip_trailing_cr(name) for name in columns}
    return (
        annotated_df.filter(~is_blank_line)
        .withColumns(cleaned_columns)
        .drop("last_field")
    )
