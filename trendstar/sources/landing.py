"""Readers for the landing zone, which receives each region's daily snapshots and category JSON."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from trendstar.errors import MissingInputError, SettingError
from trendstar.functions import paths
from trendstar.functions.cells import text, to_utc_timestamp_ntz
from trendstar.schemas import (
    CATEGORY_DOCUMENT_SCHEMA,
    REQUIRED_COLUMNS,
    RAW_RECORD_SCHEMA,
    SNAPSHOT_COLUMNS,
)
from trendstar.sources.categories import JSON_READ_OPTIONS, explode_category_items
from trendstar.sources.csv_files import (
    KEEP_EMPTY_TEXT,
    SKIP_LEADING_BLANKS,
    CsvFiles,
    stream_records,
)
from trendstar.storage import HadoopPath, literal_path, materialize

log = logging.getLogger(__name__)

CATEGORY_FILE_SUFFIX = "_category_id.json"
PARTITION_PREFIX = "region="


@dataclass(frozen=True)
class Landing:
    """A folder with `<REGION>/*.csv` and `<REGION>/<REGION>_category_id.json` for each region.

    The regions are whichever folders are there. A folder may also be named `region=<REGION>`,
    as Spark and Hive name the folders that they write.

    Fields go by position, unless they go `by_header`: by the names in each file's first record,
    in any ASCII case. A file that lacks or repeats a needed name is then reported and left out.
    """

    spark: SparkSession
    root: str
    by_header: bool = False

    def regions(self) -> list[str]:
        return sorted(set(self._region_by_folder().values()))

    def records(self, regions: Collection[str] | None = None) -> DataFrame:
        """Read the CSV records of the given regions (all by default) as string columns.

        Each record also has its `region`, its `source_file` relative to the root, and that
        file's modification time as `delivered_at`.
        """
        folders = self._folders(regions)
        files = CsvFiles(
            self.spark, folders, SKIP_LEADING_BLANKS, keep_headers=self.by_header
        )
        if not self.by_header:
            return self._as_raw(files.records(SNAPSHOT_COLUMNS))
        layouts = materialize(_get_header_layouts(files.headers()))
        rejected_files = self._with_origin(layouts.filter("NOT is_usable"))
        for file in rejected_files.coalesce(1).toLocalIterator():
            log.warning(
                "%s is refused: its header lacks %s and repeats %s",
                file.source_file,
                file.lacking,
                file.repeated,
            )
        valid_layouts = layouts.filter("is_usable").select("file", "positions")
        return self._as_raw(files.records_at(valid_layouts, SNAPSHOT_COLUMNS))

    def arriving_records(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read `records` as a stream over existing and newly arriving files."""
        if self.by_header:
            raise SettingError("a stream reads the delivered files by position only")
        rate_limit = (
            {"maxFilesPerTrigger": str(max_files_per_trigger)}
            if max_files_per_trigger
            else {}
        )
        (root,) = self._folders(None)
        options = {**SKIP_LEADING_BLANKS, **KEEP_EMPTY_TEXT, **rate_limit}
        records = stream_records(self.spark, root, SNAPSHOT_COLUMNS, options)
        text_columns = {name: text(F.col(name)) for name in SNAPSHOT_COLUMNS}
        return self._as_raw(records.withColumns(text_columns))

    def categories(self, regions: Collection[str] | None = None) -> DataFrame:
        """Read and parse the category items of the given regions (all by default)."""
        reader = self.spark.read.format("json").schema(CATEGORY_DOCUMENT_SCHEMA)
        reader = reader.options(**JSON_READ_OPTIONS, multiLine=True)
        return explode_category_items(self._category_files(reader, regions))

    def category_documents(self) -> DataFrame:
        """Read each region's unparsed category document as `region`, `path` and `body`."""
        files = self._category_files(
            self.spark.read.format("text").option("wholetext", True)
        )
        return files.selectExpr("region", "source_file AS path", "value AS body")

    def _category_files(
        self, reader: DataFrameReader, regions: Collection[str] | None = None
    ) -> DataFrame:
        expected_paths = (
            f"{self.root}/{folder}/{paths.escape_file_name(region + CATEGORY_FILE_SUFFIX)}"
            for folder, region in self._region_by_folder(regions).items()
        )
        existing_paths = [
            literal_path(path)
            for path in expected_paths
            if HadoopPath(self.spark, path).exists()
        ]
        files = reader.load(existing_paths)
        return self._with_origin(files.selectExpr("_metadata.file_path AS file", "*"))

    def _region_by_folder(
        self, regions: Collection[str] | None = None
    ) -> dict[str, str]:
        root = HadoopPath(self.spark, self.root)
        if not root.exists():
            raise MissingInputError(f"the landing folder {self.root} does not exist")
        region_by_folder = {
            folder: _parse_region_from_folder(folder) for folder in root.subfolders()
        }
        if regions is None:
            return region_by_folder
        if missing_regions := sorted(set(regions) - set(region_by_folder.values())):
            raise MissingInputError(
                f"{self.root} has no folder for {', '.join(missing_regions)}"
            )
        return {
            folder: region
            for folder, region in region_by_folder.items()
            if region in regions
        }

    def _folders(self, regions: Collection[str] | None) -> list[str]:
        region_paths = [
            f"{self.root}/{folder}" for folder in self._region_by_folder(regions)
        ]
        return [self.root] if regions is None else region_paths

    def _as_raw(self, records: DataFrame) -> DataFrame:
        timestamped_df = records.withColumn(
            "delivered_at", to_utc_timestamp_ntz(F.col("modified"))
        )
        return self._with_origin(timestamped_df).select(*RAW_RECORD_SCHEMA.fieldNames())

    def _with_origin(self, df: DataFrame) -> DataFrame:
        """Add `source_file` and `region` columns derived from the `file` URI."""
        # This runs for every record: searching the URI would cost more than parsing the CSV.
        root = HadoopPath(self.spark, self.root).uri.rstrip("/") + "/"
        relative_path = F.when(
            F.col("file").startswith(root), F.replace("file", F.lit(root))
        )
        relative_path = relative_path.otherwise(
            F.raise_error(f"a file is not below {root}")
        )
        folder = F.substring_index("source_file", "/", 1)
        partition_value = paths.unescape_partition_value(
            _url_decode_path(F.substring_index(folder, "=", -1))
        )
        region = F.when(folder.startswith(PARTITION_PREFIX), partition_value).otherwise(
            folder
        )
        source_metadata = F.struct("source_file", region.alias("region"))
        return (
            df.withColumn("source_file", _url_decode_path(relative_path)).withColumn(
                "source_file", paths.unescape_path(F.col("source_file"))
            )
            # Use a generator so Spark does not re-evaluate these expressions in each region filter.
            .select(*df.columns, F.inline_outer(F.array(source_metadata)))
        )


def _get_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's column positions and any missing or duplicate required columns."""

    def count_occurrences(column_name: Column) -> Column:
        return F.size(F.filter("names", lambda name: name == column_name))

    lowercase_names = F.transform(
        "names", lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )
    positions = F.array(
        *(F.array_position("names", column) for column in SNAPSHOT_COLUMNS)
    )
    required_names = F.lit(list(REQUIRED_COLUMNS))
    return (
        headers.withColumn("names", lowercase_names)
        .select(
            "file",
            positions.cast("array<int>").alias("positions"),
            F.filter(required_names, lambda name: count_occurrences(name) == 0).alias(
                "lacking"
            ),
            F.filter(required_names, lambda name: count_occurrences(name) > 1).alias(
                "repeated"
            ),
        )
        .withColumn("is_usable", F.size("lacking") + F.size("repeated") == 0)
    )


def _parse_region_from_folder(name: str) -> str:
    if not name.startswith(PARTITION_PREFIX):
        return paths.unescape_file_name(name)
    value = unquote(name.removeprefix(PARTITION_PREFIX))
    return value[1:] if re.fullmatch(f"_{paths.NULL_LIKE_PATTERN}", value) else value


def _url_decode_path(path: Column) -> Column:
    """Percent-decode a path. Unlike in a query string, plus signs are literal."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)
