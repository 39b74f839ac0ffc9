"""Corpus I/O and row-handling rules shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.session import session_settings
from trendstar.sources.dataset import table_path
from trendstar.storage import literal_path, materialize

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# Upstream shuffle files are never read again once a table is materialized, so clean them up.
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset, with all the columns in its Parquet files."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def store(rows: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with settings that minimise disk usage."""
    with session_settings(rows.sparkSession, STORE_SETTINGS):
        return materialize(rows)


def sanitised_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest text
    in sort order is kept. If there are no duplicate ids, only the ids are shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    return rows.groupBy("doc_id").agg(max_row).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `sanitised_text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitised_text())
    )


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and semi-join them to the single-column `ids`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    # The ids grow with the corpus, so force a sort-merge join to avoid an estimate-based broadcast.
    return docs.join(ids.hint("merge"), docs["doc_id"] == ids[0], "left_semi")


def passthrough_struct(
    docs: DataFrame, columns: Sequence[str] | None, output_columns: Sequence[str]
) -> Column:
    """Pack `columns` (all, if none are given) into a `row` struct to avoid name collisions.

    Columns named in `output_columns` are excluded, since the operator's output replaces them.
    """
    names = [
        name for name in columns or docs.columns if name.lower() not in output_columns
    ]
    return F.struct(*(f"`{name.replace('`', '``')}`" for name in names)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element."""
    return F.transform(F.array(value), body)[0]
