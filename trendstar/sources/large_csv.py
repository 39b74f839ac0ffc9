"""Split large multiline CSV files into records in parallel.

Spark reads a multiline CSV file in a single task, because quoted fields may contain line breaks.
Read as plain text, however, the file is splittable into blocks. Two flags describe the quote state
transition of a line or block: whether it ends inside quotes when it starts outside (`opens`), and
when it starts inside (`stays_open`). Composing these flags across blocks gives the record boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendstar.functions.cells import matches_pattern
from trendstar.operators.joins import lookup_join
from trendstar.storage import materialize

WHITESPACE_PATTERN = r"[\x00-\x20]*+"


def assemble_csv_records(
    text_lines: DataFrame, *, blanks_before_quotes: bool
) -> DataFrame:
    """Return each CSV `record`, without its line terminator, with `file`, `modified` and `is_header`.

    `text_lines` must come directly from Spark's text reader.
    """
    lines = materialize(
        _add_quote_flags(text_lines, WHITESPACE_PATTERN if blanks_before_quotes else "")
    )
    lines_with_boundaries = lookup_join(
        lines, materialize(_find_chunk_boundaries(lines)), ["file", "block"]
    )
    chunked_lines = lines_with_boundaries.withColumn(
        "chunk", F.expr("if(line <= cut_after, chunk - 1, chunk)")
    )

    chunk_window = Window.partitionBy("file", "chunk").orderBy("block", "line")
    record_index = F.count_if(~F.col("opens")).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))[
        "value"
    ]
    return (
        _accumulate_quote_flags(chunked_lines, chunk_window)
        .filter(F.col("opens") | ~matches_pattern(F.col("value"), WHITESPACE_PATTERN))
        .withColumn("number", record_index)
        .groupBy("file", "modified", "chunk", "number")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "record"
            ),
            F.expr("bool_or(line = header_line) AS is_header"),
        )
        .drop("chunk", "number")
    )


def _add_quote_flags(text_lines: DataFrame, padding_pattern: str) -> DataFrame:
    open_quote_pattern = rf'{padding_pattern}"(?:[^"]++|"")*+'
    complete_field_pattern = rf'(?:{open_quote_pattern}"|(?!{padding_pattern}"))[^,]*+,'
    ends_in_quotes_pattern = f"(?:{complete_field_pattern})*+{open_quote_pattern}"
    line = F.col("value")
    has_quote = line.contains('"')
    return text_lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (has_quote & matches_pattern(line, ends_in_quotes_pattern)).alias("opens"),
        (
            ~has_quote
            | matches_pattern(F.concat(F.lit('"'), line), ends_in_quotes_pattern)
        ).alias("stays_open"),
    )


def _find_chunk_boundaries(lines: DataFrame) -> DataFrame:
    """Number the `chunk` of complete records that starts in each block after line `cut_after`.

    A block that lies entirely inside one quoted field continues the previous chunk instead.
    `header_line` is the file's first non-blank line.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = (
        _accumulate_quote_flags(lines, block_window)
        .groupBy("file", "block")
        .agg(
            F.max_by("opens", "line").alias("opens"),
            F.max_by("stays_open", "line").alias("stays_open"),
            F.min(F.when(~F.col("stays_open"), F.col("line"))).alias("first_closing"),
            F.min(
                F.when(
                    ~matches_pattern(F.col("value"), WHITESPACE_PATTERN), F.col("line")
                )
            ).alias("first_filled"),
        )
    )
    starts_in_quotes = F.lag("opens", default=False).over(file_window)
    return (
        _accumulate_quote_flags(blocks, file_window)
        .withColumn(
            "cut_after", F.when(starts_in_quotes, F.col("first_closing")).otherwise(-1)
        )
        .withColumn("chunk", F.count("cut_after").over(file_window))
        .withColumn(
            "header_line", F.first("first_filled", ignorenulls=True).over(file_window)
        )
        .select("file", "block", "cut_after", "chunk", "header_line")
    )


def _accumulate_quote_flags(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the quote flags of each segment (line or block) with cumulative flags over `window`.

    A segment with equal flags determines the quote state regardless of earlier segments. After
    the last such segment, every segment with `opens` set toggles the state.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggles_before_reset = F.expr("if(opens = stays_open, toggles - int(opens), NULL)")
    return (
        segments.withColumn("toggles", F.count_if("opens").over(cumulative_window))
        .withColumn("void_toggles", F.max(toggles_before_reset).over(cumulative_window))
        .withColumn("opens", F.expr("(toggles + coalesce(void_toggles, 0)) & 1 = 1"))
        .withColumn(
            "stays_open", F.expr("(toggles + coalesce(void_toggles, 1)) & 1 = 1")
        )
        .drop("toggles", "void_toggles")
    )
