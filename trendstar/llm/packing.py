"""Pack documents into training sequences using shortest-pack-first histogram packing.

The algorithm is from Krell, Kosec, Perez and Fitzgibbon (2021). It operates on the histogram of
piece lengths, so planning time is independent of corpus size. Each piece is then assigned to a
sequence by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.arrays import sizes_to_offsets, concat_ranges, slice_texts, to_binary
from trendstar.llm.corpus import store, sanitised_text
from trendstar.llm.tokenizer import ID_DTYPE, DocumentEncoder
from trendstar.operators.ranking import with_group_row_number

SEQUENCE_TOKENS = 4096
MAX_SEQUENCE_TOKENS = 2**17
MAX_PADDING = 0.02
# Row limit for the broadcast slot table. Sequences of up to 8,192 tokens never reach it.
MAX_SLOTS = 2**21
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """Layout shared by `packs` packs: `runs` of (length, repeats) totalling `used` tokens each."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, n_packs: int) -> PackingPattern:
        """Return a pattern for `n_packs` of these packs, each with one more piece of `length`."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + 1
        return PackingPattern(self.used + length, tuple(runs.items()), n_packs)


def pack_documents(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    max_length: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Split documents into `PIECE_SCHEMA` rows and assign each a `sequence_id` and `offset`.

    Documents are split every `max_length` tokens, and `start` is a piece's token offset in its
    document. If padding per token would exceed `max_padding`, each final piece is split again.

    A null or empty text encodes to just the end token. Every row is packed, even with a null or
    duplicate id, so a corpus may repeat documents on purpose. Pieces of equal length are assigned
    in id order. Other columns are not read, and empty input produces empty output.
    """
    if not 1 <= max_length <= MAX_SEQUENCE_TOKENS:
        raise SettingError(f"a sequence holds from 1 to {MAX_SEQUENCE_TOKENS} tokens")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                yield _tokenize_and_split(batch[row_slice], encoder, max_length)

    pieces_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitised_text()
    ).mapInArrow(tokenize_partition, PIECE_SCHEMA)
    pieces_df = store(pieces_df.withColumn("piece", F.monotonically_increasing_id()))
    histogram = dict(pieces_df.groupBy("length").count().collect())
    granularity, patterns = _plan_packing(histogram, max_length, max_padding)
    slots_df = docs_df.sparkSession.createDataFrame(_build_slot_table(patterns))
    pieces_df = _split_remainders(pieces_df, granularity, max_length)
    order_cols = ["doc_id", "start", "piece"]
    assignments_df = (
        with_group_row_number(
            pieces_df.select("length", *order_cols), ["length"], order_cols
        )
        .join(F.broadcast(slots_df), "length")
        .filter("position > first_rank AND position <= end_rank")
        .selectExpr(
            "piece",
            "start",
            "first_sequence + (position - 1 - first_rank) DIV repeats AS sequence_id",
            "first_offset + (position - 1 - first_rank) % repeats * length AS offset",
        )
    )
    packed_df = pieces_df.join(assignments_df, ["piece", "start"])
    return packed_df.select(*pieces_df.drop("piece").columns, "sequence_id", "offset")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so readers can verify data integrity."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, max_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces by `sequence_id` into `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Token ids are padded to `max_length` unless their count is a power of two, since trainers that
    support variable-length batches can use those sequences as they are.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = F.expr(f"4 * int(if(bit_count(n_tokens) = 1, n_tokens, {max_length}))")
    padding = F.lit(np.array(pad_id, ID_DTYPE).tobytes())
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(token_ids, n_bytes, padding).alias("ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign pieces in descending length order to the shortest packs with enough capacity.

    Each length adds at most two patterns, regardless of its piece count.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - n_assigned)
                )
            remaining -= n_assigned
        # Only a new pack has capacity at this point, so fill each one before opening the next.
        max_repeats = max_length // length
        for repeats, n_packs in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and n_packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), n_packs),
                )
    return sorted(patterns, reverse=True)


def _plan_packing(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> tuple[int, list[PackingPattern]]:
    """Return the coarsest `_split_remainders` granularity within `max_padding`, and its patterns.

    If none meets the limit, fall back to the plan with the fewest sequences.
    """
    n_tokens = sum(length * n_pieces for length, n_pieces in histogram.items())
    candidate_plans, granularity = [], max_length
    while granularity:
        split_histogram = Counter()
        for length, n_pieces in histogram.items():
            remainder = length % max_length % granularity
            for part_length in filter(None, (length - remainder, remainder)):
                split_histogram[part_length] += n_pieces
        patterns = shortest_pack_first(split_histogram, max_length)
        candidate_plans.append(
            (sum(pattern.packs for pattern in patterns), granularity, patterns)
        )
        if candidate_plans[-1][0] <= math.ceil(
            n_tokens * (1 + max_padding) / max_length
        ):
            break
        granularity //= 2
    return min(candidate_plans, key=lambda plan: plan[0])[1:]


def _split_remainders(
    pieces_df: DataFrame, granularity: int, max_length: int
) -> DataFrame:
    """Split pieces shorter than `max_length` into a multiple of `granularity` and a remainder."""
    remainder = f"length % {max_length} % {granularity}"
    split_expr = f"stack(2, 0L, length - {remainder}, length - {remainder}, {remainder}) AS (skipped, size)"
    return (
        pieces_df.selectExpr("*", split_expr)
        .filter("size > 0")
        .selectExpr(
            "piece",
            "doc_id",
            "start + skipped AS start",
            "size AS length",
            "doc_tokens",
            "substring(ids, 4 * skipped + 1, 4 * size) AS ids",
        )
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: DocumentEncoder, max_length: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // max_length)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_lengths[row_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": to_binary(token_ids, sizes_to_offsets(lengths)),
        }
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, mapping a range of piece ranks to sequences and offsets.

    For sequences of n tokens there are at most 2n patterns, each with fewer than sqrt(2n) runs.
    """
    if sum(len(pattern.runs) for pattern in patterns) > MAX_SLOTS:
        raise SettingError(
            "the packing plan is too large to broadcast; use shorter sequences"
        )
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.packs
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            offset += length * repeats
        sequence_id += pattern.packs
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))
