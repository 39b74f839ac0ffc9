"""Exact substring deduplication using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so blocks are partitioned
by content. A window's anchor (minimizer) is its word n-gram with the smallest hash, and consecutive
windows that share an anchor form a passage. Identical windows have identical anchors, so all of a
passage's long factors are in the block that contains its anchor, and a passage with a unique anchor
has none. Hashes are only used for partitioning: factors are found by comparing the words, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendstar.errors import SettingError
from trendstar.llm.arrays import (
    to_contiguous,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from trendstar.llm.blocks import BLOCK_BYTES, DocumentBlocks
from trendstar.llm.lempel_ziv import ReferenceBlock
from trendstar.llm.words import WordBatch, hash_ngrams

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
# Maximum new passages per reference block. An anchor with more is a hot key: its windows are
# partitioned individually by their own hash, so no block exceeds twice this size.
REFERENCE_PASSAGES = 2**12
# Batch size, in words, for materialising passage text.
MATERIALIZE_BATCH_WORDS = 2**20

SPAN_SCHEMA = "doc_id long, start long, length long"
DEDUPED_DOCUMENT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string,"
    " spans array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Returns each `doc_id` with `n_words`, `n_removed`, the remaining `text` joined by single spaces,
    and the removed `spans` (`start`, `length`) measured in words. Duplicates within a document also
    count. All occurrences are removed, so no tie-breaking is needed.

    Null text has zero words, and text shorter than the window has none removed. Text is never
    truncated. Null and duplicate ids are handled as in `deduplicate_by_id`, and other columns are
    not read. Empty input gives empty output.
    """
    if window < 1:
        raise SettingError("a window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    passages_df = blocks.with_frequencies(
        partial(_Passages, window=window),
        _Passages.routed,
        f"{SPAN_SCHEMA}, route long, text string",
    )
    spans_df = (
        passages_df.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_find_repeated_spans, window=window), SPAN_SCHEMA)
    )
    return blocks.with_rows(spans_df, _remove_spans, DEDUPED_DOCUMENT_SCHEMA)


class _Passages:
    """The passages in a block of documents, with their anchor `hashes`."""

    def __init__(self, block: pa.Table, window: int):
        # Sort for determinism: a retried task must pick the same passage among duplicates.
        block = block.sort_by("doc_id")
        self._ids = block["doc_id"].to_numpy()
        self._window = window
        self._words = words = WordBatch(block["text"])
        self._word_hashes = words.hashes()
        ngram_size = min(ANCHOR_WORDS, window)
        ngram_hashes = hash_ngrams(
            self._word_hashes, np.arange(len(words) - ngram_size + 1), ngram_size
        )
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.sizes - window + 1, 0)
        )
        anchors = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[window_starts]
        boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
        self._starts = window_starts[boundaries]
        self._n_windows = np.diff(boundaries, append=len(window_starts))
        self.hashes = ngram_hashes[anchors[boundaries]]

    def routed(self, freq_levels: np.ndarray) -> pa.Table:
        """Return distinct passages with a repeated anchor, with their `route` key and `text`.

        A passage duplicated within the block is already a complete factor. These are emitted as
        resolved spans with null text, so copies of a hot passage are not all shuffled to one task.
        """
        starts, lengths, partition_keys = self._candidates(freq_levels)
        is_duplicate = np.zeros(len(starts), bool)
        tables = []
        for chunk in slice_by_size(lengths, MATERIALIZE_BATCH_WORDS):
            texts = self._words.joined(
                concat_ranges(starts[chunk], lengths[chunk]), lengths[chunk]
            )
            codes = texts.dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            is_duplicate[chunk] = counts[codes] > 1
            span_cols = self._located(starts[chunk], lengths[chunk])
            tables.append(
                pa.table(
                    {**span_cols, "route": partition_keys[chunk], "text": texts}
                ).take(first_indices)
            )
        word_mask = _spans_to_mask(
            self._words, starts[is_duplicate], lengths[is_duplicate]
        )
        spans = self._located(*_mask_to_spans(self._words, word_mask))
        null_texts = pa.nulls(len(spans["doc_id"]), self._words.vocabulary.type)
        resolved_spans = pa.table(
            {**spans, "route": spans["doc_id"], "text": null_texts}
        )
        return pa.concat_tables([*tables, resolved_spans])

    def _candidates(
        self, freq_levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and partition keys of candidate duplicates, sorted by key."""
        is_hot = freq_levels > np.log2(REFERENCE_PASSAGES)
        is_regular = (freq_levels > 0) & ~is_hot
        hot_starts = concat_ranges(self._starts[is_hot], self._n_windows[is_hot])
        window_hashes = hash_ngrams(self._word_hashes, hot_starts, self._window)
        starts = np.concatenate([self._starts[is_regular], hot_starts])
        n_windows = np.concatenate(
            [self._n_windows[is_regular], np.ones_like(hot_starts)]
        )
        partition_keys = np.concatenate([self.hashes[is_regular], window_hashes]).view(
            np.int64
        )
        order = np.argsort(partition_keys, kind="stable")
        return starts[order], n_windows[order] + self._window - 1, partition_keys[order]

    def _located(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        doc_indices = self._words.text_of(starts)
        relative_starts = starts - self._words.offsets[doc_indices]
        return {
            "doc_id": self._ids[doc_indices],
            "start": relative_starts,
            "length": lengths,
        }


def _sliding_argmin(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `size` hashes, comparing the upper 32 bits."""
    sort_keys = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while width < size:
        step = min(width, size - width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width = width + step
    return sort_keys & 0xFFFFFFFF


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in passages sorted by `route`, one reference block at a time.

    A block's last key may continue into the next block, so its distinct passages are carried over.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(
            ["doc_id", "start", "length"]
        )
        passages = batch.filter(batch["text"].is_valid())
        for block_start in range(0, len(passages), REFERENCE_PASSAGES):
            block = pa.Table.from_batches(
                [*carryover, passages.slice(block_start, REFERENCE_PASSAGES)]
            )
            rows, starts, lengths = (
                ReferenceBlock(block["text"], window).long_factors().T
            )
            doc_ids = block["doc_id"].to_numpy()[rows]
            offsets = block["start"].to_numpy()[rows]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": offsets + starts, "length": lengths}
            )
            last_group = block.filter(pc.equal(block["route"], block["route"][-1]))
            texts = to_contiguous(last_group["text"])
            carryover = last_group.take(pc.index_in(texts.unique(), texts)).to_batches()


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    words = WordBatch(block["text"])
    doc_indices = pc.index_in(
        spans["doc_id"], to_contiguous(block["doc_id"])
    ).to_numpy()
    is_removed = _spans_to_mask(
        words,
        words.offsets[doc_indices] + spans["start"].to_numpy(),
        spans["length"].to_numpy(),
    )
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.offsets])
    starts, lengths = _mask_to_spans(words, is_removed)
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[words.text_of(starts)], lengths], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.sizes,
            "n_removed": n_removed,
            "text": words.joined(np.flatnonzero(~is_removed), words.sizes - n_removed),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.offsets), merged_spans
            ),
        }
    )


def _spans_to_mask(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words covered by any span. Spans may overlap."""
    start_counts = np.bincount(starts, minlength=len(words) + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _mask_to_spans(words: WordBatch, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal runs of True, split at document boundaries."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[words.offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    return starts, np.flatnonzero(mask & ~continues_span[1:]) + 1 - starts
