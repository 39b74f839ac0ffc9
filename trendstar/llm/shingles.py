"""Build each document's set of word shingles, ordered by ascending corpus frequency."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from trendstar.llm.arrays import sizes_to_offsets, concat_ranges
from trendstar.llm.blocks import DocumentBlocks
from trendstar.llm.words import WordBatch, hash_ngrams

ORDERED_SET_SCHEMA = (
    "doc_id long, size long, set_key binary, group_key binary, shared array<long>,"
    " sketch array<long>"
)
SKETCH_WORDS = 16


def build_ordered_sets(
    blocks: DocumentBlocks, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with the `size` of its set of `width`-word shingles.

    Shingles unique to one document sort first and cannot match, so only `shared` shingles are
    emitted. If there are too few to reach `threshold`, the keys are null and the list is empty.
    Otherwise `set_key` hashes the full set and `group_key` hashes its size and prefix. Among
    identical sets in a block, only the one with the lowest id emits its shingles. Each emitted
    shingle toggles one bit of the `sketch`.
    """
    return blocks.with_frequencies(
        lambda block: _ShingleSets(block, width),
        lambda shingle_sets, freq_levels: shingle_sets.ordered(freq_levels, threshold),
        ORDERED_SET_SCHEMA,
    )


class _ShingleSets:
    """The distinct shingles of each document in a block, as sorted 64-bit hashes."""

    def __init__(self, block: pa.Table, width: int):
        self._ids = block["doc_id"].to_numpy()
        hashes, offsets = _hash_shingles(
            WordBatch(pc.ascii_lower(block["text"])), width
        )
        is_first_occurrence = np.ones(len(hashes), bool)
        for start, end in pairwise(offsets.tolist()):
            doc_hashes = hashes[start:end]
            doc_hashes.sort()
            is_first_occurrence[start + 1 : end] = doc_hashes[1:] != doc_hashes[:-1]
        self.hashes = hashes[is_first_occurrence]
        self._offsets = sizes_to_offsets(is_first_occurrence)[offsets]

    def ordered(self, freq_levels: np.ndarray, threshold: Fraction) -> pa.Table:
        sizes = np.diff(self._offsets)
        n_shared = np.diff(sizes_to_offsets(freq_levels > 0)[self._offsets])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_sizes = np.where(sizes > 0, n_shared - min_overlap + 1, 0)
        set_keys = [None] * len(sizes)
        group_keys = [None] * len(sizes)
        shared_by_doc = [np.empty(0, np.uint64)] * len(sizes)
        seen_keys = set()
        for row in sorted(np.flatnonzero(prefix_sizes > 0), key=self._ids.__getitem__):
            doc_slice = slice(self._offsets[row], self._offsets[row + 1])
            shared = self.hashes[doc_slice][
                np.argsort(freq_levels[doc_slice], kind="stable")
            ][-n_shared[row] :]
            prefix = shared[: prefix_sizes[row]]
            set_keys[row] = xxhash.xxh3_128_digest(self.hashes[doc_slice].tobytes())
            group_keys[row] = xxhash.xxh3_128_digest(
                prefix.tobytes(), seed=int(sizes[row])
            )
            if set_keys[row] not in seen_keys:
                seen_keys.add(set_keys[row])
                shared_by_doc[row] = shared
        return pa.table(
            {
                "doc_id": self._ids,
                "size": sizes,
                "set_key": pa.array(set_keys, pa.binary()),
                "group_key": pa.array(group_keys, pa.binary()),
                "shared": _to_list_array(shared_by_doc),
                "sketch": _to_list_array(
                    [
                        _build_sketch(hashes) if len(hashes) else hashes
                        for hashes in shared_by_doc
                    ]
                ),
            }
        )


def _build_sketch(hashes: np.ndarray) -> np.ndarray:
    n_bits = 64 * SKETCH_WORDS
    bucket_counts = np.bincount(hashes.view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(bucket_counts & 1).view(np.uint64)


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets([len(row) for row in rows])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _hash_shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-document offsets.

    A non-empty document with fewer than `width` words produces a single shingle.
    """
    widths = np.minimum(words.sizes, width)
    counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    offsets = sizes_to_offsets(counts)
    word_hashes = words.hashes()
    hashes = np.empty(offsets[-1], np.uint64)
    for size in np.unique(widths):
        rows = np.flatnonzero(widths == size)
        starts = concat_ranges(words.offsets[rows], counts[rows])
        hashes[concat_ranges(offsets[rows], counts[rows])] = hash_ngrams(
            word_hashes, starts, size
        )
    return hashes, offsets
