"""The words of a batch of texts, inside a task. Words are separated by ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendstar.llm.arrays import ArrowColumn, to_contiguous, sizes_to_offsets

# 2^64 divided by the golden ratio: an odd number whose multiples spread evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """All words of the texts in one run, each as its place in the batch's `vocabulary`.

    Text i has the `sizes[i]` words from position `offsets[i]` on.
    """

    def __init__(self, texts: ArrowColumn):
        split = pc.ascii_split_whitespace(to_contiguous(texts))
        parts = split.flatten()
        blanks = np.flatnonzero(pc.binary_length(parts).to_numpy() == 0)
        bounds = split.offsets.to_numpy().astype(np.int64)
        encoded = parts.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = np.delete(encoded.indices.to_numpy(), blanks)
        self.offsets = bounds - np.searchsorted(blanks, bounds)
        self.sizes = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.codes)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every batch."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes
        ]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """New texts of `sizes` words each: the words at `positions`, with one space between."""
        words = self.vocabulary.take(self.codes[positions])
        rows = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words)
        return pc.binary_join(rows, pa.scalar(" ", words.type))


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for the `size` word hashes from each of `starts` on."""
    mixed = np.zeros(len(starts), np.uint64)
    for step in range(size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= HASH_MULTIPLIER
        mixed += hashes[step:][starts]
    return mixed
