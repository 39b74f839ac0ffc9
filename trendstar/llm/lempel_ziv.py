"""Greedy relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, SPIRE 2010)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trendstar.llm.arrays import ArrowColumn, sizes_to_offsets, concat_ranges
from trendstar.llm.words import WordBatch


class ReferenceBlock:
    """Word-level suffix array over short passages of at least `window` words.

    Suffixes shorter than `window` are not indexed because they cannot start a long factor.
    Each passage ends with a unique sentinel, so matches never cross passage boundaries.
    """

    def __init__(self, passages: ArrowColumn, window: int):
        words = WordBatch(passages)
        passage_ids = np.arange(len(passages))
        suffix_width = words.sizes.max() + 1
        symbols = np.insert(words.codes, words.offsets[1:], -1 - passage_ids)
        suffix_counts = words.sizes - window + 1
        starts = concat_ranges(words.offsets[:-1] + passage_ids, suffix_counts)
        self._window = window
        self._offsets = sizes_to_offsets(suffix_counts)
        self._suffixes = sliding_window_view(
            np.pad(symbols, (0, suffix_width)), suffix_width
        )[starts]
        sort_keys = self._suffixes.view(f"S{suffix_width * symbols.itemsize}").ravel()
        self._sorted = np.argsort(sort_keys, kind="stable")
        self._ranks = np.argsort(self._sorted)

    def long_factors(self) -> np.ndarray:
        """Parse each passage against the rest of the block, including its own other positions.

        Returns a (passage, start, length) row for each factor of at least `window` words. All
        passages advance in lockstep, each by its longest match. Resuming at the end of a factor
        would miss repeated windows that cross it, so parsing resumes at the first such window.
        """
        passage_ids = np.arange(len(self._offsets) - 1)
        cursors = self._offsets[:-1]
        factors = []
        while len(passage_ids):
            lengths = self._longest_matches(cursors)
            matches = np.column_stack(
                [passage_ids, cursors - self._offsets[passage_ids], lengths]
            )
            factors.append(matches[lengths >= self._window])
            cursors = cursors + np.maximum(lengths - self._window + 1, 1)
            is_active = cursors < self._offsets[passage_ids + 1]
            passage_ids = passage_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(factors)

    def _longest_matches(self, suffix_ids: np.ndarray) -> np.ndarray:
        """Return each suffix's longest match length, always found at a neighbour in sort order."""
        suffixes = self._suffixes[suffix_ids]
        longest = np.zeros(len(suffix_ids), np.int64)
        for rank_offset in (-1, 1):
            neighbours = self._sorted.take(
                self._ranks[suffix_ids] + rank_offset, mode="clip"
            )
            # Clipping compares the first and last suffix with themselves; no mismatch gives 0.
            longest = np.maximum(
                longest, (suffixes != self._suffixes[neighbours]).argmax(axis=1)
            )
        return longest
