"""Encode text as token ids on executors, using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trendstar.errors import SettingError
from trendstar.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from trendstar.llm.words import WordBatch

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_DTYPE = "<u4"
CACHE_BYTES = 64 * 2**20
WORDS_PER_CALL = 128
WORD_SEPARATOR = "~"
# Latin-1 letters, which remain letters under any normalisation.
LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PROBE_TEXT = " It's ONE  of 12\tsigns,\n\nÉtat !\r\n" + " ".join(
    f"Café{c} x{c}." for c in punctuation
)

# Flattened token ids for a batch of texts or words, and each item's offset into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def load_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> DocumentEncoder:
    """Read a tokenizer file on the driver and broadcast it. Its size scales with the vocabulary."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    if not 0 <= end_id < vocabulary_size:
        raise SettingError(f"{tokenizer_file} has no id {end_id}")
    return DocumentEncoder(spark, definition, vocabulary_size, end_id)


class DocumentEncoder:
    """Encodes full texts exactly as the tokenizer does without special tokens, then adds `end_id`."""

    def __init__(
        self, spark: SparkSession, definition: str, vocabulary_size: int, end_id: int
    ):
        self.vocabulary_size = vocabulary_size
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> EncodedBatch:
        # Worker processes reuse the broadcast value across tasks, so the word cache persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """Caches token ids per distinct word, ignoring case and trailing punctuation.

    Caching requires a tokenizer that drops whitespace, lowercases, and splits letters from
    punctuation. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_words = self._ignores_what_the_cache_does()
        self._separator, _ = self._each([WORD_SEPARATOR])
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = self._each([])

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if not self._goes_by_words:
            return self._each(texts.to_pylist())
        words = WordBatch(texts)
        word_parts = _split_letters_and_punctuation(
            words.vocabulary.cast(pa.string())
        ).dictionary_encode()
        cache_indices = self._learn(word_parts.dictionary)[
            word_parts.indices.to_numpy()
        ]
        ids, offsets = _gather_token_ids(self._ids, self._offsets, cache_indices)
        ids, offsets = _gather_token_ids(ids, offsets[::2], words.codes)
        return ids, offsets[words.offsets]

    def _ignores_what_the_cache_does(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        word_pattern = f"{LATIN_LETTER_PATTERN}*[{re.escape(punctuation)}]*"
        if any(re.fullmatch(word_pattern, token) for token in added_tokens):
            return False
        probe = " ".join([PROBE_TEXT, *added_tokens])
        probe_parts = _split_letters_and_punctuation(
            pa.array(probe.split())
        ).to_pylist()
        return np.array_equal(self._each([probe])[0], self._each(probe_parts)[0])

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > CACHE_BYTES:
            # Evict the newer half, since the earliest entries tend to be the most frequent words.
            self._words = self._words[: len(self._words) // 2]
            self._offsets = self._offsets[: len(self._words) + 1]
            self._ids = self._ids[: self._offsets[-1]]
        cache_to_vocab = (
            pc.index_in(self._words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        cache_indices = np.full(len(vocabulary) + 1, -1)
        cache_indices[cache_to_vocab] = np.arange(len(cache_to_vocab))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(cache_to_vocab) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(new_word_list), WORDS_PER_CALL):
            new_ids, new_offsets = self._together(
                new_word_list[start : start + WORDS_PER_CALL]
            )
            ids.append(new_ids)
            offsets.append(offsets[-1][-1] + new_offsets[1:])
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        return cache_indices[:-1]

    def _together(self, words: list[str]) -> EncodedBatch:
        """Encode words in one call for speed, or individually if any contains the separator token."""
        if len(self._separator) == 1:
            ids, _ = self._each([f" {WORD_SEPARATOR} ".join(words)])
            separator_indices = np.flatnonzero(ids == self._separator[0])
            if len(separator_indices) == len(words) - 1:
                ends = np.append(separator_indices, len(ids)) - np.arange(len(words))
                return np.delete(ids, separator_indices), np.append(0, ends)
        return self._each(words)

    def _each(self, texts: list[str]) -> EncodedBatch:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), ID_DTYPE), sizes_to_offsets(
            list(map(len, ids))
        )


def _split_letters_and_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into its Latin-1 letters (with A-Z lowercased) and trailing punctuation.

    Words that do not match this pattern are returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, punctuation)
    is_latin = pc.match_substring_regex(stems, f"^{LATIN_LETTER_PATTERN}+$")
    stem_sizes = pc.binary_length(pc.if_else(is_latin, stems, words)).to_numpy()
    sizes = np.column_stack(
        [stem_sizes, pc.binary_length(words).to_numpy() - stem_sizes]
    )
    data_buffer = pc.if_else(is_latin, pc.ascii_lower(words), words).buffers()[2] or b""
    return to_binary(
        np.frombuffer(data_buffer, np.uint8), sizes_to_offsets(sizes.ravel())
    ).view(pa.string())


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> EncodedBatch:
    starts = offsets[rows]
    sizes = offsets[1:][rows] - starts
    return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
