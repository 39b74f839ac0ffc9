"""Tests for counting hash frequencies across all blocks of a corpus."""

from __future__ import annotations

import math
from collections import Counter
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import corpus, generate_text
from trendstar.llm import blocks
from trendstar.llm.words import WordBatch


@pytest.mark.parametrize(
    "fan_out", [100, 6, 3], ids=["direct", "one relay", "two relays"]
)
def test_frequency_level_is_ceil_log2_of_hash_count(spark, fan_out):
    def prepare_block(block: pa.Table) -> SimpleNamespace:
        words = WordBatch(block["text"])
        return SimpleNamespace(
            hashes=words.hashes(), words=words.vocabulary.take(words.codes)
        )

    def process_block(prepared: SimpleNamespace, levels) -> pa.Table:
        return pa.table({"word": prepared.words, "level": levels.astype("int64")})

    texts = {n: generate_text(n, n % 3 * 15) for n in range(100)}
    with patch.object(blocks, "MAX_FAN_OUT", fan_out):
        doc_blocks = blocks.DocumentBlocks(corpus(spark, texts), block_bytes=700)
        actual = doc_blocks.with_frequencies(
            prepare_block, process_block, "word string, level long"
        )
    counts = Counter(" ".join(texts.values()).split())
    assert_rows_equal(
        actual,
        [(word, math.ceil(math.log2(counts[word]))) for word in counts.elements()],
    )
