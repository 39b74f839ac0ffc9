"""Round-trip tests for tokenization and bit-packed token files."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.errors import MissingInputError, SettingError
from trendstar.llm import queries, tokenizer
from trendstar.llm.bit_packing import TokenReader, TokenWriter, pack, min_bit_width
from trendstar.llm.token_files import read_token_files, write_token_files
from trendstar.session import session_settings
from trendstar.settings import SHUFFLE_PARTITIONS

EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\u00a0\u0301\u030c'sSJÉİΣ~7.>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
FRAGMENT_STRATEGY = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)


def _rows(texts: dict, ids_of) -> list[tuple]:
    ids_by_doc = {
        doc_id: np.array(ids_of(texts[doc_id]), "<u4") for doc_id in sorted(texts)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


@settings(database=None, deadline=None)
@given(texts=st.lists(st.lists(FRAGMENT_STRATEGY).map("".join), max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    with patch.object(tokenizer, "CACHE_BYTES", 2000):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    text = " two  words\n"
    ids, _ = tokenizer.load_encoder(spark, tokenizer_path, 50256).encode(
        pa.array([text])
    )
    assert Tokenizer.from_file(tokenizer_path).decode(ids.tolist()) == text


def test_packs_ids_at_minimum_bit_width_lsb_first():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_768, 32_769, 2**32)] == [
        1,
        1,
        2,
        15,
        16,
        32,
    ]
    assert pack(np.array([1, 7, 5]), 3) == bytes([0b01_111_001, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_reader_supports_random_access_at_any_bit_width(width):
    rng = np.random.default_rng(width)
    stream = pa.BufferOutputStream()
    ids = rng.integers(2**width, size=150_003)
    writer = TokenWriter(stream, width)
    writer.add(np.array([4]), ids[:3], np.array([0, 3]))
    writer.add(np.array([6, 9]), ids[3:], np.array([0, 100_000, 150_000]))
    writer.finish()
    content = stream.getvalue()
    assert len(content) < len(ids) * width / 8 + 200

    reader = TokenReader(pa.BufferReader(content))
    for start, end in np.sort(rng.integers(len(ids) + 1, size=(20, 2))):
        assert np.array_equal(reader.ids(start, end), ids[start:end])
    assert np.array_equal(reader.document(9), ids[100_003:])
    with pytest.raises(KeyError):
        reader.document(5)
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, as_if_large, tmp_path, encoder, ids_of
):
    texts = (
        {n: generate_text(n, n) for n in range(40, 0, -1)}
        | {50: generate_text(50, 100_000)}
        | EDGE_CASE_TEXTS
    )
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 9
    )
    output_dir = tmp_path / "a b%"
    expected = _rows(texts, ids_of)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_token_files(docs, encoder, str(output_dir), file_ids=200)
    assert len(list(output_dir.glob("*.tokens"))) > SHUFFLE_PARTITIONS.of(spark)
    # Simulate a truncated file left behind by a lost executor.
    (output_dir / "lost.tokens").write_bytes(b"cut off")

    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)
    expected_in_range = [row for row in expected if 7 <= row[0] <= 23]
    assert_rows_equal(
        read_token_files(spark, str(output_dir), between=(7, 23)), expected_in_range
    )
    with pytest.raises(SettingError, match="already"):
        write_token_files(docs, encoder, str(output_dir))


def test_missing_corpus_raises_but_empty_corpus_returns_no_rows(
    spark, tmp_path, encoder
):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(corpus(spark, {}), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_tokens_query_round_trips_token_ids(
    spark, small_dataset, dataset_texts, ids_of
):
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in _rows(dataset_texts, ids_of)
    ]
    assert_rows_equal(queries.stored_tokens(spark, small_dataset), expected)
