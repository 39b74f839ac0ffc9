"""Round-trip tests for packing documents into sequences."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.llm import queries
from trendstar.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_histogram_packing_matches_per_piece_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 20
        heapq.heappush(pack_sizes, length + (heapq.heappop(pack_sizes) if fits else 0))
    patterns = shortest_pack_first(Counter(lengths), 20)
    packs = [pattern for pattern in patterns for _ in range(pattern.packs)]
    assert sorted(pattern.used for pattern in packs) == sorted(pack_sizes)
    assert sum((Counter(dict(pack.runs)) for pack in packs), Counter()) == Counter(
        lengths
    )
    assert len(patterns) <= 2 * len(set(lengths))


def test_trillions_of_equal_length_pieces_produce_two_patterns():
    full, remainder = shortest_pack_first({10: 409 * 10**10 + 3}, 4096)
    assert (full.used, full.packs, remainder.used, remainder.packs) == (
        4090,
        10**10,
        30,
        1,
    )


def test_edge_case_rows_round_trip_through_sequences(
    spark, as_if_large, encoder, ids_of
):
    texts = {
        n: generate_text(n, 3 if n % 2 else n) for n in range(90)
    } | EDGE_CASE_TEXTS
    texts[90] = generate_text(90, 30_000)
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 60
    )
    pieces = pack_documents(docs, encoder, max_length=100)

    actual = Counter()
    for _, n_tokens, doc_ids, offsets, ids in collect_rows(
        assemble_sequences(pieces, 100, pad_id=7)
    ):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        ends = [*offsets[1:], n_tokens]
        actual.update(
            (doc, *ids[start:end]) for doc, start, end in zip(doc_ids, offsets, ends)
        )
    tokenized = [
        (doc_id, ids_of(text))
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
    ]
    expected = (
        (doc, *ids[i : i + 100])
        for doc, ids in tokenized
        for i in range(0, len(ids), 100)
    )
    assert actual == Counter(expected)


def test_splits_documents_just_over_half_max_length_to_reduce_padding(
    spark, encoder, ids_of
):
    texts = {n: " ".join(f"{n + 7**50:052}") for n in range(200)}
    pieces = pack_documents(corpus(spark, texts), encoder, max_length=100)
    actual = defaultdict(list)
    for doc_id, start, ids in sorted(
        collect_rows(pieces.select("doc_id", "start", "ids"))
    ):
        assert start == len(actual[doc_id])
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert actual == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert (
        pieces.count() == 400
        and assemble_sequences(pieces, 100).count() <= 200 * 0.53 * 1.02
    )


def test_empty_corpus_returns_no_pieces(spark, encoder):
    assert pack_documents(corpus(spark, {}), encoder).isEmpty()


def test_pieces_cover_documents_and_sequences_contiguously(
    spark, small_dataset, dataset_texts, ids_of
):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in dataset_texts.items()
    }
    pieces = collect_rows(queries.packed_pieces(spark, small_dataset))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    for sequence, offset, length in sorted((row[5], row[6], row[2]) for row in pieces):
        assert offset == sequence_lengths[sequence] <= 4096 - length
        sequence_lengths[sequence] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert sum(sequence_lengths.values()) >= 0.97 * 4096 * len(sequence_lengths)
