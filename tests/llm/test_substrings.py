"""Tests for substring deduplication, checked against a brute-force sliding-window count."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from trendstar.llm import queries, substrings
from trendstar.llm.lempel_ziv import ReferenceBlock
from trendstar.llm.substrings import remove_repeated_passages


def test_finds_repeat_spanning_factor_boundary():
    block = ReferenceBlock(pa.array(["a b c d e f", "a b c d x", "y c d e"]), window=3)
    assert sorted(block.long_factors().tolist()) == [
        [0, 0, 4],
        [0, 2, 3],
        [1, 0, 4],
        [2, 1, 3],
    ]


def test_removes_all_35_word_repeats_and_keeps_34_word_repeats(spark):
    long = generate_text("long", 35)
    short = generate_text("short", 34)
    texts = {
        1: f"a {long} b {short} c",
        2: f"{short}\n{long}",
        3: long.upper(),
        4: "x " * 36,
    }
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, texts)).select(
            "doc_id", "text", "spans"
        ),
        [
            (1, f"a b {short} c", [{"start": 1, "length": 35}]),
            (2, short, [{"start": 34, "length": 35}]),
            (3, long.upper(), []),
            (4, "", [{"start": 0, "length": 36}]),
        ],
    )


@pytest.mark.parametrize("window", [1, 9, 35])
@pytest.mark.parametrize(
    "passages_per_block", [4, 4096], ids=["hot anchors", "usual anchors"]
)
def test_overlapping_and_periodic_passages_match_brute_force(
    spark, window, passages_per_block
):
    rng = random.Random(window)
    source = words("source", 400)

    def make_passage(seed: str) -> list[str]:
        start = rng.randrange(400)
        size = rng.randrange(70)
        periodic = (words(seed, rng.randint(1, 12)) * 70)[:size]
        excerpt = source[start : start + size]
        return rng.choice((excerpt, source[:12], periodic, words(seed, size)))

    texts = {
        n: " ".join(word for k in range(3) for word in make_passage(f"{n} {k}"))
        for n in range(80)
    }
    with patch.object(substrings, "REFERENCE_PASSAGES", passages_per_block):
        actual = remove_repeated_passages(corpus(spark, texts), window)
        assert_rows_equal(
            actual.drop("spans"), brute_force.remove_repeats(texts, window)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = {
        1: f"{generate_text(1, 60_000)} {generate_text(2)}",
        2: generate_text(2),
        3: "la " * 50_000,
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    assert_rows_equal(
        remove_repeated_passages(docs).drop("spans"), brute_force.remove_repeats(texts)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, {})).isEmpty()


def test_repeated_passages_query_matches_brute_force(
    spark, small_dataset, dataset_texts
):
    expected = brute_force.remove_repeats(dataset_texts)
    expected_hashed = [
        (*counts, brute_force.sha256(text)) for *counts, text in expected
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dataset), expected_hashed)
