"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from unittest.mock import patch

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from trendstar.llm import queries
from trendstar.llm.jaccard import JaccardJoin


def _make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def _replace_words(base_words: list[str], doc_id: int, positions: list[int]) -> str:
    return " ".join(
        f"new{doc_id}" if i in positions else word for i, word in enumerate(base_words)
    )


@pytest.fixture
def verified() -> Iterator[list[int]]:
    """Record the number of distinct candidate pairs in each verification call."""
    counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates):
        counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    with patch.object(JaccardJoin, "_verified", verify_spy):
        yield counts


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, Fraction(4, 5)), (2, Fraction(1, 3))]
)
def test_links_and_components_match_brute_force_for_overlapping_sets(
    spark, as_if_large, width, threshold
):
    rng = random.Random(width)
    texts = {
        n: " ".join(rng.choices("abcdefghijk", k=rng.randrange(14))) for n in range(160)
    }
    join = JaccardJoin(corpus(spark, texts), width, threshold)
    assert_rows_equal(
        join.components(), brute_force.components(texts, width, threshold)
    )

    min_id_by_shingles = {
        brute_force.shingles(texts[n], width): n for n in reversed(texts)
    }
    distinct_texts = {n: texts[n] for n in min_id_by_shingles.values()}
    assert_rows_equal(join.links(), brute_force.links(distinct_texts, width, threshold))


def test_counts_links_between_documents_not_shingle_sets(spark):
    chain = {
        step: _make_numbered_text(10 * step, 100 + 10 * step) for step in range(1, 5)
    }
    texts = (
        chain
        | dict.fromkeys(range(10, 50), chain[2].upper())
        | {50: generate_text(50)}
        | EDGE_CASE_TEXTS
    )
    degrees = Counter(
        doc_id for id_a, id_b, _ in brute_force.links(texts) for doc_id in (id_a, id_b)
    )
    actual = JaccardJoin(
        with_duplicate_and_null_ids(corpus(spark, texts), 3)
    ).link_counts()
    assert [degrees[doc_id] for doc_id in chain] == [41, 42, 42, 1]
    assert_rows_equal(actual, [(doc_id, degrees[doc_id]) for doc_id in texts])


def test_threshold_is_exact_and_components_are_transitive(spark):
    texts = {
        # Jaccard similarities of 8/10 (at the threshold) and 7/9 (just below it).
        1: _make_numbered_text(0, 12),
        2: _make_numbered_text(0, 14).upper(),
        3: _make_numbered_text(100, 111),
        4: _make_numbered_text(100, 113),
        # A chain in which only adjacent documents meet the threshold.
        **{
            20 - step: _make_numbered_text(200 + 10 * step, 300 + 10 * step)
            for step in range(9)
        },
    }
    actual = JaccardJoin(corpus(spark, texts)).components()
    chain = [(doc_id, 96, 12) for doc_id in range(12, 21)]
    assert_rows_equal(actual, [(1, 8, 1), (2, 10, 1), (3, 7, 3), (4, 9, 4), *chain])


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, verified):
    rng = random.Random(3)
    base_words = words("base", 150)
    variants = {
        n: _replace_words(base_words, n, rng.sample(range(150), n % 6))
        for n in range(1500)
    }
    # The shared shingles appear earlier in these excerpts than in any of the variants.
    excerpts = {
        -n: " ".join(base_words[n * 10 - 10 : n * 10 + 10]) for n in range(1, 15)
    }
    actual = collect_rows(JaccardJoin(corpus(spark, variants | excerpts)).components())
    near_duplicate_ids = {
        n for n in variants if brute_force.links({-1: variants[0], n: variants[n]})
    }
    assert {
        doc_id for doc_id, _, component in actual if component == 0
    } == near_duplicate_ids
    assert sum(verified) < 4 * len(variants)


def test_prunes_candidate_pairs_just_below_threshold(spark, verified):
    rng = random.Random(4)
    base_words = words("base", 150)
    texts = {
        n: _replace_words(base_words, n, rng.sample(range(5, 145, 5), 3))
        for n in range(400)
    }
    assert_rows_equal(
        JaccardJoin(corpus(spark, texts)).components(), brute_force.components(texts)
    )
    assert sum(verified) < 4 * len(texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = {
        1: generate_text(1, 60_000),
        2: generate_text(1, 70_000),
        3: generate_text(1, 20_000),
        4: None,
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), -5
    )
    assert_rows_equal(JaccardJoin(docs).components(), brute_force.components(texts))


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_words_has_no_links(spark, texts):
    assert_rows_equal(
        JaccardJoin(corpus(spark, texts)).components(), [(n, 0, n) for n in texts]
    )


def test_dataset_components_match_brute_force(spark, small_dataset, dataset_texts):
    assert_rows_equal(
        queries.near_copies(spark, small_dataset), brute_force.components(dataset_texts)
    )
