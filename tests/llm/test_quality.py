"""Tests for document quality rules and host blocking."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, recorded_plans, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.llm import queries
from trendstar.llm.quality import (
    drop_low_quality_documents,
    evaluate_hosts,
    evaluate_quality,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    fragments = (*"aAb1#|é\0", "\U0001f600", " ", " ", " ", "\n", "\n", "\r\n", "\t")
    texts = {n: "".join(rng.choices(fragments, k=n)) for n in range(300)} | {
        300: "a a a a"
    }
    actual = evaluate_quality(corpus(spark, texts)).select("doc_id", *BASE_METRICS)
    assert_rows_equal(
        actual,
        [(doc_id, *brute_force.measures(text)) for doc_id, text in texts.items()],
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    def make_distinct_words(count: int, suffix: str = "") -> str:
        return " ".join(f"w{i}{suffix}" for i in range(count))

    cases = [
        (make_distinct_words(50), []),
        (make_distinct_words(49), ["too_short"]),
        (
            f"{make_distinct_words(25, 'a')} {make_distinct_words(50)} {make_distinct_words(25, 'a')}",
            [],
        ),
        (
            f"{make_distinct_words(25, 'a')} {make_distinct_words(49)} {make_distinct_words(25, 'a')}",
            ["repetitive"],
        ),
        (make_distinct_words(50) + "#" * 10, []),
        (make_distinct_words(50) + "#" * 11, ["symbols"]),
        (make_distinct_words(50) + "\nagain\n \n" * 3, []),
        (make_distinct_words(50) + "\nagain\n \n" * 4, ["dup_lines"]),
        (make_distinct_words(50, "o" * 20), ["word_length"]),
    ]
    quality_df = evaluate_quality(
        corpus(spark, {n: text for n, (text, _) in enumerate(cases)})
    )
    assert_rows_equal(
        quality_df.select("text", "failed_rules", "kept"),
        [(*c, not c[1]) for c in cases],
    )


def test_blocks_host_only_with_sufficient_evidence(spark, as_if_large):
    # (passing, failing) page counts per host.
    page_counts = {f"{n}.example": (30, n % 4) for n in range(12)} | {
        "big.example": (300, 20),
        "unlucky.example": (1, 2),
        "HTTPS://user@www.Spam.example:80/a?b": (1, 30),
        "spam.example": (1, 30),
        None: (1, 60),
    }
    rows = [
        (None, text, "en", host)
        for host, (n_passing, n_failing) in page_counts.items()
        for text in [generate_text(1)] * n_passing + ["short"] * n_failing
    ]
    with recorded_plans(spark) as plans:
        quality_df = evaluate_quality(make_df(spark, rows, DOCUMENTS_SCHEMA))
        blocked_df = quality_df.where("size(failed_rules) = 0 AND NOT kept")
        assert_rows_equal(
            blocked_df.select("host", "host_blocked"), [("spam.example", True)] * 2
        )
    assert "_salt" in plans[-1] and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_fitted_prior_matches_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    rates = {f"{n}.example": rng.betavariate(2, 8) for n in range(600)}
    rows = [
        (host, ["any"] * (rng.random() < rates[host]))
        for host in rates
        for _ in range(40)
    ]
    rule_results = make_df(
        spark, rows + [("new", ["any"])] * 10, "host string, failed_rules array<string>"
    )
    (rate,) = (
        evaluate_hosts(rule_results)
        .where("host = 'new'")
        .select("host_failure_rate")
        .first()
    )
    assert rate == pytest.approx((2 + 10) / (10 + 10), abs=0.04)


def test_single_host_is_never_blocked(spark):
    docs = corpus(spark, {0: generate_text(0)} | dict.fromkeys(range(1, 40), "short"))
    assert_rows_equal(drop_low_quality_documents(docs).select("doc_id"), [(0,)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = {
        1: generate_text(1),
        2: generate_text(2, 100_000),
        3: "la\n" * 50_000,
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    rows = collect_rows(docs)
    expected = [
        (doc_id, "mine", *brute_force.measures(text)) for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        evaluate_quality(docs).select("doc_id", "row", *BASE_METRICS), expected
    )
    assert_rows_equal(
        drop_low_quality_documents(docs),
        [row for row in rows if row[1] in (texts[1], texts[2])],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(corpus(spark, {})).isEmpty()


def test_quality_verdicts_query_is_consistent_with_metrics(
    spark, small_dataset, dataset_texts
):
    actual = collect_rows(queries.quality_verdicts(spark, small_dataset))
    assert len(actual) == len(dataset_texts)
    for doc_id, *metrics, base_failed, kept in (row[:8] for row in actual):
        assert tuple(metrics) == brute_force.measures(dataset_texts[doc_id])
        assert base_failed == (metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        assert not (base_failed and kept)
