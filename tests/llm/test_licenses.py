"""Tests for license scanning. The modified notices are synthetic."""

from __future__ import annotations

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, recorded_plans, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.errors import SettingError
from trendstar.llm import queries
from trendstar.llm.license_templates import NOTICES, LicenseTemplate
from trendstar.llm.licenses import scan_licenses


def _explode_spans(scanned_df):
    return scanned_df.select("doc_id", F.inline("spans")).drop("template")


def test_base_phrases_among_partial_phrases_match_brute_force(
    spark, tmp_path, dataset_texts
):
    rng = random.Random(1)
    fragments = (
        "under the",
        "MIT license",
        "Apache License,",
        "Version 2",
        "CC-BY",
        "nc",
        "cc",
        "2é",
    )
    texts = {
        -n: " ".join(rng.choices(fragments, k=n % 40)) for n in range(1, 400)
    } | dataset_texts
    texts |= {-400: "under the MİT license", -401: "cc\u00a0by nc", -402: "CC_BY\x7fNC"}
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with recorded_plans(spark) as plans:
        actual = collect_rows(queries.license_findings(spark, str(tmp_path)))

    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    expected = [
        (doc_id, *brute_force.find_license_positions(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (score > 0) == bool(labels)


def test_modified_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    notice = [f"n{i}" for i in range(40)]
    modified_notice = [*notice[:12], "two", "more", *notice[12:25], *notice[29:]]
    split_notice = [*notice[:20], generate_text(1), *notice[20:]]
    texts = {
        1: ["before", *modified_notice, "after"],
        2: split_notice,
        3: notice[::-1],
        4: notice * 2,
    }
    docs = corpus(spark, {doc_id: " ".join(words) for doc_id, words in texts.items()})
    actual = scan_licenses(docs, [LicenseTemplate("own", " ".join(notice), 0.75)])
    assert_rows_equal(
        _explode_spans(actual).drop("label"),
        [(1, 1, 39, 0.9), (4, 0, 40, 1.0), (4, 40, 80, 1.0)],
    )


def test_labels_each_standard_notice_correctly(spark):
    texts = {
        n: notice.text.replace(" the ", "\n * the ") for n, notice in enumerate(NOTICES)
    }
    actual = (
        _explode_spans(scan_licenses(corpus(spark, texts)))
        .select("doc_id", "label")
        .distinct()
    )
    assert_rows_equal(actual, [(n, notice.label) for n, notice in enumerate(NOTICES)])


def test_verification_rejects_hash_collisions(spark):
    docs = corpus(spark, {1: "aa bb cc", 2: "xx cc by nc"})
    with patch.object(F, "xxhash64", F.length):
        assert_rows_equal(
            _explode_spans(scan_licenses(docs)), [(2, 1, 4, "cc-by-nc", 1.0)]
        )


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(SettingError, match="fewer than 3 words"):
        scan_licenses(corpus(spark, {}), [LicenseTemplate("own", "public domain")])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = {
        1: "cc by nc",
        2: f"{generate_text(2, 100_000)} cc by nc",
        3: "cc by nc " * 5000,
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    expected = [
        (doc_id, *brute_force.find_license_positions(text)[:2])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "n_words", F.size("spans")), expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(corpus(spark, {})).isEmpty()
