"""Tests for resampling domains to target mixture weights."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.errors import SettingError
from trendstar.llm import queries, recipe
from trendstar.llm.domains import DomainClassifier, fit_domain_classifier
from trendstar.llm.mixing import MixtureConfig, mix_documents, compute_mixing_rates

# At 100 words per document: 60,000 (en), 15,000 (de) and 5,000 (ru) words.
LANGUAGES = ["en"] * 600 + ["de"] * 150 + ["ru"] * 50


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    rows = [
        (lang, generate_text(f"old {n}", 200, lang))
        for n in range(30)
        for lang in ("en", "de", "ru")
    ]
    invalid_rows = [(None, "a"), ("x", None)]
    return fit_domain_classifier(
        make_df(spark, rows + invalid_rows, "lang string, text string"), "lang"
    )


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    return corpus(
        spark, {n: generate_text(n, 100, lang) for n, lang in enumerate(LANGUAGES)}
    )


def _token_totals_by_domain(
    rates_df: DataFrame, weight_col: str = "rate"
) -> dict[str, float]:
    posteriors_df = rates_df.select(weight_col, "n_tokens", F.explode("posteriors"))
    return dict(
        collect_rows(
            posteriors_df.groupBy("key").agg(
                F.expr(f"sum({weight_col} * n_tokens * value)")
            )
        )
    )


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        (
            MixtureConfig({"en": 2, "de": 1, "ru": 1, "other": 9}),
            (40_000, 20_000, 20_000),
        ),
        (MixtureConfig({"en": 1, "de": 1, "ru": 1}, max_rate=1), (5000, 5000, 5000)),
        (MixtureConfig({"en": 1, "de": 1}), (37_500, 37_500, 5000)),
        (
            MixtureConfig({"en": 0, "de": 2, "ru": 1}, total_tokens=9000),
            (0, 6000, 3000),
        ),
    ],
)
def test_token_totals_match_targets(docs, classifier, mixture, expected):
    rates_df = compute_mixing_rates(docs, classifier, mixture)
    targets = dict(zip(("en", "de", "ru"), expected))
    assert _token_totals_by_domain(rates_df) == pytest.approx(
        targets, abs=0.002 * sum(expected)
    )
    assert _token_totals_by_domain(rates_df, "copies") == pytest.approx(
        targets, abs=3000
    )
    assert rates_df.filter(~F.col("rate").between(0, mixture.max_rate)).isEmpty()


def test_mixed_domain_documents_count_towards_both_domains(spark, classifier):
    bilingual_texts = {
        n: f"{generate_text(n, 40 + n % 20)} {generate_text(n, 50, 'de')}"
        for n in range(300)
    }
    mixture = MixtureConfig({"en": 7, "de": 3, "ru": 0})
    rates_df = compute_mixing_rates(corpus(spark, bilingual_texts), classifier, mixture)
    assert rates_df.filter("posteriors['en'] BETWEEN 0.1 AND 0.9").count() > 100
    totals = _token_totals_by_domain(rates_df)
    assert totals["en"] / sum(totals.values()) == pytest.approx(0.7, abs=0.002)


def test_logs_infeasible_targets(docs, classifier, caplog):
    docs_with_counts = docs.withColumn("ids", F.expr("if(doc_id = 799, NULL, 10)"))
    mixture = MixtureConfig({"en": 1, "de": 1, "ru": 1}, max_rate=2, total_tokens=9000)
    totals = _token_totals_by_domain(
        compute_mixing_rates(docs_with_counts, classifier, mixture, tokens="ids")
    )
    assert totals == pytest.approx({"en": 3000, "de": 3000, "ru": 980}, abs=10)
    assert "instead of" in caplog.text


def test_sampling_depends_on_seed_not_partitioning(docs, classifier):
    mixture = MixtureConfig({"en": 1, "de": 1})
    baseline_rows = collect_rows(mix_documents(docs, classifier, mixture))
    assert_rows_equal(
        mix_documents(docs.repartition(7), classifier, mixture), baseline_rows
    )
    assert Counter(
        collect_rows(mix_documents(docs, classifier, mixture, seed=1))
    ) != Counter(baseline_rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    texts = {1: generate_text(1), 2: generate_text(2, 100_000, "de")} | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    assert_rows_equal(
        mix_documents(docs, classifier, MixtureConfig({})), collect_rows(docs)
    )
    rates_df = compute_mixing_rates(
        docs, classifier, MixtureConfig({"en": 1, "de": 1})
    ).filter("text IS NULL")
    tied_posteriors_df = rates_df.select("row", "n_tokens", "domain", "posteriors.en")
    assert_rows_equal(tied_posteriors_df, [("mine", 0, "de", 1 / 3)] * 2)


def test_mixing_is_noop_without_documents_or_domains(spark, docs, classifier):
    empty_df = corpus(spark, {})
    mixture = MixtureConfig({"en": 1})
    assert mix_documents(empty_df, classifier, mixture).isEmpty()
    assert_rows_equal(
        mix_documents(docs, fit_domain_classifier(empty_df, "lang"), mixture),
        collect_rows(docs),
    )


def test_rejects_negative_weight():
    with pytest.raises(SettingError):
        MixtureConfig({"en": -1})


def test_dataset_mixture_matches_recipe_weights(spark, medium_dataset):
    rates_df = queries.domain_mix(spark, medium_dataset)
    posteriors = F.from_json("posteriors", "map<string, double>")
    totals = _token_totals_by_domain(rates_df.withColumn("posteriors", posteriors))
    proportions = {
        domain: tokens / sum(totals.values()) for domain, tokens in totals.items()
    }
    assert proportions == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.002)

    unlabelled_sql = (
        "SELECT doc_id, lang FROM documents ANTI JOIN labels USING (doc_id)"
    )
    _, held_out = run_duckdb_query(medium_dataset, unlabelled_sql)
    predictions = dict(collect_rows(rates_df.select("doc_id", "domain")))
    assert sum(
        predictions[doc_id] == language for doc_id, language in held_out
    ) >= 0.9 * len(held_out)
