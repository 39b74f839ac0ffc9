"""Tests for language identification accuracy on held-out texts."""

from __future__ import annotations

import pytest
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
from trendstar.llm import queries
from trendstar.llm.corpus import read_table
from trendstar.llm.language import LanguageModel, fit_language_model, identify_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model on `en` and on `two`, a synthetic language written in two scripts."""
    label_languages = (("en", "en"), ("two", "de"), ("two", "ru"))
    rows = [
        (label, generate_text(n, 20 + n, lang))
        for n in range(90)
        for label, lang in label_languages
    ]
    invalid_rows = [
        (None, generate_text(1, 80, "fi")),
        ("digits", "123"),
        ("nothing", None),
    ]
    return fit_language_model(
        make_df(spark, rows + rows[:1] * 200 + invalid_rows, LABELLED_SCHEMA),
        "lang",
        4,
        60,
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dataset, tmp_path
):
    predictions = collect_rows(queries.document_languages(spark, medium_dataset))
    true_labels = dict(
        run_duckdb_query(medium_dataset, "SELECT doc_id, lang FROM documents")[1]
    )
    correct = [
        language == true_labels[doc_id]
        for doc_id, held_out, language, *_ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(correct) > 150
        and sum(correct) >= 0.98 * len(correct)
    )
    assert sum(rejected for *_, rejected in predictions) < 0.02 * len(predictions)

    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'wrong', lang)")
    docs = read_table(spark, medium_dataset, "documents").withColumn(
        "lang", corrupted_lang
    )
    docs.drop("source").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)), predictions, tolerance=1e-5
    )


def test_identifies_both_scripts_and_rejects_unknown_language(spark, model):
    texts = {
        n: generate_text("new", 70, lang)
        for n, lang in enumerate(("en", "de", "ru", "fi"))
    }
    predictions = identify_languages(corpus(spark, texts), model)
    assert_rows_equal(
        predictions.selectExpr("doc_id", "language", "score > 0.75"),
        [(0, "en", True), (1, "two", True), (2, "two", True), (3, "und", False)],
    )
    assert set(model.languages) == {"en", "two"} and model.languages.count("two") > 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = {
        1: generate_text(1),
        2: "12 " * 400_000 + generate_text(2, 80, "ru"),
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    predictions = collect_rows(
        identify_languages(docs, model).select("text", "row", "nearest", "score")
    )
    assert len(predictions) == docs.count()
    for text, passthrough_value, nearest, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert passthrough_value == "mine" and 0 <= score <= has_letter
        assert (nearest != "und") == has_letter
        assert nearest == {texts[1]: "en", texts[2]: "two"}.get(text, nearest)


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_language_model(corpus(spark, {}))
    predictions = identify_languages(corpus(spark, {1: generate_text(1)}), empty_model)
    assert_rows_equal(predictions.select("language", "score"), [("und", 0.0)])
    assert identify_languages(corpus(spark, {}), model).isEmpty()


def test_rejects_too_many_labels(spark):
    with pytest.raises(SettingError, match="at most 256 labels"):
        fit_language_model(
            make_df(spark, [(f"{n}", "word") for n in range(257)], LABELLED_SCHEMA)
        )
