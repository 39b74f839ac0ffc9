"""End-to-end tests for the pipeline from documents to packed sequences, using synthetic data."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.llm.corpus import store

LANGUAGES = ["en"] * 150 + ["de"] * 20


def _write_labels(spark, data_dir, doc_ids) -> str:
    labels = make_df(
        spark, [(doc_id, 1) for doc_id in doc_ids], "doc_id long, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, ids_of):
    clean = {n: generate_text(n, 200, language) for n, language in enumerate(LANGUAGES)}
    clean[0] = generate_text(0, 20_000)
    low_quality = {
        200: "spam " * 99,
        201: generate_text(201).replace(" ", "### "),
    } | EDGE_CASE_TEXTS
    duplicates = {
        300: clean[7].replace(" ", " \n", 5),
        400: f"{clean[0]} more",
        401: clean[9].upper(),
    }
    texts = clean | low_quality | duplicates
    languages = dict(enumerate(LANGUAGES))
    docs = make_df(
        spark, [(n, texts[n], languages.get(n), None) for n in texts], DOCUMENTS_SCHEMA
    )
    docs = input_df = with_duplicate_and_null_ids(with_conflicting_columns(docs), 5)
    data_dir = _write_labels(spark, tmp_path, range(0, 170, 2))
    input_rows = set(collect_rows(docs))

    ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        rows = collect_rows(docs)
        assert docs.dtypes == input_df.dtypes and set(rows) <= input_rows
        ids_by_stage.append(Counter(doc_id for doc_id, *_ in rows))
    assert ids_by_stage[:3] == [
        Counter([*clean, *extra_ids])
        for extra_ids in ([*duplicates, 5, None], [400, 401], [])
    ]
    language_counts = Counter(
        languages[doc_id] for doc_id in ids_by_stage[3].elements()
    )
    assert (
        ids_by_stage[3] <= ids_by_stage[2]
        and language_counts["de"] >= 19
        and 20 < language_counts["en"] < 50
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    token_counts = dict(collect_rows(pieces.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(ids_of(texts[doc_id])) for doc_id in ids_by_stage[3]
    }


def test_empty_tables_return_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, _write_labels(spark, tmp_path, [])).isEmpty()
