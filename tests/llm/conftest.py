"""Shared fixtures for the tokenizer and dataset texts."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.compare import run_duckdb_query
from trendstar.llm import recipe
from trendstar.llm.tokenizer import DocumentEncoder


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> DocumentEncoder:
    return recipe.load_document_encoder(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets token IDs directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{recipe.TOKENIZER_FILE}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def dataset_texts(small_dataset: str) -> dict[int, str]:
    return dict(
        run_duckdb_query(
            small_dataset, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )[1]
    )
