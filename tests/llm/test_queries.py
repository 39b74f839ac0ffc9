"""CLI tests for the queries that have a reference SQL implementation."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from trendstar.llm import sql
from trendstar.llm.__main__ import main

REFERENCE_SQL = {
    "exact_copies": sql.EXACT_DUPLICATE_GROUPS,
    "near_copies": sql.SIMILARITY_COMPONENTS,
    "repeated_passages": sql.TEXTS_WITHOUT_REPEATS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dataset, tmp_path, name):
    output_path = str(tmp_path / name)
    main([name, medium_dataset, output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), medium_dataset, REFERENCE_SQL[name]
    )
