"""Tests that queries expressible in SQL return the same rows as DuckDB."""

from __future__ import annotations

import re

import pytest

from tests.compare import recorded_plans, collect_rows
from trendstar.plans import queries as plans
from trendstar.storage import materialize

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def test_recorded_plans_include_materialized_steps(spark):
    with recorded_plans(spark) as physical_plans:
        collect_rows(
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
        )
    assert re.findall(UNSCALABLE_OPERATORS_PATTERN, "".join(physical_plans))
