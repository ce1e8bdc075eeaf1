"""Tests for each named query against its SQL definition, on typical, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from starmart.definitions import load_definition
from starmart.registry import named_queries
from tests.support import (
    assert_matches_sql,
    get_extract_dir,
    physical_plan,
    run_checks_concurrently,
)

QUERIES = named_queries()

# Approximate and model-based queries, covered by test_estimates and test_models instead.
QUERIES_WITHOUT_DEFINITION = {
    "approx_customers_by_period",
    "approx_order_value_quantiles",
    "customer_segments",
    "demand_forecast",
    "late_shipment_model",
    "order_anomaly_scores",
    "product_recommendations",
}


@pytest.fixture(scope="module")
def outcome(request, spark, awkward_dir, empty_dir):
    data_dirs = {
        "usual": get_extract_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_query(name: str, tables: str) -> None:
        result = QUERIES[name](spark, data_dirs[tables])
        plan = physical_plan(result)
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
            assert operator not in plan
        if name in QUERIES_WITHOUT_DEFINITION:
            assert bool(result.collect()) == (tables != "empty")
        else:
            assert_matches_sql(result, load_definition(name), data_dirs[tables])

    yield from run_checks_concurrently(request, spark, check_query)


def test_every_query_is_documented():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
