"""Tests that each query with reference SQL returns the same rows as that SQL."""

from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_sql

PLAN_MODULES = (
    "ingestion",
    "operations",
    "upkeep",
    "features",
    "reports",
    "health",
    "releases",
    "markets",
    "streams",
)


def iter_queries_with_sql():
    for module_name in PLAN_MODULES:
        statements = vars(import_module(f"ratewake.plans.{module_name}_sql"))
        for name, query in vars(import_module(f"ratewake.plans.{module_name}")).items():
            if callable(query) and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module", autouse=True)
def results_ready(run_ahead, data_dir):
    run_ahead([case.values[0] for case in iter_queries_with_sql()], data_dir)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(result_of, data_dir, query, statement):
    assert_same_rows(result_of(query, data_dir), run_sql(data_dir, statement))
