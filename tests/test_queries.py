"""Test queries on sample, edge-case and empty tables, comparing with reference SQL where available."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

import pyarrow as pa
import pytest

from malthouse.catalog import get_all_queries
from tests.support import (
    assert_same_rows,
    large_data_paths,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := get_reference_sql(name))}


class QueryResult(NamedTuple):
    plan: str
    rows: pa.Table


def run_selected_queries(
    request, spark, data_dir: str
) -> dict[str, Future[QueryResult]]:
    """Run queries for the selected tests using this fixture concurrently, since a single query leaves cores idle."""

    def run_query(name: str) -> QueryResult:
        result = QUERIES[name](spark, data_dir)
        return QueryResult(get_physical_plan(result), result.toArrow())

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_data):
    return run_selected_queries(request, spark, sample_data)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_data):
    with large_data_paths(spark):
        return run_selected_queries(request, spark, awkward_data)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_data):
    return run_selected_queries(request, spark, empty_data)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_join_or_python_udf(on_sample, name):
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in on_sample[name].result().plan
    ]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(on_sample, sample_data, name):
    assert_same_rows(
        on_sample[name].result().rows, run_sql(REFERENCE_SQL[name], sample_data)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_data(on_awkward, awkward_data, name):
    expected = run_sql(REFERENCE_SQL[name], awkward_data)
    assert expected.num_rows > 0
    assert_same_rows(on_awkward[name].result().rows, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(on_empty, name):
    grand_total_only = [("Todos", 0, 0, 0, "0", "0")]
    assert collect_sorted_rows(on_empty[name].result().rows) == (
        grand_total_only if name == "country_kpis" else []
    )
