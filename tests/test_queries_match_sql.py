"""Test every query against its DuckDB reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from airtally.schemas import INPUT_TABLES
from tests.rows import append_input_files
from tests.support import (
    CLUSTER_PLAN_CONF,
    QUERIES,
    STATEMENTS,
    assert_same_rows,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    settings,
)

# Matches a cross join, a Python or pandas UDF, or a single-partition window.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def run_queries(spark, request):
    """Run the selected queries concurrently, since on small tables each leaves most cores idle."""
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    query_names = [
        name
        for name in QUERIES
        if any(test.endswith(f"[{name}]") for test in test_names)
    ]

    def run_query(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    def run_all(data_dir) -> dict[str, Future]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                name: pool.submit(run_query, name, str(data_dir))
                for name in query_names or QUERIES
            }

    return run_all


@pytest.fixture(scope="module")
def on_samples(run_queries, data_root):
    return run_queries(data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(spark, run_queries, awkward_dir):
    with settings(spark, CLUSTER_PLAN_CONF), recorded_plans(spark) as plans:
        return run_queries(awkward_dir), plans


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


@pytest.fixture(scope="module")
def on_empty(run_queries, empty_dir):
    return run_queries(empty_dir)


def collect_verified_rows(future: Future, name: str, data_dir) -> list[tuple]:
    """Return a query's rows, asserting that they match its reference SQL if it has any."""
    columns, rows = future.result()
    if name in STATEMENTS:
        expected_columns, expected_rows = run_sql(STATEMENTS[name], data_dir)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
    return rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_sample_tables(on_samples, data_root, name):
    assert collect_verified_rows(on_samples[name], name, data_root / "sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(on_awkward, awkward_dir, name):
    results, _ = on_awkward
    rows = collect_verified_rows(results[name], name, awkward_dir)
    assert rows
    assert name in STATEMENTS or not any(None in row for row in rows)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(on_empty, empty_dir, name):
    rows = collect_verified_rows(on_empty[name], name, empty_dir)
    assert name in STATEMENTS or rows == []


def test_query_plans_have_no_unscalable_operators(on_awkward):
    _, plans = on_awkward
    assert plans and not [
        plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]
