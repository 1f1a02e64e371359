"""Test named queries on generated and edge-case tables, against DuckDB where SQL is available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lyrictide.cli import named_queries
from lyrictide.plans.sql import list_relation_names, build_statement
from tests import awkward
from tests.support import assert_same_table, get_physical_plan, run_sql

QUERIES = named_queries()
MODULES = sorted({query.__module__ for query in QUERIES.values()})

# Small queries spend most of their time on planning, so run several concurrently.
CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def awkward_dir(spark, tiny_dir, tmp_path_factory):
    return awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward"), tiny_dir)


def check_queries(spark, subtests, data_dir, names):
    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result, result.toArrow()

    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        futures = {name: pool.submit(run_query, name) for name in names}
    for name, future in futures.items():
        with subtests.test(name):
            result, rows = future.result()
            assert len(rows) > 0
            if name in list_relation_names():
                assert_same_table(rows, run_sql(build_statement(name), data_dir))
            plan = get_physical_plan(result)
            assert not any(
                node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
            )


def get_query_names(module):
    return [name for name, query in QUERIES.items() if query.__module__ == module]


@pytest.mark.parametrize("module", MODULES)
def test_queries_match_reference_sql(spark, subtests, small_dir, module):
    names_with_sql = [
        name for name in get_query_names(module) if name in list_relation_names()
    ]
    check_queries(spark, subtests, small_dir, names_with_sql)


@pytest.mark.parametrize("module", MODULES)
def test_queries_handle_edge_case_rows(spark, subtests, awkward_dir, module):
    check_queries(spark, subtests, awkward_dir, get_query_names(module))
