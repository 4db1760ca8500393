"""Check that every query with reference SQL returns the same result as that SQL does in DuckDB."""

import pytest

from tests.support import assert_matches_sql, large_data_plans, run_concurrently
from tillroll.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
ORDERED_QUERIES = {
    "hourly_volume",
    "ingredient_lists",
    "ingredient_usage",
    "ingredient_usage_as_asked",
    "sort_rows",
}

pytestmark = pytest.mark.parametrize("name", QUERIES_WITH_SQL)


def compare_all_queries(request, spark, data_dir):
    def compare_query(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            name,
            data_dir,
            ordered=name in ORDERED_QUERIES,
        )

    return run_concurrently(request, compare_query)


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir):
    return compare_all_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    return compare_all_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compare_all_queries(request, spark, empty_dir)


@pytest.fixture(scope="module")
def with_large_data_plans(request, spark, awkward_dir):
    with large_data_plans(spark):
        return compare_all_queries(request, spark, awkward_dir)


def test_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


def test_matches_sql_on_edge_case_rows(on_awkward_rows, name):
    on_awkward_rows[name].result()


def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


def test_matches_sql_with_large_data_plans(with_large_data_plans, name):
    with_large_data_plans[name].result()
