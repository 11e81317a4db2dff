"""Check that each query with reference SQL matches the result of that SQL in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

import larder.queries
from tests.support import LARGE_DATA_CONF, assert_matches_sql, session_settings


def get_queries_with_sql() -> list:
    test_cases = []
    for module_info in pkgutil.iter_modules(larder.queries.__path__, "larder.queries."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                if function.__module__ == module.__name__:
                    test_cases.append(pytest.param(function, sql, id=name))
    return test_cases


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_sql_on_edge_cases_with_large_data_conf(
    spark, awkward_dir, query, sql
):
    with session_settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
