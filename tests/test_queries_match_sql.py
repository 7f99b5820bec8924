"""Tests that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import importlib
import re
from functools import partial

import pytest

from faultline.queries import QUERIES
from faultline.session import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

UNSCALABLE_STEPS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def get_queries_with_sql():
    for name, query in QUERIES.items():
        sql_module = importlib.import_module(
            query.__module__.replace(".queries", ".expected_sql")
        )
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def sessions(spark, sample_data, awkward_data, empty_data):
    """Return one session per data directory so checks can run concurrently without sharing temp views."""
    return {
        data_dir: spark.newSession()
        for data_dir in (sample_data, awkward_data, empty_data)
    }


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_sql_on_sample_edge_case_and_empty_data(
    spark, sessions, query, sql
):
    def check_query(data_dir):
        try:
            result_df = query(sessions[data_dir], data_dir)
            assert not UNSCALABLE_STEPS.search(get_physical_plan(result_df))
            return assert_matches_sql(result_df, data_dir, sql)
        except Exception as error:
            error.add_note(f"on the data in {data_dir}")
            raise

    row_counts = run_concurrently(
        spark, *(partial(check_query, data_dir) for data_dir in sessions)
    )
    assert any(row_counts), "no data folder gives this query anything to find"
