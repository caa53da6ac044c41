"""Tests that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from cartflow.cli import QUERIES
from cartflow.crosscheck import PACKAGE_DIR, load_statements
from tests.support import assert_matches_sql

STATEMENTS = load_statements(PACKAGE_DIR)
QUERY_NAMES = sorted(QUERIES.keys() & STATEMENTS.keys())


def mark_thorough_except(always_run: set[str]) -> list:
    return [
        name if name in always_run else pytest.param(name, marks=pytest.mark.thorough)
        for name in QUERY_NAMES
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
