"""Test that every query with a plain SQL equivalent returns the same results as that SQL."""

import pytest

from stocktake.plain_sql import has_plain_sql
from stocktake.queries import QUERIES
from tests.support import assert_matches_plain_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_plain_sql(name)]


@pytest.mark.parametrize("inventory", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(spark, request, name, inventory):
    data_dir = request.getfixturevalue(inventory)
    assert_matches_plain_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_plain_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
