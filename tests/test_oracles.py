"""Every query with a DuckDB statement returns the same rows as the statement."""

import pytest

from eventloom.plans.sql import oracle_queries
from eventloom.plans.registry import query_functions
from tests.compare import assert_same, duck

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, con, name):
    df = query_functions()[name](spark, data_dir)
    assert_same(df, con, ORACLES[name])
