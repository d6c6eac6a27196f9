"""Compare every query that has a SQL equivalent against DuckDB on the sample tables."""

import inspect

import pytest

from tallymill.baskets import queries as baskets
from tallymill.baskets import sql as baskets_sql
from tallymill.graphs import queries as graphs
from tallymill.graphs import sql as graphs_sql
from tallymill.logs import queries as logs
from tallymill.logs import sql as logs_sql
from tallymill.orders import queries as orders
from tallymill.orders import sql as orders_sql
from tallymill.text import queries as text
from tallymill.text import sql as text_sql
from tallymill.web import queries as web
from tallymill.web import sql as web_sql
from tests.support import assert_matches_sql, data_dir, get_executed_plan

QUERY_SQL_MODULE_PAIRS = [
    (baskets, baskets_sql),
    (graphs, graphs_sql),
    (logs, logs_sql),
    (orders, orders_sql),
    (text, text_sql),
    (web, web_sql),
]

# Each reference SQL constant is named after its query function, in upper case.
QUERY_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in QUERY_SQL_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if inspect.isfunction(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_query_matches_reference_sql(spark, query, sql):
    result = query(spark, data_dir("sf0.01"))
    assert_matches_sql(result, sql, data_dir("sf0.01"))
    assert "CartesianProduct" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
