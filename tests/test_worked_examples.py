"""Test queries on small synthetic tables with ties, nulls and duplicates. Expected rows were computed by hand."""

import math
from datetime import date

import pytest

from tallymill.baskets import queries as baskets
from tallymill.baskets.grouping import BASKET_ITEMS_SCHEMA
from tallymill.graphs import queries as graphs
from tallymill.graphs.graph import EDGE_LIST_SCHEMA
from tallymill.logs import queries as logs
from tallymill.orders import queries as orders
from tallymill.web import queries as web
from tallymill.web import ranks
from tallymill.web.schemas import RANKS_SCHEMA, VISITS_SCHEMA
from tests.support import assert_rows_equal, log_line, rows, make_df

SCHEMAS = {
    "web_visits": VISITS_SCHEMA,
    "web_ranks": RANKS_SCHEMA,
    "basket_items": BASKET_ITEMS_SCHEMA,
    "graph_edges": EDGE_LIST_SCHEMA,
    "access_log": "line_id bigint, log_file string, line string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_extendedprice double, l_discount double",
    "part": "p_partkey bigint, p_brand string",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, records in tables.items():
            make_df(spark, records, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_partial_records(column_names, *records):
    """Build dict records for the given space-separated column names. Omitted columns are null in the DataFrame."""
    return [dict(zip(column_names.split(), record)) for record in records]


def test_top_visitors(run):
    visits = make_partial_records(
        "source_ip url visit_date ad_revenue",
        *[("b", "/x", "2007-01-01", 0.125)] * 2,
        ("b", "/y", "2007-12-31", None),
        ("a", None, "2007-06-01", 0.26),
        ("c", "/z", "2007-06-01", -0.125),
        *[("c", "/x", day, 9.0) for day in ("2008-01-01", "2007-02-30", None)],
        (None, "/x", "2007-06-01", 9.0),
    )
    rank_rows = make_partial_records(
        "page_rank url", (10, "/x"), (40, "/x"), (10, "/y"), (None, "/z"), (99, None)
    )
    expected = [(1, "a", 1, 26, None), (2, "b", 3, 26, 30.0), (3, "c", 1, -13, None)]
    assert_rows_equal(
        run(web.top_visitors, web_visits=visits, web_ranks=rank_rows), expected
    )


def test_page_key_matches_joins_on_normalized_url(run):
    visits = make_partial_records(
        "url duration_s",
        ("/é", 2),
        ("/é", 2),
        (" /É ?q#f", None),
        ("/b#?", None),
        ("/c", 1),
        (None, 1),
    )
    rank_rows = make_partial_records(
        "page_rank url", (3, "/é"), (None, "/É#top"), (5, "/b"), (7, "\t/c"), (9, None)
    )
    assert_rows_equal(
        run(web.page_key_matches, web_visits=visits, web_ranks=rank_rows),
        [("/é", 6, 2, 12), ("/b", 1, 0, 0)],
    )


def test_reconciled_pages_preaggregates_duplicate_visits(run, monkeypatch):
    right_inputs = []
    original_co_group = ranks.co_group
    monkeypatch.setattr(
        ranks,
        "co_group",
        lambda *args: right_inputs.append(args[1]) or original_co_group(*args),
    )
    visits = make_partial_records(
        "url duration_s",
        *[("/a", 6)] * 50,
        ("/a", 5),
        ("/a", None),
        ("/A", 9),
        ("/n", 9),
        (None, 9),
    )
    rank_rows = [
        (1, "/a", 5),
        (1, "/a", 5),
        (2, "/a", None),
        (None, "/n", None),
        (3, "/unseen", 1),
        (4, None, 1),
    ]
    expected = [
        ("/a", 3, 52, 2, 5, 50),
        ("/A", 0, 1, None, None, 0),
        ("/n", 1, 1, None, None, 0),
        ("/unseen", 1, 0, 3, 1, 0),
    ]
    assert_rows_equal(
        run(web.reconciled_pages, web_visits=visits, web_ranks=rank_rows), expected
    )
    assert right_inputs[0].count() == 5


def test_visitor_activity(run):
    days = ["2005-01-31", "2005-01-31", "2007-01-01", "2006-12-01", "2009-02-29", None]
    visits = make_partial_records(
        "source_ip visit_date",
        *[("a", day) for day in days],
        ("A", "2008-02-29"),
        (None, "2008-02-29"),
    )
    expected = [
        ("a", 4, date(2005, 1, 31), date(2007, 1, 1), 2049),
        ("A", 1, date(2008, 2, 29), date(2008, 2, 29), 2),
    ]
    assert_rows_equal(run(web.visitor_activity, web_visits=visits), expected)


def test_visitor_retention(run):
    days = {
        "a": ["2005-12-31", "2006-01-01", "2006-01-09"],
        "b": ["2005-12-01", "2006-12-01", "2001-1-1"],
    }
    days |= {"c": ["2006-01-31"], None: ["2004-01-01"]}
    visits = make_partial_records(
        "source_ip visit_date",
        *[(visitor, day) for visitor in days for day in days[visitor]],
    )
    december_cohort = [
        (date(2005, 12, 1), *row)
        for row in [(0, 2, 2, 1.0), (1, 1, 2, 0.5), (12, 1, 2, 0.5)]
    ]
    assert_rows_equal(
        run(web.visitor_retention, web_visits=visits),
        [*december_cohort, (date(2006, 1, 1), 0, 1, 1, 1.0)],
    )


def test_country_profile(run):
    visits = make_partial_records(
        "country_code duration_s ad_revenue",
        *[("X", 1, 2.0), ("X", 3, 8.0), ("X", None, math.nan)],
        *[("x", None, 0.0), ("x", None, math.inf), (None, 2, 4.0)],
    )
    expected = [
        ("country", "X", 3, 4, 3, 1.0, 4.0),
        ("country", "x", 2, None, None, None, None),
        ("country", None, 1, 2, 2, 0.0, 4.0),
        ("all", None, 6, 6, 3, math.sqrt(2 / 3), 4.0),
    ]
    assert_rows_equal(run(web.country_profile, web_visits=visits), expected)


def test_printed_audience(run, capsys):
    visits = make_partial_records(
        "country_code language_code duration_s",
        *[("X", None, 7)] * 2,
        (" x", "e, f", None),
    )
    lines = [line for (line,) in rows(run(web.printed_audience, web_visits=visits))]
    assert (
        sorted(capsys.readouterr().out.splitlines())
        == lines
        == ["(( x, e, f), 1, None)", "((X, None), 2, 14)"]
    )


def test_revenue_with_discount_caps(run):
    line_items = make_partial_records(
        "l_suppkey l_extendedprice l_discount",
        *[(1, 100.0, 0.04)] * 2,
        (1, 50.0, 0.0),
        (1, 9.0, None),
    )
    line_items += make_partial_records(
        "l_suppkey l_extendedprice l_discount", (2, None, 0.1), (None, 9.0, 0.1)
    )
    expected = [
        (1, 0, 250.0, 2),
        (1, 2, 246.0, 2),
        *[(1, cap, 242.0, 0) for cap in (4, 6, 8, 10)],
    ]
    assert_rows_equal(run(orders.revenue_under_caps, lineitem=line_items), expected)


def test_brand_rules(run):
    parts = [
        (1, "Brand#3"),
        (2, "Brand#12"),
        (3, "Brand#012"),
        (4, "Brand#20"),
        (5, "brand#1"),
        (6, None),
    ]
    parts_by_order = {1: [1, 2, 3, 4], 2: [1, 1, 2], 3: [1, 5, 6, 99, None], 4: [1]}
    line_items = make_partial_records(
        "l_orderkey l_partkey",
        *[(order, part) for order in parts_by_order for part in parts_by_order[order]],
    )
    expected = [
        ("[3]", 12, 2, 0.5),
        ("[3]", 20, 1, 0.25),
        ("[12]", 20, 1, 0.5),
        ("[3, 12]", 20, 1, 0.5),
    ]
    assert_rows_equal(
        run(orders.brand_rules, lineitem=line_items, part=parts), expected
    )


def test_frequent_page_sets(run):
    next_day_in_utc = log_line(86_399, "/a").replace("+0000", "-0100")
    lines = [
        log_line(0, "/a"),
        log_line(0, "/a"),
        log_line(86_399, "/B"),
        next_day_in_utc,
        log_line(0, "/B", "H"),
        "x",
    ]
    result = run(
        logs.frequent_page_sets,
        access_log=[(n, "file", line) for n, line in enumerate(lines)],
    )
    assert_rows_equal(result, [("/a", 1, 2), ("/B", 1, 2), ("/B\n/a", 2, 1)])


def test_frequent_items(run):
    basket_items = [(bid, 100 + bid) for bid in range(40)] + [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 2),
        (99, None),
        (None, 100),
    ]
    assert_rows_equal(
        run(baskets.frequent_items, basket_items=basket_items),
        [(1, 2, 1, 0.05), (2, 2, 2, 0.05)],
    )


def test_clustering_coefficients(run):
    edges = [(1, 2), (2, 1), (2, 3), (1, 3), (1, 3), (3, 4), (4, 4), (5, 5), (None, 1)]
    expected = [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3), (4, 1, 0, 0.0)]
    assert_rows_equal(run(graphs.clustering_coefficients, graph_edges=edges), expected)
