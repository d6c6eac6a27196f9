import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once, resolve, resolve_key
from tallymill.functions.dates import in_date_range, parse_date, require_date, utc_day
from tallymill.functions.itemsets import is_subset, last_item, prefix, reaches_support
from tallymill.functions.money import cents, discounted_price
from tallymill.functions.rendering import render_list, render_record
from tallymill.functions.text import contains_all, words
from tallymill.functions.urls import network, page_key, request_url
from tests.support import get_executed_plan, settings, make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function("x")).collect()]


def test_words_matches_python_str_split(spark):
    whitespace_chars = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    texts = [f"A{char}b," for char in whitespace_chars]
    texts += [
        "",
        "  ",
        "a\N{ZERO WIDTH SPACE}b",
        "a\N{MONGOLIAN VOWEL SEPARATOR}b",
        "ΟΔΟΣ İ Ж",
        "🌿 🌿",
    ]
    assert apply_column_function(spark, words, texts) == [
        text.lower().split() for text in texts
    ]


def test_contains_all_is_case_sensitive_and_allows_overlapping_substrings(spark):
    texts = [" a b ", " a ", " A b ", "a b ", None]
    assert (
        apply_column_function(spark, lambda x: contains_all(x, [" a ", " b "]), texts)
        == [True] + [False] * 4
    )
    assert apply_column_function(spark, lambda x: contains_all(x, []), ["", None]) == [
        True,
        False,
    ]


def test_date_parsing_accepts_only_valid_yyyy_mm_dd(spark):
    valid = ["2008-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2007-02-29",
        "0000-01-01",
        "2007-1-01",
        " 2007-01-01",
        "2007-01-01\n",
        "2007-01-01T",
        "",
        None,
    ]
    assert apply_column_function(spark, parse_date, valid + invalid) == [
        *map(date.fromisoformat, valid)
    ] + [None] * len(invalid)
    for text in [*invalid, "20070101"]:
        with pytest.raises(ValueError):
            require_date(text)


def test_date_range_excludes_start_and_includes_end(spark):
    dates = [date(1996, 1, 1), date(1996, 1, 2), date(1996, 12, 31), date(1997, 1, 1)]
    in_range = apply_column_function(
        spark, lambda x: in_date_range(x, "1996-01-01", "1996-12-31"), dates, "date"
    )
    assert in_range == [False, True, True, False]


def test_utc_day_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = apply_column_function(
            spark, lambda x: utc_day(F.timestamp_seconds(x)), [-1, 0, 86_399], "bigint"
        )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_url_functions(spark):
    lines = [
        '"GET /a b HTTP/1.0" "PUT /c HTTP"',
        '"GET /no-protocol"',
        '"x\t/a\tHTTP',
        '"GET /a http"',
    ]
    assert apply_column_function(spark, request_url, lines) == ["/a b", "", "/a", ""]
    assert apply_column_function(
        spark, page_key, [" /A #x?y", "/a?x#y", "\t/É", None]
    ) == ["/a", "/a", "\t/é", None]
    addresses = ["10.1.2.3", " a.b.", "..", "10.1", "::1", None]
    assert apply_column_function(spark, network, addresses) == [
        "10.1",
        " a.b",
        ".",
        "other",
        "other",
        "other",
    ]


def test_money_functions(spark):
    assert apply_column_function(
        spark, cents, [0.125, -0.125, 0.1, None], "double"
    ) == [13, -13, 10, None]
    prices = apply_column_function(
        spark, lambda x: discounted_price(x, x), [Decimal("0.07")], "decimal(14,2)"
    )
    assert prices == [Decimal("0.0651")]


def test_itemset_functions(spark):
    itemsets = [[3], [3, 12, 40]]
    assert apply_column_function(spark, prefix, itemsets, "array<int>") == [[], [3, 12]]
    assert apply_column_function(spark, last_item, itemsets, "array<int>") == [3, 40]
    assert apply_column_function(
        spark, lambda x: is_subset(F.lit([3, 40]), x), itemsets, "array<int>"
    ) == [False, True]
    assert apply_column_function(spark, render_list, [[], *itemsets], "array<int>") == [
        "[]",
        "[3]",
        "[3, 12, 40]",
    ]


def test_support_threshold_uses_unrounded_double(spark):
    assert apply_column_function(
        spark, lambda x: reaches_support(x, 100, 0.07), [7, 8], "bigint"
    ) == [False, True]
    assert apply_column_function(
        spark, lambda x: reaches_support(x, 100, 0.05), [4, 5], "bigint"
    ) == [False, True]


def test_render_record_handles_nested_types(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, struct('x y', struct(NULL, 2.5D)), array(struct(1), NULL), cast(NULL AS struct<a: int>)"
    )
    assert (
        df.select(render_record(df)).first()[0]
        == "(1, (x y, (None, 2.5)), ((1), None), None)"
    )
    single_column_df = spark.sql("SELECT 'alone'")
    assert (
        single_column_df.select(render_record(single_column_df)).first()[0] == "alone"
    )


def test_resolves_columns_by_name_position_or_expression(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS c")
    assert tuple(df.select(resolve(df, [1, "a.b", F.col("c") + 1])).first()) == (
        2,
        1,
        3,
    )
    with pytest.raises(ValueError):
        resolve_key(df, [])


def test_evaluate_once_prevents_filter_pushdown_from_duplicating_expression(spark):
    df = (
        spark.range(3)
        .select(evaluate_once(F.md5(F.col("id").cast("string"))).alias("x"))
        .where("x > 'a'")
    )
    assert get_executed_plan(df).count("md5") == 1
