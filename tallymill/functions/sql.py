"""DuckDB SQL equivalents of the column functions, used by the reference SQL that validates the queries."""

from __future__ import annotations


def parse_date_sql(text_expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, yielding null for any other input."""
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d') AND {text_expr} NOT LIKE '0000%'
                THEN try_cast({text_expr} AS DATE) END"""


def words(text_expr: str) -> str:
    """Return SQL that tokenises text into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_expr}), '[^\p{{Z}}\t-\r\x1c-\x1f\x85]+')"


def render_list_sql(list_expr: str) -> str:
    """Return SQL that formats a list as a string such as [3, 12]."""
    return f"'[' || array_to_string({list_expr}, ', ') || ']'"
