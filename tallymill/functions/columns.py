"""Helpers for resolving column references and building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Field = str | int | Column
"""A column name, a zero-based column index or a Column expression."""

Fields = Field | Sequence[Field]


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: str | Column) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_list(fields: Fields) -> list:
    """Normalise a single field or a sequence of fields to a list."""
    return [fields] if isinstance(fields, Field) else list(fields)


def resolve(df: DataFrame, fields: Fields) -> list[Column]:
    """Resolve column names, indexes and expressions to Columns of ``df``."""
    column_refs = (
        df.columns[field] if isinstance(field, int) else field
        for field in as_list(fields)
    )
    return [
        F.col(quote_identifier(field)) if isinstance(field, str) else field
        for field in column_refs
    ]


def resolve_key(df: DataFrame, key: Fields) -> list[Column]:
    """Resolve key fields like ``resolve``, raising ValueError if the key is empty."""
    columns = resolve(df, key)
    if not columns:
        raise ValueError("A key needs at least one field.")
    return columns


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return a true literal if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst inlines a plain alias into every pushed-down filter, but does not inline a generator.
    """
    return F.explode(F.array(expr))
