"""Relational operators: positional projection, union, and counting and expanding duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Field, resolve

_COPIES_PER_CHUNK = 65_536


def project(df: DataFrame, *fields: Field) -> DataFrame:
    """Select, reorder or compute columns by position, name or expression."""
    return df.select(resolve(df, fields))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the column names of the first.

    Raises TypeError if column types differ, rather than letting Spark coerce them silently.
    """
    expected_types = [data_type for _, data_type in first.dtypes]
    for other in others:
        actual_types = [data_type for _, data_type in other.dtypes]
        if actual_types != expected_types:
            raise TypeError(
                f"Cannot concatenate records of {expected_types} and of {actual_types}."
            )
    return reduce(DataFrame.union, others, first)


def count_duplicates(df: DataFrame, count_col: str = "repeats") -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(resolve(df, df.columns)).agg(F.count("*").alias(count_col))


def expand_duplicates(df: DataFrame, count_col: str = "repeats") -> DataFrame:
    """Repeat each row ``count_col`` times, reversing ``count_duplicates``. Large counts are split across tasks."""
    chunk_starts = F.expr(
        f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK}))"
    )
    chunks = (
        df.where(f"{count_col} > 0")
        .withColumn("_start", chunk_starts)
        .hint("rebalance")
    )
    copies = F.expr(
        f"explode(array_repeat(0, int(least({_COPIES_PER_CHUNK}, {count_col} - _start))))"
    )
    return chunks.withColumn("_copy", copies).drop("_start", "_copy", count_col)
