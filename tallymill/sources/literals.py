"""Build small DataFrames from job parameters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_elements(
    spark: SparkSession, elements: Sequence[Any], *column_names: str
) -> DataFrame:
    """Create a DataFrame with one row per element. Elements must be scalars or tuples, all of the same type.

    ``column_names`` defaults to ``value`` for scalars and to ``_1``, ``_2``, etc. for tuples.
    """
    if not elements:
        raise ValueError("A table needs at least one element.")
    if len({_element_type(element) for element in elements}) > 1:
        raise TypeError("All elements must have the same type.")
    df = spark.tvf.explode(F.array(*map(_to_literal, elements))).toDF("value")
    if isinstance(elements[0], tuple):
        df = df.select("value.*")
    return df.toDF(*column_names) if column_names else df


def generate_sequence(
    spark: SparkSession, start: int, end: int, column_name: str = "value"
) -> DataFrame:
    """Generate the integers from ``start`` to ``end``, inclusive, in parallel."""
    return spark.range(start, end + 1).toDF(column_name)


def _element_type(element: Any) -> type | tuple:
    return (
        tuple(map(_element_type, element))
        if isinstance(element, tuple)
        else type(element)
    )


def _to_literal(element: Any) -> Column:
    if isinstance(element, tuple):
        return F.struct(
            *[_to_literal(field).alias(f"_{i}") for i, field in enumerate(element, 1)]
        )
    return F.lit(element)
