"""Measure table sizes to decide whether a table can be broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallymill.functions.columns import quote_identifier
from tallymill.plans.limits import broadcast_bytes

_WORD_BYTES = 8


@dataclass(eq=False)
class SizedDataFrame:
    """A DataFrame with a measured, rather than estimated, upper bound on its size."""

    df: DataFrame
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast limit."""
        return self.n_bytes <= broadcast_bytes(self.df.sparkSession)

    def select(self, *columns: str) -> SizedDataFrame:
        """Select or rename ("a AS b") columns, preserving the size bound."""
        return SizedDataFrame(self.df.selectExpr(*columns), self.n_bytes)

    def where(self, condition: str | Column) -> SizedDataFrame:
        """Filter rows, preserving the size bound."""
        return SizedDataFrame(self.df.where(condition), self.n_bytes)


def as_dataframe(table: DataFrame | SizedDataFrame) -> DataFrame:
    """Unwrap a ``SizedDataFrame``, or return a plain DataFrame unchanged."""
    return table.df if isinstance(table, SizedDataFrame) else table


def is_broadcastable(table: DataFrame | SizedDataFrame) -> bool:
    """Return whether the table has been measured and is within the broadcast limit."""
    return isinstance(table, SizedDataFrame) and table.fits_broadcast


def _value_size_sql(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case StructType():
            field_sizes = [
                _value_size_sql(f"{value}.{quote_identifier(f.name)}", f.dataType)
                for f in data_type
            ]
            payload_size = " + ".join(field_sizes) or "0"
        case ArrayType(elementType=NumericType()):
            payload_size = f"{_WORD_BYTES}L * array_size({value})"
        case ArrayType() | MapType():
            payload_size = f"octet_length(cast({value} AS string)) + {_WORD_BYTES}L * abs(cardinality({value}))"
        case _:
            return f"{_WORD_BYTES}L"
    return f"{_WORD_BYTES}L + coalesce({payload_size}, 0)"


def row_size_sql(schema: StructType) -> str:
    """Build SQL for a row's uncompressed size: one word per row and per value, plus variable-length data."""
    return " + ".join(
        [
            f"{_WORD_BYTES}L",
            *(_value_size_sql(quote_identifier(f.name), f.dataType) for f in schema),
        ]
    )


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Measure the size of ``df`` in one pass. Prefer a ``Snapshot`` if it is expensive to recompute."""
    return SizedDataFrame(
        df, df.selectExpr(f"sum({row_size_sql(df.schema)})").first()[0] or 0
    )


def collect_if_small(table: DataFrame | SizedDataFrame) -> pa.Table | None:
    """Collect all rows for use as side data in tasks, or return None if they exceed the broadcast limit."""
    table = table if isinstance(table, SizedDataFrame) else measure_size(table)
    return table.df.toArrow() if table.fits_broadcast else None
