"""Column functions that format rows and arrays as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from tallymill.functions.columns import as_column, quote_identifier

NULL_DISPLAY_TEXT = "None"


def render_list(items: str | Column) -> Column:
    """Format an array as a string such as ``[3, 12]``."""
    return _enclose(
        "[",
        F.array_join(as_column(items).cast("array<string>"), ", ", NULL_DISPLAY_TEXT),
        "]",
    )


def render_value(value: Column, data_type: DataType, separator: str = ", ") -> Column:
    """Format a value as a string, rendering structs and arrays recursively as ``(a, b)`` and null as None."""
    match data_type:
        case StructType():
            fields = [
                render_value(value[f.name], f.dataType, separator) for f in data_type
            ]
            text = F.when(
                value.isNotNull(), _enclose("(", F.concat_ws(separator, *fields), ")")
            )
        case ArrayType():
            elements = F.transform(
                value, lambda x: render_value(x, data_type.elementType, separator)
            )
            text = _enclose("(", F.array_join(elements, separator), ")")
        case BinaryType():
            text = F.hex(value)
        case _:
            text = value.cast("string")
    return F.coalesce(text, F.lit(NULL_DISPLAY_TEXT))


def render_record(df: DataFrame, separator: str = ", ") -> Column:
    """Format each row of ``df`` as ``(a, b, c)``, omitting the parentheses if there is only one column."""
    fields = [
        render_value(F.col(quote_identifier(f.name)), f.dataType, separator)
        for f in df.schema
    ]
    return (
        fields[0]
        if len(fields) == 1
        else _enclose("(", F.concat_ws(separator, *fields), ")")
    )


def _enclose(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
