"""Read and write typed, headerless delimited text.

Spark's CSV reader trims values, coerces types and drops empty lines, and it cannot split files whose
quoted fields contain line breaks. This module validates values strictly against their types, accepts
or rejects every line, and keeps each record on one line so files of any size can be read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.functions.columns import all_of, evaluate_once, quote_identifier
from tallymill.functions.dates import DATE_PATTERN
from tallymill.functions.rendering import NULL_DISPLAY_TEXT, render_value
from tallymill.sources.quarantine import REASON_COLUMN, ParseResult
from tallymill.sources.text import read_lines, write_lines

_ESCAPED_NULL = r"\N"
_ALWAYS_ESCAPED = "\\\r\n\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited text.

    With ``escaped``, serialization is lossless: backslashes, line breaks and delimiter characters are
    written as escapes such as ``\\u002c``, and null as ``\\N``. Otherwise values are written verbatim,
    with ``null_text`` as the null marker; if that is None, there is no null marker on read.
    With ``terminated``, each line has a trailing field delimiter.
    With ``empty_is_null``, empty non-string fields are also read as null.
    """

    field_delimiter: str = ","
    line_delimiter: str = "\n"
    escaped: bool = True
    terminated: bool = False
    null_text: str | None = NULL_DISPLAY_TEXT
    max_integer_digits: int = 19
    empty_is_null: bool = False

    def __post_init__(self) -> None:
        if not self.field_delimiter or not self.line_delimiter:
            raise ValueError("Delimiters must not be empty.")
        if set(self.field_delimiter) & set(self.line_delimiter):
            raise ValueError("Field and line delimiters must not share a character.")
        if self.escaped and re.search(
            r"[\\0-9a-fuN]", self.field_delimiter + self.line_delimiter
        ):
            raise ValueError(
                "Delimiters of escaped text must not use the characters of escapes."
            )

    @property
    def escapes(self) -> dict[str, str]:
        """Mapping from each special character to its escape sequence, with the backslash first."""
        special_chars = (
            _ALWAYS_ESCAPED + self.field_delimiter + self.line_delimiter
            if self.escaped
            else ""
        )
        return {char: "\\u" + char.encode("utf-16-be").hex() for char in special_chars}

    @property
    def null(self) -> str | None:
        """The string that represents a null field."""
        return _ESCAPED_NULL if self.escaped else self.null_text


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect = Dialect(), *, overwrite: bool = False
) -> None:
    """Write each row as one delimited line. Nested values are written as tuples."""
    fields = [
        _serialize_field(F.col(quote_identifier(f.name)), f.dataType, dialect)
        for f in df.schema
    ]
    if dialect.terminated:
        fields.append(F.lit(""))
    line = F.concat_ws(dialect.field_delimiter, *fields)
    write_lines(
        df, line, path, line_delimiter=dialect.line_delimiter, overwrite=overwrite
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    dialect: Dialect = Dialect(),
    fields: str | Sequence[str] | None = None,
) -> ParseResult:
    """Read delimited files. Rejected lines include their source ``file``; see ``parse_lines``."""
    return parse_lines(
        read_lines(spark, path, dialect.line_delimiter), schema, dialect, fields
    )


def parse_lines(
    lines: DataFrame,
    schema: str | StructType,
    dialect: Dialect = Dialect(),
    fields: str | Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> ParseResult:
    """Parse the ``line`` column of a batch or streaming DataFrame according to ``schema``.

    ``fields`` selects the fields to validate and return, by name or as a mask such as "1010"; the
    default is all. Accepted rows start with the pass-through columns in ``carry``. The rejection reason
    is "field_count" for a wrong number of fields, or else "bad_value" for an invalid selected field.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    delimiter_pattern = "".join(
        char if char.isalnum() else "\\" + char for char in dialect.field_delimiter
    )
    split_df = lines.withColumn(
        "_fields", evaluate_once(F.split("line", delimiter_pattern, -1))
    )

    has_all_fields = F.expr(
        f"size(_fields) = {len(schema) + 1} AND get(_fields, {len(schema)}) = ''"
        if dialect.terminated
        else f"size(_fields) = {len(schema)}"
    )
    raw_fields = [
        (schema[i], F.expr(f"get(_fields, {i})"))
        for i in _resolve_field_positions(schema, fields)
    ]
    checks = [
        _is_valid(text, f.dataType, dialect)
        for f, text in raw_fields
        if f.dataType != StringType()
    ]
    has_valid_values = F.coalesce(all_of(checks), F.lit(False))
    reason = F.when(~has_all_fields, "field_count").when(~has_valid_values, "bad_value")

    values = [
        _parse_field(text, f.dataType, dialect).alias(f.name) for f, text in raw_fields
    ]
    return ParseResult(
        split_df.withColumn(REASON_COLUMN, evaluate_once(reason)),
        [*carry, *values],
        lines.columns,
    )


def _resolve_field_positions(
    schema: StructType, fields: str | Sequence[str] | None
) -> Sequence[int]:
    if fields is None:
        return range(len(schema))
    if not isinstance(fields, str):
        return [schema.names.index(name) for name in fields]
    if not re.fullmatch(f"[01]{{{len(schema)}}}", fields):
        raise ValueError(
            f"A mask needs a 0 or 1 for each of the {len(schema)} fields, got {fields!r}."
        )
    return [position for position, flag in enumerate(fields) if flag == "1"]


def _pattern_for_type(data_type: DataType, dialect: Dialect) -> str:
    match data_type:
        case IntegralType():
            return f"-?[0-9]{{1,{dialect.max_integer_digits}}}"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case FractionalType():
            return r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|Infinity)|NaN"
        case BooleanType():
            return "(?i:true|false)"
        case BinaryType():
            return "[0-9A-Fa-f]*"
        case DateType():
            return DATE_PATTERN
        case TimestampType() | TimestampNTZType():
            return DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    raise TypeError(f"A delimited field cannot be read as {data_type.simpleString()}.")


def _is_valid(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    unescaped = _unescape(text, dialect)
    valid = (
        unescaped.rlike(rf"\A(?:{_pattern_for_type(data_type, dialect)})\z")
        & _cast(unescaped, data_type).isNotNull()
    )
    valid = (text == "") | valid if dialect.empty_is_null else valid
    return valid if dialect.null is None else (text == dialect.null) | valid


def _parse_field(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    value = _cast(_unescape(text, dialect), data_type)
    return value if dialect.null is None else F.when(text != dialect.null, value)


def _cast(text: Column, data_type: DataType) -> Column:
    return (
        F.unhex(text)
        if data_type == BinaryType()
        else text.try_cast(data_type.simpleString())
    )


def _unescape(text: Column, dialect: Dialect) -> Column:
    for char, escape in reversed(dialect.escapes.items()):
        text = F.replace(text, F.lit(escape), F.lit(char))
    return text


def _serialize_field(value: Column, data_type: DataType, dialect: Dialect) -> Column:
    text = render_value(value, data_type)
    for char, escape in dialect.escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return F.when(value.isNull(), dialect.null or "").otherwise(text)
