"""Conversion between Arrow batches and the records passed to callbacks."""

from __future__ import annotations

import functools
import itertools
import math
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Record = Any

_BATCH_ROWS = 4096


def as_record(fields: Sequence[Column]) -> Column:
    """Pack ``fields`` into one record column: a struct, or the column itself if there is only one."""
    return fields[0] if len(fields) == 1 else F.struct(*fields)


def to_values(array: pa.Array) -> list:
    """Convert an Arrow array to Python values. NaNs share one object, so keys containing them compare equal."""
    arrow_type = array.type
    if (
        pa.types.is_string(arrow_type)
        or pa.types.is_date32(arrow_type)
        or pa.types.is_boolean(arrow_type)
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    if array.null_count:
        non_null_values = iter(to_values(array.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in to_values(array.is_valid())
        ]
    if pa.types.is_struct(arrow_type):
        return list(
            _columns_to_records([field.name for field in arrow_type], array.flatten())
        )
    if pa.types.is_list(arrow_type):
        elements = iter(to_values(array.flatten()))
        return [
            tuple(itertools.islice(elements, length))
            for length in to_values(array.value_lengths())
        ]
    if pa.types.is_integer(arrow_type):
        return array.to_numpy().tolist()
    if pa.types.is_floating(arrow_type):
        return [math.nan if math.isnan(x) else x for x in array.to_numpy().tolist()]
    return array.to_pylist()


def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Iterate over a partition's records, keeping one batch in memory at a time."""
    return itertools.chain.from_iterable(
        (
            to_values(batch.column(0))
            if batch.num_columns == 1
            else _columns_to_records(batch.schema.names, batch.columns)
        )
        for batch in batches
    )


def write_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Lazily pack records into Arrow batches."""
    records = iter(records)
    while chunk := list(itertools.islice(records, _BATCH_ROWS)):
        columns = [chunk] if len(schema) == 1 else zip(*chunk, strict=True)
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _columns_to_records(
    names: Sequence[str], columns: Sequence[pa.Array]
) -> Iterator[Record]:
    # Equivalent to namedtuple's ``_make``, but avoids a Python-level call per record.
    make_record = functools.partial(
        tuple.__new__, namedtuple("Record", names, rename=True)
    )
    return map(make_record, zip(*map(to_values, columns)))
