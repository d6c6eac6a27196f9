"""Helpers for adding result columns to a DataFrame, from SQL expressions or NumPy kernels run on slices of text."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.functions.columns import quote_identifier
from tallymill.llm.arrays import lengths_to_offsets

_SLICE_BYTES, _BYTES_PER_ELEMENT = 1 << 20, 32
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def exact_column(name: str) -> Column:
    """Return the column with exactly this name, treating dots and backticks literally."""
    return F.col(quote_identifier(name))


def utf8(name: str) -> Column:
    """Return a text column as UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(exact_column(name).cast("binary"), F.lit(b""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing existing columns of the same name. The struct is evaluated once."""
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *[exact_column(name) for name in df.columns if name.lower() not in field_names],
        fields,
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about 1 MB over an array of texts or lists. A larger value gets its own slice."""
    is_list = pa.types.is_list(texts.type)
    sizes = (
        pc.multiply(pc.list_value_length(texts), _BYTES_PER_ELEMENT)
        if is_list
        else pc.binary_length(texts)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task holds several 64 MB copies in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * _SLICE_BYTES))


def apply_text_kernel(
    kernel: Callable[..., Sequence], schema_ddl: str, text: Column, *other_cols: Column
) -> Column:
    """Run ``kernel`` as an Arrow UDF and return a struct column. Working memory scales with slice size, not batch size.

    The kernel receives a list of values for ``text`` and for each of ``other_cols``, and returns one
    sequence of the same length for each field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(inputs[0]):
                results = kernel(*[column[row_slice].to_pylist() for column in inputs])
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, result_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=result_fields)

    return F.arrow_udf(process_batches, schema)(text, *other_cols)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(
        _DeferredCall(
            pickle.loads, cloudpickle.dumps(_DeferredCall(_collect_stale_models, model))
        )
    )


def _collect_stale_models(model: object) -> object:
    """Run garbage collection and return ``model``. Reused workers retain finished jobs' models in reference cycles."""
    gc.collect()
    return model


class _DeferredCall:
    """Wrapper that unpickles to the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args: object) -> None:
        self._call = function, args

    def __reduce__(self) -> tuple:
        return self._call
