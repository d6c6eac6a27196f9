"""Compute user-defined and standard aggregates in a single pass, per key or globally.

An aggregate defines how to compute a partial result and how to merge two of them. Each task pre-aggregates
its own rows, so a key's reducer receives about one partial result per task, regardless of the key's row count.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.callbacks.records import Record, to_values, write_batches
from tallymill.callbacks.reducing import MAX_OPEN_GROUPS_PER_TASK, reduce_groups
from tallymill.functions.columns import Field, Fields, resolve

PartialAggregates = Sequence[Any]


@dataclass(frozen=True, eq=False)
class Aggregate:
    """An aggregate over one field. Nulls are ignored, and a group with no non-null values yields null.

    ``summarise`` receives a non-empty Arrow array. ``merge`` must be associative and commutative.
    """

    field: Field
    result_type: str
    summarise: Callable[[pa.Array], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda state: state


def row_count() -> Aggregate:
    """Return an aggregate that counts rows."""
    return Aggregate(F.lit(True), "bigint", len, operator.add)


def sum_of(field: Field, result_type: str) -> Aggregate:
    """Return an aggregate that sums a field."""
    return Aggregate(
        field, result_type, lambda values: pc.sum(values).as_py(), operator.add
    )


def min_of(field: Field, result_type: str) -> Aggregate:
    """Return an aggregate that computes the minimum of a field."""
    return Aggregate(field, result_type, lambda values: pc.min(values).as_py(), min)


def max_of(field: Field, result_type: str) -> Aggregate:
    """Return an aggregate that computes the maximum of a field."""
    return Aggregate(field, result_type, lambda values: pc.max(values).as_py(), max)


def aggregate_with(
    df: DataFrame, key: Fields = (), /, *, with_total: bool = False, **wanted: Aggregate
) -> DataFrame:
    """Group by ``key`` and return the key columns and the named aggregates.

    Without a key, the aggregation is global. Empty input produces no rows.
    ``with_total`` adds a grand total row with null keys, and an ``is_total`` column.
    """
    key_cols = resolve(df, key)
    aggregates = list(wanted.values())
    group_fields = [
        *df.select(key_cols).schema.toNullable(),
        StructField("is_total", BooleanType()),
    ]
    partial_schema = StructType(
        [*group_fields, StructField("_summaries", BinaryType())]
    )
    n_keys = len(key_cols)
    arrow_schema = to_arrow_schema(partial_schema)
    merge = partial(_merge, [a.merge for a in aggregates])
    summarisers = [a.summarise for a in aggregates]
    finalisers = [a.finish for a in aggregates]

    def serialise_partials(groups: dict[tuple, PartialAggregates]) -> Iterator[Record]:
        for group_key, states in groups.items():
            yield *group_key, False, cloudpickle.dumps(states)
        if groups and with_total:
            yield *[None] * n_keys, True, cloudpickle.dumps(
                reduce(merge, groups.values())
            )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        groups = {}
        for batch in batches:
            for group_key, columns in _iter_batch_groups(batch, n_keys):
                states = [
                    summarise(values) if len(values) else None
                    for summarise, values in zip(summarisers, columns)
                ]
                groups[group_key] = (
                    merge(groups[group_key], states) if group_key in groups else states
                )
            if len(groups) >= MAX_OPEN_GROUPS_PER_TASK:
                yield from serialise_partials(groups)
                groups = {}
        yield from serialise_partials(groups)

    def finalise_group(rows: Iterator[Record]) -> Iterator[Record]:
        *group_key, pickled_states = next(rows)
        states = reduce(
            merge, (pickle.loads(row[-1]) for row in rows), pickle.loads(pickled_states)
        )
        yield *group_key, *[
            None if state is None else finalise(state)
            for finalise, state in zip(finalisers, states)
        ]

    input_cols = [
        column.alias(f"_{i}")
        for i, column in enumerate(
            key_cols + resolve(df, [a.field for a in aggregates])
        )
    ]
    partial_df = df.select(input_cols).mapInArrow(
        lambda batches: write_batches(pre_aggregate(batches), arrow_schema),
        partial_schema,
    )
    result_fields = [
        StructField(name, DataType.fromDDL(a.result_type)) for name, a in wanted.items()
    ]
    result_df = reduce_groups(
        partial_df,
        list(range(n_keys + 1)),
        finalise_group,
        StructType(group_fields + result_fields),
    )
    return result_df if with_total else result_df.drop("is_total")


def _iter_batch_groups(
    batch: pa.RecordBatch, n_keys: int
) -> Iterable[tuple[tuple, list[pa.Array]]]:
    """Group a batch by its first ``n_keys`` columns, pairing each key with the other columns' non-null values."""
    if not n_keys:
        return [((), [column.drop_null() for column in batch.columns])]
    key_names = batch.schema.names[:n_keys]
    value_names = batch.schema.names[n_keys:]
    groups = (
        pa.table(batch)
        .group_by(key_names, use_threads=False)
        .aggregate([(name, "list") for name in value_names])
    )
    value_lists = zip(*[groups[f"{name}_list"] for name in value_names])
    group_keys = zip(*[to_values(groups[key].combine_chunks()) for key in key_names])
    return (
        (group_key, [list_scalar.values.drop_null() for list_scalar in row])
        for group_key, row in zip(group_keys, value_lists)
    )


def _merge(
    functions: Sequence[Callable], first: PartialAggregates, second: PartialAggregates
) -> PartialAggregates:
    return [
        b if a is None else a if b is None else merge(a, b)
        for merge, a, b in zip(functions, first, second)
    ]
