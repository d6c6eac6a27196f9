"""Per-record and per-partition callbacks. None of these transformations triggers a shuffle."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.udf import UserDefinedFunction

from tallymill.callbacks.records import (
    Record,
    as_record,
    read_records,
    to_values,
    write_batches,
)
from tallymill.functions.columns import Fields, as_list, resolve
from tallymill.plans.sizing import collect_if_small
from tallymill.plans.snapshot import Snapshot

Schema = str | StructType
PartitionFunction = Callable[[Iterator[Record]], Iterable[Record]]


@dataclass(frozen=True)
class TaskSetupContext:
    """The partition ID and broadcast side data passed to a per-task setup function."""

    task_no: int
    side_data: Mapping[str, list[Record]]


def map_partitions(
    df: DataFrame, function: PartitionFunction, schema: Schema
) -> DataFrame:
    """Call ``function`` once per partition with an iterator of records. It may yield any number of records."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: write_batches(function(read_records(batches)), arrow_schema),
        schema,
    )


def map_records(
    df: DataFrame, function: Callable[[Record], Record], schema: Schema
) -> DataFrame:
    """Map each record to exactly one record."""
    return map_partitions(df, lambda records: map(function, records), schema)


def flat_map_records(
    df: DataFrame, function: Callable[[Record], Iterable[Record]], schema: Schema
) -> DataFrame:
    """Map each record to zero or more records."""
    return map_partitions(
        df,
        lambda records: itertools.chain.from_iterable(map(function, records)),
        schema,
    )


def map_pairs(
    pairs: DataFrame, function: Callable[[Record, Record], Record], schema: Schema
) -> DataFrame:
    """Map each pair from ``join_pairs`` or ``cross_join`` to ``function(first, second)``."""
    record_cols = [
        as_record(
            [
                F.col(side)[name].alias(name)
                for name in pairs.schema[side].dataType.names
            ]
        ).alias(side)
        for side in ("first", "second")
    ]
    return map_partitions(
        pairs.select(record_cols),
        lambda records: itertools.starmap(function, records),
        schema,
    )


def map_with_context(
    df: DataFrame,
    make_mapper: Callable[[TaskSetupContext], Callable[[Record], Record]],
    schema: Schema,
    side_data: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Map each record with the function returned by ``make_mapper(context)``, which is called once per task.

    Each DataFrame in ``side_data`` is computed once and broadcast to every executor. Raises ValueError
    if its measured size exceeds the broadcast limit; use a join in that case.
    """
    tables = {}
    for name, side_df in (side_data or {}).items():
        snapshot = Snapshot(side_df)
        tables[name] = collect_if_small(snapshot)
        snapshot.discard()
        if tables[name] is None:
            raise ValueError(
                f"Side data {name!r} is too large to broadcast; join it instead."
            )
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tables)

    def process_partition(records: Iterator[Record]) -> Iterator[Record]:
        side_records = {
            name: list(read_records(table.to_batches()))
            for name, table in broadcast_tables.value.items()
        }
        return map(
            make_mapper(
                TaskSetupContext(TaskContext.get().partitionId(), side_records)
            ),
            records,
        )

    return map_partitions(df, process_partition, schema)


def computed_column(
    df: DataFrame,
    function: Callable[[Record], Any],
    data_type: str,
    fields: Fields = (),
) -> Column:
    """Return ``function(record)`` as a column, usable as a grouping, join, deduplication or partition key.

    The record contains ``fields`` (all columns by default). Only those columns are sent to Python.
    """
    return _make_arrow_udf(function, data_type)(_build_record_column(df, fields))


def filter_records(
    df: DataFrame, predicate: Callable[[Record], Any], fields: Fields = ()
) -> DataFrame:
    """Keep the rows that satisfy ``predicate``, which receives a record of ``fields`` (all columns by default)."""
    # Mark the UDF nondeterministic so Spark cannot reorder it ahead of the filters that guard its input.
    predicate_udf = _make_arrow_udf(
        lambda record: bool(predicate(record)), "boolean"
    ).asNondeterministic()
    return df.where(predicate_udf(_build_record_column(df, fields)))


def _build_record_column(df: DataFrame, fields: Fields) -> Column:
    return as_record(resolve(df, as_list(fields) or df.columns))


def _make_arrow_udf(
    function: Callable[[Record], Any], data_type: str
) -> UserDefinedFunction:
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(records: pa.Array) -> pa.Array:
        return pa.array([function(record) for record in to_values(records)], arrow_type)

    return F.arrow_udf(process_batch, spark_type)
