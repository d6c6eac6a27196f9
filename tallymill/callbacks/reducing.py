"""Reduce and cogroup callbacks over groups of records.

Groups are streamed from Spark's external sort and never fully loaded into memory. Reduce functions also run
map-side, so a hot key sends its reducer about one record per task. A function that needs an entire group
reads it in a single task; to limit skew, declare it combinable or give it counts per distinct value.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter, itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.callbacks.mapping import PartitionFunction, Schema, map_partitions
from tallymill.callbacks.records import Record, as_record
from tallymill.functions.columns import Fields, as_list, resolve, resolve_key
from tallymill.plans.limits import single_task_bytes
from tallymill.plans.sizing import measure_size
from tallymill.plans.skew import replicate_hot_rows, find_hot_keys, salt_hot_rows
from tallymill.plans.snapshot import Snapshot

ReduceFunction = Callable[[Record, Record], Record]
CoGroupFunction = Callable[
    [Record, Iterator[Record], Iterator[Record]], Iterable[Record]
]
FieldAggregate = Callable[[Iterator[tuple[Any, int]], int], Any]

MAX_OPEN_GROUPS_PER_TASK = 200_000


def reduce_all(df: DataFrame, function: ReduceFunction) -> DataFrame:
    """Reduce all records with an associative, commutative function. Empty input produces no rows."""
    reduce_partition = functools.partial(
        _reduce_records, _preserve_record_type(function)
    )
    partial_df = map_partitions(df, reduce_partition, df.schema)
    return map_partitions(partial_df.repartition(1), reduce_partition, df.schema)


def reduce_by_key(df: DataFrame, key: Fields, function: ReduceFunction) -> DataFrame:
    """Reduce each group to one record with an associative, commutative function."""

    def combine_partition(keyed_records: Iterator[Record]) -> Iterator[Record]:
        partials = {}
        for group_key, record in keyed_records:
            partials[group_key] = (
                function(partials[group_key], record)
                if group_key in partials
                else record
            )
            if len(partials) == MAX_OPEN_GROUPS_PER_TASK:
                yield from partials.items()
                partials = {}
        yield from partials.items()

    function = _preserve_record_type(function)
    keyed = _to_keyed_records(df, key)
    partial_df = map_partitions(keyed, combine_partition, keyed.schema)
    return _apply_to_sorted_groups(
        _partition_and_sort_by_key(partial_df),
        lambda _, group: _reduce_records(function, map(itemgetter(1), group)),
        df.schema,
    )


def reduce_groups(
    df: DataFrame,
    key: Fields,
    function: PartitionFunction,
    schema: Schema,
    order: Fields = (),
    *,
    combinable: bool = False,
) -> DataFrame:
    """Call ``function`` on each group's records, sorted by ``order``. It may yield any number of records.

    A ``combinable`` function must preserve the input schema and key, and give the same result when
    first applied to subsets of the group. It then also runs as a map-side combiner, so a hot key's
    reducer receives only each task's combined output.
    """

    def apply_per_group(
        input_df: DataFrame, sort_by_key: Callable[..., DataFrame]
    ) -> DataFrame:
        sorted_df = sort_by_key(
            input_df.withColumn("_key", as_record(resolve_key(input_df, key))),
            resolve(input_df, order),
        )
        keyed = sorted_df.select(
            "_key", as_record(resolve(input_df, input_df.columns)).alias("_record")
        )
        return _apply_to_sorted_groups(
            keyed, lambda _, group: function(map(itemgetter(1), group)), schema
        )

    return apply_per_group(
        apply_per_group(df, _sort_partitions_by_key) if combinable else df,
        _partition_and_sort_by_key,
    )


def reduce_as_one_group(
    df: DataFrame,
    function: PartitionFunction,
    schema: Schema | None = None,
    order: Fields = (),
    *,
    combinable: bool = False,
) -> DataFrame:
    """Call ``function`` on all records, sorted by ``order``. It is not called on empty input.

    A ``combinable`` function must preserve the input schema and give the same result when first applied
    to subsets of the data. It runs as a tree reduction: on every partition, then on progressively fewer.
    Raises ValueError if the measured intermediate result does not shrink to within the single-task limit.
    A non-combinable function needs all rows in one task, so input over the broadcast limit also raises.
    """

    def apply_if_nonempty(records: Iterator[Record]) -> Iterator[Record]:
        for head in itertools.islice(records, 1):
            yield from function(itertools.chain([head], records))

    def apply_per_partition(input_df: DataFrame) -> DataFrame:
        input_df = (
            input_df.sortWithinPartitions(resolve(input_df, order))
            if as_list(order)
            else input_df
        )
        return map_partitions(input_df, apply_if_nonempty, schema or df.schema)

    if not combinable:
        if not measure_size(df).fits_broadcast:
            raise ValueError(
                "The table is too large for one task; the function must be combinable."
            )
        return apply_per_partition(df.repartition(1))

    partials = Snapshot(apply_per_partition(df))
    max_bytes = single_task_bytes(df.sparkSession)
    n_partitions = math.inf
    while partials.n_bytes > max_bytes:
        n_partitions, prev_n_partitions = (
            math.ceil(partials.n_bytes / max_bytes),
            n_partitions,
        )
        if n_partitions >= prev_n_partitions:
            raise ValueError("The function leaves too much of the table for one task.")
        partials = partials.replaced_by(
            Snapshot(apply_per_partition(partials.df.repartition(n_partitions)))
        )
    return apply_per_partition(partials.df.repartition(1))


def aggregate_field(
    df: DataFrame,
    key: str | Sequence[str],
    field: str,
    function: FieldAggregate,
    result_ddl: str,
) -> DataFrame:
    """Aggregate one field per key, ignoring nulls. Returns the key, ``n_values`` and the result column.

    ``function(value_counts, n_values)`` receives ``(value, count)`` pairs in ascending value order, so it
    can compute order statistics in constant memory. Duplicate values are counted before the shuffle.
    ``result_ddl`` declares the result column, for example "median double".
    """

    def aggregate_group(rows: Iterator[Record]) -> Iterator[Record]:
        *group_key, _, n_values = next(rows)
        yield *group_key, n_values, function((row[-2:] for row in rows), n_values)

    key = as_list(key)
    schema = StructType(
        [*df.select(key).schema, *StructType.fromDDL(f"n_values bigint, {result_ddl}")]
    )
    # The grouping set without the field gives the group's total count; its null value sorts first.
    value_counts = (
        df.dropna(subset=field).groupingSets([[*key, field], key], *key, field).count()
    )
    return reduce_groups(value_counts, key, aggregate_group, schema, order=field)


def co_group(
    first: DataFrame,
    second: DataFrame,
    first_key: Fields,
    second_key: Fields,
    rule: CoGroupFunction,
    schema: Schema,
    *,
    divisible: bool = False,
) -> DataFrame:
    """Call ``rule(key, first_records, second_records)`` for each key in either DataFrame.

    Either group may be empty. Nothing is buffered if ``rule`` consumes the first group before the
    second; once it starts on the second, any unread records of the first are buffered in memory.

    Set ``divisible`` if ``rule`` can process a subset of the second group. Hot keys in ``second`` are
    then salted across tasks, each with the entire first group, and the caller must merge the partial results.
    """

    def process_key(key: Record, rows: Iterator[Record]) -> Iterator[Record]:
        for _, salt_group in itertools.groupby(rows, attrgetter("part")):
            splitter = _CoGroupSplitter(salt_group)
            yield from rule(key, splitter.first(), splitter.second())

    left = _to_keyed_records(first, first_key)
    right = _to_keyed_records(second, second_key)
    hot_keys = find_hot_keys(right, ["_key"]) if divisible else None
    if hot_keys is None:
        left = left.withColumn("part", F.lit(0))
        right = right.withColumn("part", F.lit(0))
    else:
        left = replicate_hot_rows(left, hot_keys, ["_key"], "part")
        right = salt_hot_rows(right, hot_keys, ["_key"], "part")
    tagged_df = left.selectExpr(
        "_key", "part", "false AS is_second", "_record AS first", "NULL AS second"
    ).union(right.selectExpr("_key", "part", "true", "NULL", "_record"))
    return _apply_to_sorted_groups(
        _partition_and_sort_by_key(tagged_df, ["is_second"], split_by=["part"]),
        process_key,
        schema,
    )


class _CoGroupSplitter:
    """Split a group's rows, sorted by ``is_second``, into one iterator per cogroup side."""

    def __init__(self, rows: Iterator[Record]) -> None:
        self._rows = rows
        self._skipped: deque[Record] = deque()
        self._next = next(rows, None)

    def first(self) -> Iterator[Record]:
        while self._skipped or (self._next is not None and not self._next.is_second):
            yield self._skipped.popleft() if self._skipped else self._advance().first

    def second(self) -> Iterator[Record]:
        while self._next is not None and not self._next.is_second:
            self._skipped.append(self._advance().first)
        if self._next is not None:
            yield from map(
                attrgetter("second"), itertools.chain([self._next], self._rows)
            )

    def _advance(self) -> Record:
        row, self._next = self._next, next(self._rows, None)
        return row


def _to_keyed_records(df: DataFrame, key: Fields) -> DataFrame:
    record = as_record(resolve(df, df.columns))
    return df.select(
        as_record(resolve_key(df, key)).alias("_key"), record.alias("_record")
    )


def _partition_and_sort_by_key(
    keyed: DataFrame, order: Sequence[str | Column] = (), split_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``_key`` and ``split_by``, then sort so that each group is contiguous and ordered."""
    return _sort_partitions_by_key(
        keyed.repartition("_key", *split_by), [*split_by, *order]
    )


def _sort_partitions_by_key(
    keyed: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    """Sort within partitions so that each ``_key`` is contiguous and its rows follow ``order``.

    The order between keys is irrelevant, so sort on the key's hash first, which is fastest to compare.
    """
    return keyed.sortWithinPartitions(F.xxhash64("_key"), "_key", *order)


def _apply_to_sorted_groups(
    keyed: DataFrame, function: Callable, schema: Schema
) -> DataFrame:
    """Call ``function(key, rows)`` on each group of consecutive rows with the same first field."""

    def process_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for key, group in itertools.groupby(rows, itemgetter(0)):
            yield from function(key, group)

    return map_partitions(keyed, process_partition, schema)


def _reduce_records(
    function: ReduceFunction, records: Iterator[Record]
) -> Iterator[Record]:
    for head in itertools.islice(records, 1):
        yield functools.reduce(function, records, head)


def _preserve_record_type(function: ReduceFunction) -> ReduceFunction:
    """Wrap a reduce function so that a plain tuple result becomes a named tuple for the next call."""

    def wrapper(left: Record, right: Record) -> Record:
        result = function(left, right)
        return (
            right._make(result)
            if type(result) is tuple and hasattr(right, "_make")
            else result
        )

    return wrapper
