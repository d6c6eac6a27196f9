"""Skew-tolerant window operations over ordered groups that may be too large for one task.

A regular window sends an entire group to one task. Here, a hot key's group is first range-partitioned
by its sort order into slices. Windows run per slice, and each slice is then adjusted with an
aggregate of the preceding slices. These aggregates need only a few rows per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, as_list, resolve_key
from tallymill.operators.ordering import with_partition_position
from tallymill.operators.partitioning import range_partition_and_sort
from tallymill.plans.skew import SALT_COUNT_COLUMN, join_hot_key_metadata, find_hot_keys
from tallymill.plans.snapshot import Snapshot


def with_running_sums(
    df: DataFrame, key: str | Sequence[str], order: Fields, **sums: Column
) -> DataFrame:
    """Add a running sum per group for each named expression, up to and including the current row.

    Nulls count as 0. Tied rows are accumulated one at a time, so summing 1 gives row numbers.
    """
    key = as_list(key)
    groups = _slice_groups(df, key, order)
    exprs = {name: F.coalesce(expr, F.lit(0)) for name, expr in sums.items()}
    running_window = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = groups.rows.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
    )
    if groups.hot_rows is None:
        return windowed_df

    preceding_slices = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = groups.hot_rows.groupBy(*key, "_slice").agg(
        *[
            F.sum(F.sum(expr)).over(preceding_slices).alias(f"_before_{name}")
            for name, expr in exprs.items()
        ]
    )
    totals = [
        (F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
        for name in exprs
    ]
    return join_hot_key_metadata(windowed_df, slice_offsets, [*key, "_slice"]).select(
        *df.columns, *totals
    )


def with_previous_row(
    df: DataFrame, key: str | Sequence[str], order: Fields, fields: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``fields`` from the preceding row in the group, or null for the first row."""
    key = as_list(key)
    groups = _slice_groups(df, key, order)
    record = F.struct(*fields)
    windowed_df = groups.rows.withColumn("previous", F.lag(record).over(groups.window))
    if groups.hot_rows is None:
        return windowed_df

    prev_slice_last_row = F.lag(F.max_by(record, "_row")).over(
        Window.partitionBy(*key).orderBy("_slice")
    )
    boundary_rows = groups.hot_rows.groupBy(*key, "_slice").agg(
        prev_slice_last_row.alias("_before")
    )
    previous = F.coalesce("previous", "_before").alias("previous")
    return join_hot_key_metadata(windowed_df, boundary_rows, [*key, "_slice"]).select(
        *df.columns, previous
    )


@dataclass(frozen=True)
class _SlicedGroups:
    rows: DataFrame
    window: WindowSpec
    hot_rows: DataFrame | None


def _slice_groups(df: DataFrame, key: list[str], order: Fields) -> _SlicedGroups:
    order = resolve_key(df, order)
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return _SlicedGroups(df, Window.partitionBy(*key).orderBy(*order), None)

    flagged_df = join_hot_key_metadata(df, hot_keys, key)
    sorted_hot_rows = range_partition_and_sort(
        flagged_df.where(f"{SALT_COUNT_COLUMN} IS NOT NULL").drop(SALT_COUNT_COLUMN),
        [*key, *order],
    )
    hot_rows = Snapshot(with_partition_position(sorted_hot_rows, "_slice", "_row")).df
    rows = (
        flagged_df.where(f"{SALT_COUNT_COLUMN} IS NULL")
        .drop(SALT_COUNT_COLUMN)
        .unionByName(hot_rows, allowMissingColumns=True)
    )
    return _SlicedGroups(
        rows, Window.partitionBy(*key, "_slice").orderBy("_row", *order), hot_rows
    )
