"""Global limits and row numbering that avoid moving the whole table into a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, as_list, resolve, resolve_key
from tallymill.operators.partitioning import range_partition_and_sort
from tallymill.plans.snapshot import Snapshot

# monotonically_increasing_id() stores a row's offset within its partition in the lowest 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def first(df: DataFrame, count: int, order: Fields = ()) -> DataFrame:
    """Return the first ``count`` rows by ``order``, or any ``count`` rows if no order is given."""
    if count < 1:
        raise ValueError("count must be at least 1")
    return (df.orderBy(resolve(df, order)) if as_list(order) else df).limit(count)


def top_n(
    df: DataFrame, count: int, order: Fields, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered from 1. The window only processes those rows."""
    window = Window.orderBy(*resolve_key(df, order))
    return first(df, count, order).withColumn(rank_col, F.row_number().over(window))


def with_partition_position(
    df: DataFrame, partition_col: str = "partition_no", row_col: str = "row_no"
) -> DataFrame:
    """Prepend each row's partition ID (0-based) and its row number within that partition (1-based)."""
    return df.selectExpr(
        f"spark_partition_id() AS {partition_col}",
        f"(monotonically_increasing_id() & {_ROW_OFFSET_MASK}) + 1 AS {row_col}",
        "*",
    )


def sort_partitions(df: DataFrame, order: Fields) -> DataFrame:
    """Sort within each partition, without a shuffle, and add the partition ID and row number."""
    return with_partition_position(df.sortWithinPartitions(resolve_key(df, order)))


def zip_with_index(
    df: DataFrame, order: Fields = (), index: str = "row_index"
) -> DataFrame:
    """Add a consecutive 0-based row index, following ``order`` if given and partition order otherwise.

    Row positions are materialized once, so task retries cannot change them. The index is a row's
    offset within its partition plus the row counts of all preceding partitions, which come from a
    table with one row per partition.
    """
    ordered_df = range_partition_and_sort(df, order) if as_list(order) else df
    numbered_df = Snapshot(with_partition_position(ordered_df, "_partition", "_row")).df
    offsets = (
        numbered_df.groupBy("_partition")
        .count()
        .selectExpr(
            "_partition",
            "sum(count) OVER (ORDER BY _partition) - count AS _rows_before",
        )
    )
    return (
        numbered_df.join(F.broadcast(offsets), "_partition")
        .withColumn(index, F.expr("_rows_before + _row - 1"))
        .drop("_partition", "_row", "_rows_before")
    )
