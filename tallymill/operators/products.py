"""Cross joins, for results that inherently need the full Cartesian product."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.limits import shuffle_partitions
from tallymill.plans.sizing import SizedDataFrame, is_broadcastable, as_dataframe


def cross_join(
    first: DataFrame | SizedDataFrame,
    second: DataFrame | SizedDataFrame,
    *,
    allow_large: bool = False,
) -> DataFrame:
    """Return the Cartesian product of two DataFrames as the struct columns ``first`` and ``second``.

    Pass a side that is expected to be small as ``measure_size(side)``. If it is broadcastable, it is
    exploded onto each row of the other side, which is not shuffled. The product of two large tables is
    quadratic and raises ValueError unless ``allow_large`` is set. In that case it is partitioned into
    a grid with about one cell per task, so no task needs either table in full.
    """
    left = as_dataframe(first).select(F.struct("*").alias("first"))
    right = as_dataframe(second).select(F.struct("*").alias("second"))
    if is_broadcastable(second):
        pairs = _broadcast_cross_join(left, right)
    elif is_broadcastable(first):
        pairs = _broadcast_cross_join(right, left)
    elif not allow_large:
        raise ValueError(
            "Neither side is measured to be small; pass allow_large=True to pair them anyway."
        )
    else:
        grid_size = math.isqrt(shuffle_partitions(left.sparkSession) - 1) + 1
        left_grid = _replicate_across_grid(left, "_row", "_column", grid_size)
        right_grid = _replicate_across_grid(right, "_column", "_row", grid_size)
        pairs = left_grid.join(right_grid.hint("merge"), ["_row", "_column"])
    return pairs.select("first", "second")


def _broadcast_cross_join(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    (struct_col,) = small_df.columns
    return large_df.withColumn(
        struct_col, F.explode(small_df.agg(F.collect_list(struct_col)).scalar())
    )


def _replicate_across_grid(
    df: DataFrame, partition_axis: str, replication_axis: str, grid_size: int
) -> DataFrame:
    return (
        df.repartition(grid_size * grid_size)
        .withColumn(partition_axis, F.spark_partition_id() % grid_size)
        .withColumn(replication_axis, F.expr(f"explode(sequence(0, {grid_size - 1}))"))
        .repartition(grid_size * grid_size, "_row", "_column")
    )
