"""Aggregation, top-N and deduplication by key. Hot keys are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, quote_identifier, resolve, resolve_key


def aggregate(
    df: DataFrame,
    key: Fields = (),
    /,
    *,
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Compute named aggregates in one pass, per key or over the whole table.

    The ``carry`` columns are all taken from the same record in the group. Empty input returns no
    rows, with or without a key.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if carry:
        agg_exprs.append(F.first(F.struct(*resolve(df, carry))).alias("_carried"))
    aggregated = df.groupBy(resolve(df, key)).agg(
        F.expr("count(*) AS _n_rows"), *agg_exprs
    )
    aggregated = aggregated.where("_n_rows > 0").drop("_n_rows")
    return (
        aggregated.select("*", "_carried.*").drop("_carried") if carry else aggregated
    )


def top_n_per_group(
    df: DataFrame, key: Fields, count: int, order: Fields = (), place: str = "place"
) -> DataFrame:
    """Return the top ``count`` records per group, with a 1-based row number in the ``place`` column.

    Without ``order``, the selection is arbitrary. The limit is first applied within each partition,
    so each task shuffles at most ``count`` rows per group.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    key = resolve_key(df, key)
    order = resolve(df, order) or key
    # Up to this threshold, Spark pushes the limit below the shuffle automatically.
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_window = Window.partitionBy(*key, "_source").orderBy(*order)
        df = df.withColumn("_source", F.spark_partition_id())
        df = _limit_by_row_number(df, partition_window, count, place).drop(
            "_source", place
        )
    return _limit_by_row_number(
        df, Window.partitionBy(*key).orderBy(*order), count, place
    )


def deduplicate_by_key(df: DataFrame, key: Fields, order: Fields = ()) -> DataFrame:
    """Keep one record per key: the first by ``order``, or an arbitrary one if no order is given."""
    return top_n_per_group(df, key, 1, order, place="_place").drop("_place")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, dropping that column.

    Versions must be unique within a key, because each column is aggregated independently.
    """
    columns = [name for name in df.columns if name != version_col]
    latest_values = [
        F.max_by(quote_identifier(name), version_col).alias(name)
        for name in columns
        if name not in key
    ]
    return (
        df.groupBy(resolve(df, key))
        .agg(F.max(version_col), *latest_values)
        .select(resolve(df, columns))
    )


def _limit_by_row_number(
    df: DataFrame, window: Window, count: int, place: str
) -> DataFrame:
    return df.withColumn(place, F.row_number().over(window)).where(
        F.col(place) <= count
    )
