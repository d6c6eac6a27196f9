"""Equi-joins that stay balanced under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, as_list, resolve_key
from tallymill.plans.limits import broadcast_bytes, shuffle_partitions
from tallymill.plans.sizing import SizedDataFrame, is_broadcastable, as_dataframe
from tallymill.plans.skew import replicate_hot_rows, find_hot_keys, salt_hot_rows
from tallymill.plans.snapshot import Snapshot

JoinType = Literal["inner", "left", "left_semi", "left_anti"]
Side = Literal["first", "second"]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    hot_left: DataFrame | None = None,
    hot_right: DataFrame | None = None,
    hashed: Literal["left", "right"] | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the given hot keys and replicating their matches on the other side.

    ``hot_left`` and ``hot_right`` come from ``find_hot_keys``. Only an inner join can salt its right side.
    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle,
    which an aggregation below the join prevents.
    ``hashed`` selects the build side of a shuffle hash join: each task holds its partition of that side
    in memory, and neither side is sorted.
    """
    if hot_right is not None and how != "inner":
        raise ValueError("Only an inner join can split its right side.")
    on, salt_cols = as_list(on), []
    if hot_left is not None:
        salt_cols.append("_left_part")
        left = salt_hot_rows(left, hot_left, on, "_left_part")
        right = replicate_hot_rows(right, hot_left, on, "_left_part")
    if hot_right is not None:
        salt_cols.append("_right_part")
        left = replicate_hot_rows(left, hot_right, on, "_right_part")
        right = salt_hot_rows(right, hot_right, on, "_right_part")
    if hashed == "left":
        left = left.hint("shuffle_hash")
    elif hashed == "right":
        right = right.hint("shuffle_hash")
    return left.join(right, on + salt_cols, how).drop(*salt_cols)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame | SizedDataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is materialized once and its size is measured. It is broadcast if it is small;
    otherwise a shuffle join with salted hot keys is used. Hot keys are detected in a sample of
    ``fact_df``, or of ``skewed_like`` if that is a cheaper source of the same keys.
    """
    on = as_list(on)
    lookup_df = (
        lookup_df if isinstance(lookup_df, SizedDataFrame) else Snapshot(lookup_df)
    )
    if lookup_df.fits_broadcast:
        return fact_df.join(F.broadcast(lookup_df.df), on, how)
    return shuffle_lookup_join(
        fact_df, lookup_df.df.hint("merge"), on, how, skewed_like=skewed_like
    )


def shuffle_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, without materializing or measuring the lookup table.

    Use this when the lookup table grows with the fact table, so measuring it is not worth the cost.
    """
    hot_keys = find_hot_keys(
        fact_df if skewed_like is None else skewed_like, as_list(on)
    )
    return salted_join(fact_df, lookup_df, on, how, hot_left=hot_keys)


def semi_join(
    df: DataFrame, other: DataFrame, key: Fields, other_key: Fields | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other``, preserving duplicates.

    Keys are column names, positions or expressions; ``other_key`` defaults to ``key``. Null keys never match.
    """
    return _filter_by_key_match(df, other, key, other_key, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, key: Fields, other_key: Fields | None = None
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``, the complement of ``semi_join``."""
    return _filter_by_key_match(df, other, key, other_key, "left_anti")


def join_pairs(
    first: DataFrame | SizedDataFrame,
    second: DataFrame | SizedDataFrame,
    first_key: Fields,
    second_key: Fields,
) -> DataFrame:
    """Inner join two DataFrames, returning each match as the struct columns ``first`` and ``second``.

    A key is one or more column names, positions or expressions; null keys never match. Pass a side
    that is expected to be small as ``measure_size(side)``: it is broadcast if it fits. Otherwise a
    shuffle join is used, with the hot keys of both sides salted. That join avoids sorting if only one
    side is measured, has no hot keys, and has an average partition size within the broadcast limit.
    """
    _require_same_key_length(first_key, second_key)
    left = _to_keyed_struct(as_dataframe(first), first_key, "first")
    right = _to_keyed_struct(as_dataframe(second), second_key, "second")
    on = left.columns[:-1]
    if is_broadcastable(second):
        pairs = left.join(F.broadcast(right), on)
    elif is_broadcastable(first):
        pairs = F.broadcast(left).join(right, on)
    else:
        hot_left = find_hot_keys(left, on)
        hot_right = find_hot_keys(right, on)
        build_side = None
        if hot_right is None and _is_small_per_task(second, beside=first):
            build_side = "right"
        elif hot_left is None and _is_small_per_task(first, beside=second):
            build_side = "left"
        elif isinstance(first, SizedDataFrame) or isinstance(second, SizedDataFrame):
            # Force a sort-merge join so Spark's estimate from compressed files cannot override the measured size.
            right = right.hint("merge")
        pairs = salted_join(
            left, right, on, hot_left=hot_left, hot_right=hot_right, hashed=build_side
        )
    return pairs.select("first", "second")


def project_pairs(
    pairs: DataFrame, *selections: Side | tuple[Side, str | int]
) -> DataFrame:
    """Flatten joined pairs into the selected fields, in order. A side without a field selects all its fields."""

    def to_column(selection: Side | tuple[Side, str | int]) -> Column:
        if isinstance(selection, str):
            return F.col(f"{selection}.*")
        side, field = selection
        name = pairs.schema[side].dataType[field].name
        return F.col(side)[name].alias(name)

    return pairs.select([to_column(selection) for selection in selections])


def _filter_by_key_match(
    df: DataFrame,
    other: DataFrame,
    key: Fields,
    other_key: Fields | None,
    how: JoinType,
) -> DataFrame:
    other_key = key if other_key is None else other_key
    _require_same_key_length(key, other_key)
    distinct_keys = (
        _to_keyed_struct(other, other_key, "second").drop("second").distinct()
    )
    keyed_df = df.withColumns(dict(zip(distinct_keys.columns, resolve_key(df, key))))
    return lookup_join(keyed_df, distinct_keys, distinct_keys.columns, how).drop(
        *distinct_keys.columns
    )


def _is_small_per_task(
    side: DataFrame | SizedDataFrame, beside: DataFrame | SizedDataFrame
) -> bool:
    """Return whether only ``side`` is measured and its average partition size is within the broadcast limit."""
    if not isinstance(side, SizedDataFrame) or isinstance(beside, SizedDataFrame):
        return False
    spark = side.df.sparkSession
    return side.n_bytes <= broadcast_bytes(spark) * shuffle_partitions(spark)


def _require_same_key_length(first_key: Fields, second_key: Fields) -> None:
    if len(as_list(first_key)) != len(as_list(second_key)):
        raise ValueError("Both keys need the same number of fields.")


def _to_keyed_struct(df: DataFrame, key: Fields, side: Side) -> DataFrame:
    key_cols = [
        field.alias(f"_key_{i}") for i, field in enumerate(resolve_key(df, key))
    ]
    return df.select(*key_cols, F.struct("*").alias(side))
