"""Skew-resistant pair generation and co-occurrence counting within groups.

A self-join would generate all pairs of a large group in one task. Instead, large groups are split
into tiles of bounded size, and the tile pairs are distributed across the cluster. Only tiles are
shuffled; member pairs are generated within a stage, where the caller filters or counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.plans.limits import shuffle_partitions, tile_size
from tallymill.plans.snapshot import Snapshot


def find_large_groups(
    memberships: DataFrame, group: str, **subset_conditions: str
) -> DataFrame:
    """Return the groups that need more than one tile, with their tile count in ``n_tiles``.

    Each keyword argument adds a column with the tile count for the members matching its SQL condition.
    """
    rows_per_tile = tile_size(memberships.sparkSession)
    conditions = {"n_tiles": "true", **subset_conditions}
    tile_counts = [
        F.expr(f"int(ceil(count_if({cond}) / {rows_per_tile})) AS {name}")
        for name, cond in conditions.items()
    ]
    return memberships.groupBy(group).agg(*tile_counts).where("n_tiles > 1")


def meetings(
    memberships: DataFrame,
    group: str,
    member: str,
    *,
    second_if: str = "true",
    largest_group: int | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return ``group, first, second`` for every ordered pair of distinct members in a group.

    Memberships are deduplicated and null groups are ignored. Only members matching ``second_if``
    appear as ``second``. ``largest_group`` is an upper bound on group size that can avoid the counting pass.
    ``n_partitions`` sets the parallelism and defaults to the session's number of shuffle partitions.
    """
    parallelism = n_partitions or shuffle_partitions(memberships.sparkSession)
    memberships = memberships.where(f"{group} IS NOT NULL")
    may_need_tiling = largest_group is None or largest_group > tile_size(
        memberships.sparkSession
    )
    large_groups = (
        Snapshot(find_large_groups(memberships, group, n_second_tiles=second_if))
        if may_need_tiling
        else None
    )
    if large_groups and large_groups.n_rows:
        skewed_rows = Snapshot(
            lookup_join(memberships, large_groups.where("n_second_tiles > 0"), group)
        ).df
        blocks = _collect_group_members(
            lookup_join(memberships, large_groups, group, "left_anti"),
            group,
            member,
            second_if,
            parallelism,
        )
        blocks = blocks.union(
            _build_tile_pairs(skewed_rows, group, member, second_if, parallelism)
        )
    else:
        blocks = _collect_group_members(
            memberships, group, member, second_if, parallelism
        )
    return (
        blocks.selectExpr(group, "explode(firsts) AS first", "seconds")
        .selectExpr(group, "first", "explode(seconds) AS second")
        .where("first != second")
    )


def count_co_occurrences(
    memberships: DataFrame, group: str, member: str, *, largest_group: int | None = None
) -> DataFrame:
    """Count the groups containing each pair of members, as ``first, second, together`` with ``first < second``."""
    pairs = meetings(memberships, group, member, largest_group=largest_group).where(
        "first < second"
    )
    return pairs.groupBy("first", "second").agg(F.expr("count(*) AS together"))


def _collect_group_members(
    memberships: DataFrame, group: str, member: str, second_if: str, n_partitions: int
) -> DataFrame:
    # Fix the partition count, because AQE would size partitions by the input rows, not the exploded pairs.
    repartitioned = memberships.repartition(n_partitions, group)
    return repartitioned.groupBy(group).agg(
        F.expr(f"collect_set({member}) AS firsts"),
        F.expr(f"collect_set(if({second_if}, {member}, NULL)) AS seconds"),
    )


def _build_tile_pairs(
    memberships: DataFrame, group: str, member: str, second_if: str, n_partitions: int
) -> DataFrame:
    """Pair every ``firsts`` tile with every ``seconds`` tile of the same group."""
    join_keys = [group, "row", "column"]

    def replicate_tiles(
        df: DataFrame,
        alias: str,
        axis: str,
        n_tiles_col: str,
        other_axis: str,
        n_other_tiles_col: str,
    ) -> DataFrame:
        return (
            df.groupBy(
                group,
                n_other_tiles_col,
                F.expr(f"pmod(hash({member}), {n_tiles_col}) AS {axis}"),
            )
            .agg(F.expr(f"collect_set({member}) AS {alias}"))
            .selectExpr(
                group,
                axis,
                alias,
                f"explode(sequence(0, {n_other_tiles_col} - 1)) AS {other_axis}",
            )
            .repartition(n_partitions, *join_keys)
        )

    first_tiles = replicate_tiles(
        memberships, "firsts", "row", "n_tiles", "column", "n_second_tiles"
    )
    second_tiles = replicate_tiles(
        memberships.where(second_if),
        "seconds",
        "column",
        "n_second_tiles",
        "row",
        "n_tiles",
    )
    return first_tiles.join(second_tiles.hint("merge"), join_keys).select(
        group, "firsts", "seconds"
    )
