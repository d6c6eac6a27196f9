"""Exact item-to-item nearest neighbours based on basket co-occurrence, including rare items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.baskets.grouping import drop_null_rows
from tallymill.operators.aggregates import top_n_per_group
from tallymill.operators.co_occurrence import (
    count_co_occurrences,
    find_large_groups,
    meetings,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import top_n
from tallymill.plans.limits import tile_size
from tallymill.plans.snapshot import Snapshot

_MASK_BITS = 63


def item_neighbours(basket_items: DataFrame, count: int = 10) -> DataFrame:
    """Return ``item, place, neighbour, together, score`` for each item's top neighbours by Jaccard similarity.

    Oversized baskets are not exploded into all their pairs. Each is assigned one bit in a per-item
    bitmask, so the number of oversized baskets two items share is the popcount of the AND of their
    masks. Among neighbours that have the same mask and co-occur with an item only in oversized
    baskets, the rarest score highest, so only those need to be candidates. Oversized baskets that
    do not fit in the mask are counted like regular baskets, in tiles.
    """
    rows = Snapshot(drop_null_rows(basket_items).distinct()).df
    largest_baskets = top_n(
        find_large_groups(rows, "bid"), _MASK_BITS, [F.desc("n_tiles"), "bid"]
    )
    basket_bits = Snapshot(
        largest_baskets.selectExpr("bid", "shiftleft(1L, place - 1) AS bit")
    )
    flagged = lookup_join(rows, basket_bits, "bid", "left")
    item_stats = Snapshot(
        flagged.groupBy("item").agg(
            F.expr("count(*) AS n"), F.expr("coalesce(bit_or(bit), 0) AS mask")
        )
    )

    max_unmasked_size = (
        tile_size(rows.sparkSession) if basket_bits.n_rows < _MASK_BITS else None
    )
    pairs = count_co_occurrences(
        flagged.where("bit IS NULL"), "bid", "item", largest_group=max_unmasked_size
    ).selectExpr(
        "stack(2, first, second, second, first) AS (item, neighbour)", "together"
    )
    if basket_bits.n_rows:
        candidate_pairs = pairs.union(
            _pair_with_rarest_items(
                flagged.where("bit IS NOT NULL"), item_stats.df, count
            )
        )
        pairs = candidate_pairs.groupBy("item", "neighbour").agg(
            F.expr("max(together) AS together")
        )

    neighbour_stats = item_stats.select(
        "item AS neighbour", "n AS other_n", "mask AS other_mask"
    )
    pairs = lookup_join(pairs, item_stats, "item", skewed_like=rows)
    pairs = lookup_join(
        pairs,
        neighbour_stats,
        "neighbour",
        skewed_like=rows.selectExpr("item AS neighbour"),
    )
    scored = pairs.withColumn(
        "together", F.expr("together + bit_count(mask & other_mask)")
    ).selectExpr(
        "item", "neighbour", "together", "together / (n + other_n - together) AS score"
    )
    top_neighbours = top_n_per_group(
        scored, "item", count, [F.desc("score"), "neighbour"]
    )
    return top_neighbours.select("item", "place", "neighbour", "together", "score")


def _pair_with_rarest_items(
    oversized_basket_items: DataFrame, item_stats: DataFrame, count: int
) -> DataFrame:
    """Pair each item in an oversized basket with the rarest items of each bitmask in that basket.

    Takes ``count + 1`` items per mask, since the item itself may be one of them.
    """
    rarest_items = top_n_per_group(
        item_stats.where("mask != 0"), "mask", count + 1, ["n", "item"]
    ).select("item", "place")
    ranked = lookup_join(oversized_basket_items, rarest_items, "item", "left")
    return meetings(ranked, "bid", "item", second_if="place IS NOT NULL").selectExpr(
        "first", "second", "0L"
    )
