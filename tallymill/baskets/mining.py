"""Level-wise (Apriori) frequent itemset mining.

The rows are shuffled once into baskets that keep only potentially frequent items, and identical
baskets are merged into weighted rows. Each level then takes one scan, in which tasks compute
partial counts and only those counts are shuffled, so neither a very popular item nor a very large
basket overloads a task. Once few candidates remain, all remaining levels are counted in one scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.baskets.candidates import AprioriLevel, explode_leave_one_out
from tallymill.baskets.containment import count_support
from tallymill.baskets.grouping import drop_null_rows
from tallymill.functions.itemsets import reaches_support
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import union_all
from tallymill.plans.concurrency import run_together
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import Snapshot, with_size_bound

_SAMPLING_RISK = 1e-9
_HASH_RANGE = 2**40
_SAFE_SHARE_OF_ESTIMATE = 0.9


@dataclass(eq=False)
class Itemsets(SizedDataFrame):
    """Frequent itemsets as ``items, frequency`` rows, with the total number of baskets mined."""

    n_baskets: int


def mine_itemsets(
    basket_items: DataFrame,
    support: float = 0.05,
    max_size: int | None = None,
    *,
    count_repeated_items: bool = False,
) -> Itemsets:
    """Find all itemsets of up to ``max_size`` items that occur in at least a ``support`` fraction of baskets.

    Basket ids and items may have any orderable type. With ``count_repeated_items``, a single item's
    frequency is its row count, so an item that appears twice in a basket counts twice. The frequency
    of a larger itemset is always its basket count.
    """
    if not support > 0:
        raise ValueError("support must be positive")
    if max_size is not None and max_size < 1:
        raise ValueError("max_size must be at least 1")
    rows = drop_null_rows(basket_items)
    approx_n_baskets, item_counts = run_together(
        rows.sparkSession,
        lambda: _estimate_baskets(rows),
        lambda: Snapshot(rows.groupBy("item").agg(F.expr("count(*) AS frequency"))),
    )
    # Building the baskets gives their exact count. Rebuild only if the estimated lower bound was
    # too high, since frequent items may then have been filtered out.
    min_baskets = math.ceil(_SAFE_SHARE_OF_ESTIMATE * approx_n_baskets)
    reduced = _build_reduced_baskets(rows, item_counts, min_baskets, support)
    n_baskets = reduced.metrics["n_baskets"]
    if n_baskets < min_baskets:
        reduced = reduced.replaced_by(
            _build_reduced_baskets(rows, item_counts, n_baskets, support)
        )
    baskets = reduced.df
    is_frequent = reaches_support("frequency", n_baskets, support)
    max_size = max_size or math.inf

    initial_counts = _count_singles_and_pairs(baskets, with_pairs=max_size > 1)
    if count_repeated_items:
        initial_counts = initial_counts.where("size(items) = 2").union(
            item_counts.df.selectExpr("array(item)", "frequency")
        )
    levels = list(
        _mine_larger_itemsets(
            AprioriLevel(initial_counts.where(is_frequent), 2),
            baskets,
            is_frequent,
            max_size,
        )
    )
    return Itemsets(
        union_all(*[level.df for level in levels]),
        sum(level.n_bytes for level in levels),
        n_baskets,
    )


def estimate_itemsets(
    basket_items: DataFrame, support: float = 0.05, error: float = 0.01
) -> DataFrame:
    """Return ``items, estimated_support`` from a sample of whole baskets, hashed by id for reproducibility.

    For any number of baskets n, the sampling fraction is (k + c) / (k + n). By Bernstein's inequality,
    an itemset's estimated support is then off by more than ``error`` with probability about 1e-9.
    With the default error, k is 107,082 and c is 1,428: the sample covers all of 1,000 baskets or
    79% of 30,000, and its size never greatly exceeds k.
    """
    rows = drop_null_rows(basket_items)
    exponent = math.log(2 / _SAMPLING_RISK)
    k = exponent / (2 * error**2)
    c = 2 * exponent / (3 * error)
    n_baskets = _estimate_baskets(rows)
    is_sampled = F.pmod(F.xxhash64("bid"), F.lit(_HASH_RANGE)) < _HASH_RANGE * (
        k + c
    ) / (k + n_baskets)
    rows = Snapshot(rows.where(is_sampled).hint("rebalance")).df
    sample_itemsets = mine_itemsets(rows, support)
    return sample_itemsets.df.selectExpr(
        "items", f"frequency / {sample_itemsets.n_baskets} AS estimated_support"
    )


def closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return ``items, frequency, is_maximal`` for closed itemsets, which have no superset of equal frequency.

    ``itemsets`` must have been mined without a size limit. Frequency never increases as an itemset
    grows, so it is enough to check supersets with one more item.
    """
    base_counts = itemsets.df.selectExpr(
        "items", "frequency", "NULL AS grown_frequency"
    )
    superset_counts = explode_leave_one_out(itemsets.df).selectExpr(
        "rest", "NULL", "frequency"
    )
    return (
        base_counts.union(superset_counts)
        .groupBy("items")
        .agg(
            F.expr("max(frequency) AS frequency"),
            F.expr("max(grown_frequency) AS grown_frequency"),
        )
        .where("frequency > coalesce(grown_frequency, 0)")
        .selectExpr("items", "frequency", "grown_frequency IS NULL AS is_maximal")
    )


def _estimate_baskets(rows: DataFrame) -> int:
    """Estimate the basket count to within a few percent with HyperLogLog, avoiding a shuffle of basket ids."""
    return rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("bid")))).first()[
        0
    ]


def _build_reduced_baskets(
    rows: DataFrame, item_counts: SizedDataFrame, min_baskets: int, support: float
) -> Snapshot:
    """Build ``items, bid, weight`` rows, keeping only items that can be frequent given at least ``min_baskets`` baskets."""
    # At most about (mean basket size / support) items pass this filter, regardless of catalogue size.
    candidate_items = with_size_bound(
        item_counts.n_bytes,
        item_counts.df.where(reaches_support("frequency", min_baskets, support)),
    )
    items = F.expr(
        "sort_array(collect_set(item) FILTER (WHERE frequency IS NOT NULL)) AS items"
    )
    grouped = (
        lookup_join(rows, candidate_items, "item", "left")
        .groupBy("bid")
        .agg(items)
        .groupBy("items")
    )
    weighted_baskets = grouped.agg(
        F.expr("min(bid) AS bid"), F.expr("count(*) AS weight")
    )
    return Snapshot(weighted_baskets, n_baskets="coalesce(sum(weight), 0)")


def _count_singles_and_pairs(baskets: DataFrame, with_pairs: bool) -> DataFrame:
    """Count single items and, optionally, pairs directly from the reduced baskets.

    Candidate generation is skipped because every pair of frequent items would be a candidate. Basket
    size is bounded by the number of frequent items, and pairs are partially aggregated before the shuffle.
    """
    exploded = baskets.selectExpr("weight", "items", "explode(items) AS first")
    pairs = exploded.withColumn(
        "second", F.explode("items") if with_pairs else F.col("first")
    )
    counts = (
        pairs.where("first <= second")
        .groupBy("first", "second")
        .agg(F.expr("sum(weight) AS frequency"))
    )
    return counts.selectExpr(
        "array_distinct(array(first, second)) AS items", "frequency"
    )


def _mine_larger_itemsets(
    level: AprioriLevel, baskets: DataFrame, is_frequent: Column, max_size: float
) -> Iterator[SizedDataFrame]:
    """Yield ``level`` and then all larger frequent itemsets, one DataFrame per scan of the baskets."""

    def filter_frequent(candidates: SizedDataFrame) -> DataFrame:
        return count_support(
            baskets.where(f"size(items) > {level.size}"), candidates
        ).where(is_frequent)

    yield level
    while level.has_candidates and level.size < max_size:
        if level.size + 1 == max_size:
            yield Snapshot(filter_frequent(level.candidates()))
            return
        if level.has_few_descendants:
            yield Snapshot(filter_frequent(level.descendants(max_size)))
            return
        level = AprioriLevel(filter_frequent(level.candidates()), level.size + 1)
        yield level
