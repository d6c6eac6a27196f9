"""Apriori candidate generation and pruning (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.itemsets import last_item, prefix
from tallymill.operators.co_occurrence import meetings
from tallymill.plans.sizing import SizedDataFrame, row_size_sql
from tallymill.plans.snapshot import Snapshot

_SMALL_CANDIDATE_COUNT = 8192


class AprioriLevel(Snapshot):
    """A snapshot of frequent itemsets that generates candidates from those with ``size`` items.

    Itemsets that differ only in their largest item form a prefix equivalence class, or *family*.
    Every larger frequent itemset is the union of some members of a single family.
    """

    def __init__(self, frequent_itemsets: DataFrame, size: int) -> None:
        family_size = F.count("*").over(Window.partitionBy(prefix("items")))
        super().__init__(
            frequent_itemsets.withColumn(
                "family_size", F.when(F.size("items") == size, family_size)
            ),
            largest_family="coalesce(max(family_size), 0)",
            n_unions="sum(pow(2, family_size) / family_size)",
            widest=f"max({row_size_sql(frequent_itemsets.schema)})",
        )
        self.size = size
        self._growing = self.df.where(f"size(items) = {size}")
        self.df = self.df.drop("family_size")
        self.has_candidates = self.metrics["largest_family"] > 1
        self.has_few_descendants = (
            self.has_candidates and self.metrics["n_unions"] <= _SMALL_CANDIDATE_COUNT
        )

    def candidates(self) -> SizedDataFrame:
        """Generate candidates with ``size + 1`` items.

        Pruning requires a join, so it is skipped when the candidates are small enough to broadcast.
        """
        max_family_size = self.metrics["largest_family"]
        # Size bound: a candidate is no larger than its two parents combined, and each itemset
        # joins with fewer than ``max_family_size`` others.
        joined = SizedDataFrame(
            join_candidates(self._growing, max_family_size),
            self.n_bytes * max_family_size,
        )
        if joined.fits_broadcast:
            return joined
        return Snapshot(prune_candidates(joined.df, self._growing).select("items"))

    def descendants(self, max_size: float) -> SizedDataFrame:
        """Generate candidates of all larger sizes up to ``max_size`` at once. Requires ``has_few_descendants``."""
        families = self._growing.groupBy(prefix("items").alias("prefix"))
        families = families.agg(
            F.sort_array(F.collect_list(last_item("items"))).alias("endings")
        )
        unions = families.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(endings)) - 1)) AS choice"
        )
        unions = unions.where("bit_count(choice) > 1").selectExpr(
            "concat(prefix, filter(endings, (item, i) -> bit_get(choice, i) = 1)) AS items"
        )
        # Size bound: a union is no larger than its member itemsets combined.
        n_bytes = (
            math.ceil(self.metrics["n_unions"])
            * self.metrics["largest_family"]
            * self.metrics["widest"]
        )
        return SizedDataFrame(unions.where(F.size("items") <= max_size), n_bytes)


def join_candidates(
    frequent_itemsets: DataFrame, max_family_size: int | None = None
) -> DataFrame:
    """Generate candidate ``items`` by self-joining equal-sized itemsets that differ only in their largest item.

    ``max_family_size`` is an optional upper bound on the number of itemsets sharing a prefix.
    Providing it may save a pass over the data.
    """
    suffixes = frequent_itemsets.select(
        prefix("items").alias("prefix"), last_item("items").alias("item")
    )
    pairs = meetings(suffixes, "prefix", "item", largest_group=max_family_size).where(
        "first < second"
    )
    return pairs.selectExpr("concat(prefix, array(first, second)) AS items")


def prune_candidates(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep the k-item candidates whose (k-1)-item subsets are all in ``frequent_itemsets``.

    ``frequency_bound`` is the minimum frequency among those subsets. Each subset matches at most
    one candidate per frequent item, so the join has no hot keys.
    """
    return (
        explode_leave_one_out(candidates)
        .join(frequent_itemsets.selectExpr("items AS rest", "frequency"), "rest")
        .groupBy("items")
        .agg(
            F.expr("min(frequency) AS frequency_bound"), F.expr("count(*) AS n_subsets")
        )
        .where("n_subsets = size(items)")
        .drop("n_subsets")
    )


def explode_leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more ``items`` into one row per ``item``, with the remaining items in ``rest``."""
    exploded = itemsets.where("size(items) > 1").withColumn("item", F.explode("items"))
    return exploded.withColumn("rest", F.expr("array_remove(items, item)"))
