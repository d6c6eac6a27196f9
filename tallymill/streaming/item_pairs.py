"""Frequent item pair mining over a stream of point-of-sale records, where a basket may span multiple batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.baskets.grouping import BASKET_ITEMS_SCHEMA, drop_null_rows
from tallymill.functions.itemsets import reaches_support
from tallymill.operators.joins import lookup_join
from tallymill.plans.concurrency import run_together
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.layouts import build_range_filter
from tallymill.sources.store import TableStore, TableSpec, WriteFn
from tallymill.streaming.job import StreamingJob


class FrequentPairs(StreamingJob):
    """Compute ``item_a, item_b, frequency, support`` for pairs found in at least a ``support`` fraction of baskets.

    A pair can be frequent only if both its items are, so pairs are counted only among *tracked*
    items: those that were frequent after any batch so far. This bounds the work for even the largest
    basket. When an item becomes tracked, its pair counts are backfilled from the stored baskets, so
    they stay exact. Otherwise, a batch reads only the stored basket ID ranges that it affects.
    """

    # Every basket also contains a null sentinel item, whose frequency is therefore the basket count.
    tables = {
        "members": TableSpec(BASKET_ITEMS_SCHEMA, order=["bid"]),
        "items": TableSpec(
            "item bigint, frequency bigint", key=["item"], additive=True
        ),
        "tracked": TableSpec("item bigint"),
        "pairs": TableSpec(
            "item_a bigint, item_b bigint, frequency bigint",
            key=["item_a", "item_b"],
            additive=True,
        ),
    }

    def __init__(self, spark: SparkSession, path: str, support: float = 0.01) -> None:
        super().__init__(spark, path)
        self.support = support

    def sinks(self, records: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"result": self._updating(drop_null_rows(records), self._add)}

    def result(self) -> DataFrame:
        store = self._open_store()
        n_baskets = _count_baskets(store)
        frequent_pairs = store.read("pairs").where(
            reaches_support("frequency", n_baskets, self.support)
        )
        return frequent_pairs.withColumn("support", F.col("frequency") / n_baskets)

    def _add(self, records: DataFrame, store: TableStore, write: WriteFn) -> None:
        basket_ids = Snapshot(
            records.select("bid").distinct(), low="min(bid)", high="max(bid)"
        )
        members_in_range = store.read(
            "members", build_range_filter(basket_ids.df, "bid", **basket_ids.metrics)
        )
        affected_baskets, n_stored_baskets = run_together(
            self.spark,
            lambda: _load_affected_baskets(
                records, lookup_join(members_in_range, basket_ids, "bid", "left_semi")
            ),
            lambda: _count_baskets(store),
        )
        new_members = affected_baskets.df.where("is_new").drop("is_new")
        item_deltas = new_members.groupBy("item").agg(F.expr("count(*) AS frequency"))

        def update_pairs() -> None:
            item_counts = store.read("items").union(item_deltas)
            tracked_items = self._tracked(
                item_counts,
                n_stored_baskets + affected_baskets.metrics["n_new_baskets"],
                store.read("tracked"),
            )
            baskets = affected_baskets.df
            if tracked_items.metrics["n_new_items"]:
                newly_tracked = tracked_items.where("is_new_item").select("item")
                write("tracked", newly_tracked.df)
                members = store.read("members")
                backfill_ids = (
                    lookup_join(members, newly_tracked, "item")
                    .select("bid")
                    .subtract(basket_ids.df)
                )
                baskets = baskets.union(
                    members.join(backfill_ids, "bid").selectExpr("bid", "item", "false")
                )
            write(
                "pairs", _count_new_pairs(lookup_join(baskets, tracked_items, "item"))
            )
            tracked_items.discard()

        run_together(
            self.spark,
            update_pairs,
            lambda: write("items", item_deltas),
            lambda: write("members", new_members),
        )
        affected_baskets.discard()
        basket_ids.discard()

    def _tracked(
        self, item_counts: DataFrame, n_baskets: int, previously_tracked: DataFrame
    ) -> Snapshot:
        """Return ``item, is_new_item`` for items that are currently frequent or already tracked."""
        tracked_items = (
            item_counts.unionByName(previously_tracked, allowMissingColumns=True)
            .where("item IS NOT NULL")
            .groupBy("item")
            .agg(
                F.expr("sum(frequency) AS frequency"),
                F.expr("every(frequency IS NOT NULL) AS is_new_item"),
            )
            .where(
                ~F.col("is_new_item")
                | reaches_support("frequency", n_baskets, self.support)
            )
        )
        return Snapshot(
            tracked_items.drop("frequency"), n_new_items="count_if(is_new_item)"
        )


def _count_baskets(store: TableStore) -> int:
    return sum(
        row.frequency for row in store.read("items").where("item IS NULL").take(1)
    )


def _load_affected_baskets(records: DataFrame, stored_members: DataFrame) -> Snapshot:
    """Return ``bid, item, is_new`` for the incoming records and the stored members of their baskets."""
    incoming_members = records.selectExpr(
        "bid", "explode(array(item, NULL)) AS item", "true AS is_new"
    )
    grouped_members = incoming_members.union(
        stored_members.selectExpr("bid", "item", "false")
    ).groupBy("bid", "item")
    return Snapshot(
        grouped_members.agg(F.expr("every(is_new) AS is_new")),
        n_new_baskets="count_if(is_new AND item IS NULL)",
    )


def _count_new_pairs(tracked_members: DataFrame) -> DataFrame:
    """Count the pairs in which at least one item is new to its basket or newly tracked."""
    baskets = tracked_members.groupBy("bid").agg(
        F.expr(
            "collect_list(struct(item, is_new OR is_new_item AS is_fresh)) AS entries"
        )
    )
    return (
        baskets.selectExpr("entries", "explode(entries) AS a")
        .selectExpr("a", "explode(entries) AS b")
        .where("a.item < b.item AND (a.is_fresh OR b.is_fresh)")
        .groupBy(F.expr("a.item AS item_a"), F.expr("b.item AS item_b"))
        .agg(F.expr("count(*) AS frequency"))
    )
