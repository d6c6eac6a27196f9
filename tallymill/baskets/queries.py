"""Queries over the ``basket_items`` and ``candidate_sets`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.baskets import (
    containment,
    drill_down,
    grouping,
    mining,
    neighbours,
    report,
    rules,
)
from tallymill.baskets.candidates import join_candidates, prune_candidates
from tallymill.baskets.missing_item import MissingItemModel
from tallymill.baskets.segments import SegmentModel
from tallymill.functions.itemsets import last_item, prefix
from tallymill.functions.rendering import render_list
from tallymill.plans.scratch import scratch_path
from tallymill.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_items", grouping.BASKET_ITEMS_SCHEMA)


def _read_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_sets", "set_id bigint, item bigint")


def _with_itemset_text(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumns(
        {"itemset": render_list("items"), "set_size": F.size("items")}
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets with at least 5% support. Single-item frequencies include duplicate rows."""
    return report.itemset_report(
        mining.mine_itemsets(_items(spark, data_dir), count_repeated_items=True)
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence of the rule ``prefix -> largest item`` for each itemset with at least 5% support."""
    return report.rule_report(
        mining.mine_itemsets(_items(spark, data_dir), count_repeated_items=True)
    )


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one item list per basket."""
    return grouping.list_baskets(_items(spark, data_dir))


def largest_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest basket and the total number of baskets."""
    return grouping.largest_basket(_items(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose row count is at least 5% of the number of baskets."""
    return grouping.frequent_items(_items(spark, data_dir), support=0.05)


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate 3-itemsets generated from pairs with at least 1% support."""
    pairs = mining.mine_itemsets(
        _items(spark, data_dir), support=0.01, max_size=2
    ).df.where("size(items) = 2")
    return _with_itemset_text(join_candidates(pairs)).select(
        "itemset",
        render_list(prefix("items")).alias("prefix"),
        last_item("items").alias("last_item"),
    )


def pruned_quadruples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate 4-itemsets whose 3-item subsets all have at least 1% support."""
    triples = mining.mine_itemsets(
        _items(spark, data_dir), support=0.01, max_size=3
    ).df.where("size(items) = 3")
    return _with_itemset_text(
        prune_candidates(join_candidates(triples), triples)
    ).select("itemset", "frequency_bound")


def candidate_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each candidate set and flag the sets with at least 5% support."""
    counts = containment.support_of_sets(
        _items(spark, data_dir), _read_candidate_sets(spark, data_dir)
    )
    return _with_itemset_text(counts).select(
        "set_id", "itemset", "frequency", "is_frequent"
    )


def contained_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each basket to every candidate set it contains."""
    return containment.containment_join(
        _items(spark, data_dir), _read_candidate_sets(spark, data_dir)
    )


def low_support_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of up to three items with at least 0.3% support."""
    itemsets = mining.mine_itemsets(_items(spark, data_dir), support=0.003, max_size=3)
    return _with_itemset_text(itemsets.df).selectExpr(
        "itemset",
        "set_size",
        "frequency",
        f"frequency / {itemsets.n_baskets} AS support",
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed itemsets with at least 1% support, flagging the maximal ones."""
    closed = mining.closed_itemsets(
        mining.mine_itemsets(_items(spark, data_dir), support=0.01)
    )
    return _with_itemset_text(closed).select(
        "itemset", "set_size", "frequency", "is_maximal"
    )


def estimated_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets with an estimated support of at least 5%, accurate to within one percentage point."""
    estimates = mining.estimate_itemsets(
        _items(spark, data_dir), support=0.05, error=0.01
    )
    return _with_itemset_text(estimates).select(
        "itemset", "set_size", "estimated_support"
    )


def confident_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with at least 1% support and 50% confidence, including their lift."""
    rules_df = rules.single_item_rules(
        mining.mine_itemsets(_items(spark, data_dir), support=0.01), 0.5
    )
    return rules_df.withColumn("antecedent", render_list("antecedent"))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three items per basket using rules with at least 5% support."""
    items = _items(spark, data_dir)
    return rules.recommend(items, mining.mine_itemsets(items, support=0.05))


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar items of every item."""
    return neighbours.item_neighbours(_items(spark, data_dir))


def hidden_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the baskets and predict a hidden item for each held-out basket."""
    items = _items(spark, data_dir)
    is_held_out = F.col("bid") % 5 == 0
    model = MissingItemModel.fit(
        items.where(~is_held_out), scratch_path(spark, "missing-item-model")
    )
    return model.evaluate(items.where(is_held_out)).cases.withColumn(
        "suggestions", render_list("suggestions")
    )


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with eight segments, then assign each basket to a segment."""
    items = _items(spark, data_dir)
    model = SegmentModel.fit(items)
    model.save(spark, scratch_path(spark, "segments"))
    return model.assign(items)


def bought_with_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other items in baskets that contain all of the three most common items."""
    items = _items(spark, data_dir)
    return drill_down.drill_down(items, drill_down.most_common_items(items, 3))
