"""Association rules and rule-based item recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.baskets.candidates import explode_leave_one_out
from tallymill.baskets.containment import match_itemsets
from tallymill.baskets.grouping import group_into_baskets
from tallymill.baskets.mining import Itemsets
from tallymill.functions.itemsets import last_item, prefix
from tallymill.operators.aggregates import top_n_per_group
from tallymill.operators.joins import lookup_join
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import create_snapshots


def prefix_rules(itemsets: Itemsets) -> DataFrame:
    """Generate one rule per itemset of two or more items, with its largest item as the consequent.

    Returns ``antecedent, consequent, frequency, confidence``, where frequency is that of the full itemset.
    """
    multi_item_sets = itemsets.df.where("size(items) > 1")
    rules = multi_item_sets.select(
        prefix("items").alias("antecedent"),
        last_item("items").alias("consequent"),
        "frequency",
    )
    return _with_confidence(rules, itemsets)


def single_item_rules(itemsets: Itemsets, min_confidence: float = 0.0) -> DataFrame:
    """Generate rules like ``prefix_rules``, but with each item as the consequent, adding ``support`` and ``lift``."""
    rules = explode_leave_one_out(itemsets.df).selectExpr(
        "rest AS antecedent", "item AS consequent", "frequency"
    )
    confident_rules = _with_confidence(rules, itemsets).where(
        F.col("confidence") >= min_confidence
    )
    consequent_counts = _get_singleton_itemsets(itemsets).select(
        "item AS consequent", "frequency AS consequent_frequency"
    )
    return lookup_join(
        confident_rules, consequent_counts, "consequent", skewed_like=rules
    ).selectExpr(
        "antecedent",
        "consequent",
        "frequency",
        f"frequency / {itemsets.n_baskets} AS support",
        "confidence",
        f"confidence * {itemsets.n_baskets} / consequent_frequency AS lift",
    )


def recommend(basket_items: DataFrame, itemsets: Itemsets, top_n: int = 3) -> DataFrame:
    """Return the top-scoring items not already in each basket, as ``bid, place, item, score``.

    The score is the highest confidence among the rules whose antecedent is a subset of the basket.
    Baskets are deduplicated by their frequent items, so each distinct combination is scored once.
    """
    rules_by_antecedent = single_item_rules(itemsets).groupBy(
        F.expr("antecedent AS items")
    )
    baskets, rules_by_antecedent = create_snapshots(
        group_into_baskets(basket_items, _get_singleton_itemsets(itemsets)),
        rules_by_antecedent.agg(
            F.expr("collect_list(struct(consequent AS item, confidence)) AS offers")
        ),
    )
    distinct_baskets = (
        baskets.df.select("items").distinct().selectExpr("items AS bid", "items")
    )
    scores = (
        match_itemsets(distinct_baskets, rules_by_antecedent)
        .selectExpr("bid AS items", "inline(offers)")
        .where("NOT array_contains(items, item)")
        .groupBy("items", "item")
        .agg(F.expr("max(confidence) AS score"))
    )
    top_items = top_n_per_group(scores, "items", top_n, [F.desc("score"), "item"])
    return lookup_join(baskets.df, top_items, "items").select(
        "bid", "place", "item", "score"
    )


def _get_singleton_itemsets(itemsets: Itemsets) -> SizedDataFrame:
    return itemsets.where("size(items) = 1").select("items[0] AS item", "frequency")


def _with_confidence(rules: DataFrame, itemsets: Itemsets) -> DataFrame:
    antecedents = itemsets.select(
        "items AS antecedent", "frequency AS antecedent_frequency"
    )
    return lookup_join(rules, antecedents, "antecedent").selectExpr(
        "antecedent",
        "consequent",
        "frequency",
        "frequency / antecedent_frequency AS confidence",
    )
