"""Drill-down analysis of the items that co-occur with a given set of items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.baskets.grouping import drop_null_rows
from tallymill.functions.itemsets import is_subset
from tallymill.operators.joins import lookup_join
from tallymill.plans.snapshot import Snapshot


def most_common_items(basket_items: DataFrame, count: int) -> list:
    """Return the top ``count`` items by number of baskets, breaking ties by ascending item."""
    counts = drop_null_rows(basket_items).distinct().groupBy("item").count()
    return [row.item for row in counts.orderBy(F.desc("count"), "item").take(count)]


def drill_down(basket_items: DataFrame, antecedent: Sequence) -> DataFrame:
    """Return ``item, together, frequency, confidence, lift`` for other items in baskets containing ``antecedent``.

    No support threshold is applied, so rare items are included. An empty antecedent matches every
    basket. Only antecedent items are collected per basket, so rows stay small even for very large baskets.
    """
    rows = drop_null_rows(basket_items)
    antecedent_array = F.lit(list(antecedent)).cast(
        f"array<{dict(rows.dtypes)['item']}>"
    )
    in_antecedent = F.array_contains(antecedent_array, F.col("item"))
    flagged = rows.groupBy("bid").agg(
        is_subset(
            antecedent_array, F.collect_set(F.when(in_antecedent, F.col("item")))
        ).alias("matches")
    )
    baskets = Snapshot(flagged, n_matching="count_if(matches)")
    other_items = lookup_join(
        rows.where(~in_antecedent).distinct(),
        baskets.where("matches"),
        "bid",
        "left",
        skewed_like=rows,
    )
    return (
        other_items.groupBy("item")
        .agg(F.expr("count(matches) AS together"), F.expr("count(*) AS frequency"))
        .where("together > 0")
        .withColumn("confidence", F.col("together") / baskets.metrics["n_matching"])
        .withColumn("lift", F.col("confidence") * baskets.n_rows / F.col("frequency"))
    )
