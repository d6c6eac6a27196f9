"""Group ``bid, item`` rows into baskets and compute summary statistics for sizing a mining run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.itemsets import reaches_support
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import count_duplicates
from tallymill.plans.sizing import SizedDataFrame

BASKET_ITEMS_SCHEMA = "bid bigint, item bigint"


def drop_null_rows(basket_items: DataFrame) -> DataFrame:
    """Select ``bid, item`` and drop rows where either is null. Duplicates are kept."""
    return basket_items.select("bid", "item").where(
        "bid IS NOT NULL AND item IS NOT NULL"
    )


def group_into_baskets(
    basket_items: DataFrame, items: DataFrame | SizedDataFrame
) -> DataFrame:
    """Group rows into ``bid, items``, keeping only the given items to bound the basket size.

    Baskets that contain none of the given items are dropped.
    """
    filtered = lookup_join(drop_null_rows(basket_items), items, "item", "left_semi")
    return filtered.groupBy("bid").agg(F.expr("sort_array(collect_set(item)) AS items"))


def list_baskets(basket_items: DataFrame) -> DataFrame:
    """Return ``bid, item_list, n_rows, n_items``, where ``item_list`` includes duplicates, e.g. "[3, 3, 12]".

    Duplicates are pre-aggregated into counts, so a basket's reducer receives one row per distinct item.
    """
    item_counts = count_duplicates(drop_null_rows(basket_items)).groupBy("bid")
    item_counts = item_counts.agg(
        F.expr("sort_array(collect_list(struct(item, repeats))) AS runs"),
        F.expr("sum(repeats) AS n_rows"),
        F.expr("count(*) AS n_items"),
    )
    format_sql = "transform(runs, run -> string(run.item) || repeat(', ' || run.item, int(run.repeats) - 1))"
    return item_counts.selectExpr(
        "bid",
        f"'[' || array_join({format_sql}, ', ') || ']' AS item_list",
        "n_rows",
        "n_items",
    )


def largest_basket(basket_items: DataFrame) -> DataFrame:
    """Return ``bid, n_rows, item_list, n_baskets`` for the basket with the most rows.

    Ties are broken by smallest ``bid``. The item list is built only for that basket.
    """
    rows = drop_null_rows(basket_items)
    sizes = rows.groupBy("bid").count()
    summary = sizes.selectExpr(
        "min_by(bid, struct(-count, bid)) AS bid", "count(*) AS n_baskets"
    )
    largest = list_baskets(rows.where(F.col("bid") == summary.select("bid").scalar()))
    return largest.select(
        "bid",
        "n_rows",
        "item_list",
        summary.select("n_baskets").scalar().alias("n_baskets"),
    )


def frequent_items(basket_items: DataFrame, support: float = 0.05) -> DataFrame:
    """Return ``item, frequency, n_baskets, support`` for items that meet the minimum ``support``.

    An item's support is its row count, including duplicates, divided by the total number of baskets.
    """
    rows = drop_null_rows(basket_items)
    counts = count_duplicates(rows).groupBy("item")
    counts = counts.agg(
        F.expr("sum(repeats) AS frequency"), F.expr("count(*) AS n_baskets")
    )
    return (
        counts.withColumn("total", rows.agg(F.count_distinct("bid")).scalar())
        .where(reaches_support("frequency", F.col("total"), support))
        .selectExpr("item", "frequency", "n_baskets", "frequency / total AS support")
    )
