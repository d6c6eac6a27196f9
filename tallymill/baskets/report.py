"""Mining job that writes frequent itemset and association rule reports from point-of-sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.baskets.grouping import BASKET_ITEMS_SCHEMA
from tallymill.baskets.mining import Itemsets, mine_itemsets
from tallymill.baskets.rules import prefix_rules
from tallymill.functions.itemsets import prefix
from tallymill.functions.rendering import render_list
from tallymill.plans.concurrency import run_together
from tallymill.sources.delimited import Dialect, read_delimited
from tallymill.sources.text import write_formatted

POS_DIALECT = Dialect("\t", escaped=False, null_text="")

# Line templates for the two reports, and the placeholder for an empty prefix.
ITEMSET_LINE = "%s from  k-1 list %s with frequence %s"
RULE_LINE = "%s -> %s with confidence %s"
EMPTY_PREFIX = "$"


def itemset_report(itemsets: Itemsets) -> DataFrame:
    """Return ``itemset, prefix, set_size, frequency``, with the itemset and prefix formatted as strings."""
    return itemsets.df.select(
        render_list("items").alias("itemset"),
        F.when(F.size("items") > 1, render_list(prefix("items")))
        .otherwise(EMPTY_PREFIX)
        .alias("prefix"),
        F.expr("size(items) AS set_size"),
        "frequency",
    )


def rule_report(itemsets: Itemsets) -> DataFrame:
    """Return ``antecedent, consequent, set_size, confidence``, with one rule per itemset of two or more items."""
    return prefix_rules(itemsets).select(
        render_list("antecedent").alias("antecedent"),
        "consequent",
        F.expr("size(antecedent) + 1 AS set_size"),
        "confidence",
    )


def run_mining(
    spark: SparkSession,
    data_path: str,
    output: str,
    threshold: float = 0.05,
    max_size: int | None = None,
) -> Itemsets:
    """Mine tab-separated ``bid, item`` files and write the reports ``OUTPUT.txt`` and ``OUTPUT_assoc.txt``.

    Each report is a directory of part files sorted by ascending itemset size, and overwrites any
    existing output. Single-item frequencies include duplicate rows. Empty fields are read as null;
    any other line that is not two integers raises BadLineError.
    """
    records = (
        read_delimited(spark, data_path, BASKET_ITEMS_SCHEMA, POS_DIALECT)
        .staged()
        .strict()
    )
    itemsets = mine_itemsets(records, threshold, max_size, count_repeated_items=True)

    def write_report(report: DataFrame, template: str, path: str) -> None:
        columns = report.drop("set_size").columns
        write_formatted(
            report.orderBy("set_size", *columns),
            template,
            columns,
            path,
            overwrite=True,
        )

    run_together(
        spark,
        lambda: write_report(itemset_report(itemsets), ITEMSET_LINE, f"{output}.txt"),
        lambda: write_report(rule_report(itemsets), RULE_LINE, f"{output}_assoc.txt"),
    )
    return itemsets
