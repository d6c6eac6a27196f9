"""Supplier reports on the typed ``lineitem``, ``part``, ``supplier`` and ``nation`` tables.

Both reports require a Cartesian product, so they allow cross joins regardless of the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import lookup_join, project_pairs
from tallymill.operators.products import cross_join
from tallymill.plans.sizing import measure_size
from tallymill.sources.literals import from_elements


def compute_revenue_with_discount_caps(
    line_items: DataFrame, cap_percents: Sequence[int]
) -> DataFrame:
    """Return ``l_suppkey, cap_percent, revenue, capped_lines`` with discounts limited to each cap.

    Line items are pre-aggregated by supplier and discount to keep the cross join with the caps small.
    """
    caps = from_elements(line_items.sparkSession, cap_percents, "cap_percent")
    valid_items = line_items.dropna(
        subset=["l_suppkey", "l_extendedprice", "l_discount"]
    )
    subtotals = aggregate(
        valid_items,
        ["l_suppkey", "l_discount"],
        price=F.sum("l_extendedprice"),
        n_lines=F.count("*"),
    )
    return aggregate(
        project_pairs(
            cross_join(subtotals, measure_size(caps), allow_large=True),
            "first",
            "second",
        ),
        ["l_suppkey", "cap_percent"],
        revenue=F.expr("sum(price * (1 - least(l_discount, cap_percent / 100)))"),
        capped_lines=F.expr("sum(if(l_discount > cap_percent / 100, n_lines, 0))"),
    )


def build_supply_grid(
    nations: DataFrame, parts: DataFrame, suppliers: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Return ``n_nationkey, p_partkey, n_lines, quantity`` for every nation and part, zero-filling missing pairs."""
    grid_keys = ["n_nationkey", "p_partkey"]
    supplier_nations = measure_size(
        suppliers.selectExpr("s_suppkey AS l_suppkey", "s_nationkey AS n_nationkey")
    )
    items_with_nation = lookup_join(
        line_items.withColumnRenamed("l_partkey", "p_partkey"),
        supplier_nations,
        "l_suppkey",
    )
    supply_totals = aggregate(
        items_with_nation, grid_keys, n_lines=F.count("*"), quantity=F.sum("l_quantity")
    )
    grid = cross_join(
        measure_size(nations.select("n_nationkey")),
        parts.select("p_partkey"),
        allow_large=True,
    )
    return (
        project_pairs(grid, "first", "second")
        .join(supply_totals, grid_keys, "left")
        .selectExpr(
            *grid_keys,
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(quantity, 0) AS quantity",
        )
    )
