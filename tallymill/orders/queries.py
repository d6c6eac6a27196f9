"""Reports on the order exports (``*_tbl``) and the typed order tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.baskets.mining import mine_itemsets
from tallymill.baskets.rules import prefix_rules
from tallymill.functions.rendering import render_list
from tallymill.operators.aggregates import deduplicate_by_key
from tallymill.operators.joins import join_pairs, project_pairs
from tallymill.operators.relational import project
from tallymill.orders import affinities, audit, delivery, revenue, supply
from tallymill.orders.customers import LAPSED_CUSTOMER_INPUTS, find_lapsed_customers
from tallymill.orders.exports import (
    CUSTOMERS,
    LINE_ITEMS,
    NATIONS,
    ORDERS,
    Export,
    load_export,
)
from tallymill.plans.scratch import scratch_path
from tallymill.plans.sizing import measure_size
from tallymill.plans.snapshot import Snapshot, create_snapshots
from tallymill.sources.line_tables import LINE_TABLE_SCHEMA
from tallymill.sources.tables import read_table


def _read_valid_rows(
    spark: SparkSession, data_dir: str, *exports: Export
) -> list[DataFrame]:
    return [
        export.parse(
            read_table(spark, data_dir, export.name, LINE_TABLE_SCHEMA)
        ).accepted
        for export in exports
    ]


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue per finished order from line items shipped in 1996, excluding January 1."""
    tables = _read_valid_rows(spark, data_dir, *revenue.ORDER_REVENUE_INPUTS)
    return revenue.order_revenue(*tables, "F", "1996-01-01", "1996-12-31")


def shipping_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of each automobile-segment order that was still unshipped on 1995-03-12."""
    return revenue.shipping_priority(
        *_read_valid_rows(spark, data_dir, *revenue.SHIPPING_PRIORITY_INPUTS)
    )


def returned_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lost to returned items per customer."""
    return revenue.returned_item_revenue(
        *_read_valid_rows(spark, data_dir, *revenue.RETURNED_ITEM_INPUTS)
    )


def customers_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose last order was in 1996."""
    return find_lapsed_customers(
        *_read_valid_rows(spark, data_dir, *LAPSED_CUSTOMER_INPUTS), year=1996
    )


def late_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each supplier was the only late one on a finished multi-supplier order."""
    return delivery.find_late_suppliers(
        *_read_valid_rows(spark, data_dir, *delivery.LATE_SUPPLIER_INPUTS)
    )


def transit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each part was in transit."""
    return delivery.compute_transit_periods(
        *_read_valid_rows(spark, data_dir, delivery.TRANSIT_INPUT)
    )


def loaded_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line-item export into a typed table, and return that table."""
    output_dir = scratch_path(spark, "line-items")
    lines = read_table(spark, data_dir, "lineitem_tbl", LINE_TABLE_SCHEMA)
    return load_export(lines, f"{output_dir}/table", f"{output_dir}/quarantine").rows


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, malformed, duplicate and orphaned lines in each export."""
    exports = {
        name: read_table(spark, data_dir, name, LINE_TABLE_SCHEMA)
        for name in audit.TABLE_NAMES
    }
    return audit.audit_exports(exports, scratch_path(spark, "audit-findings"))


def customers_with_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid customer row to the name of its nation."""
    customers, nations = _read_valid_rows(spark, data_dir, CUSTOMERS, NATIONS)
    pairs = join_pairs(
        project(customers, 0, 1, 6, 3),
        measure_size(project(nations, 0, 1)),
        "nationkey",
        "nationkey",
    )
    return pairs.selectExpr("first.*", "second.name AS nation_name")


def lines_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid line item to its order's customer and date, using the earliest order for duplicate keys."""
    line_items, orders = _read_valid_rows(spark, data_dir, LINE_ITEMS, ORDERS)
    join_inputs = create_snapshots(
        line_items.select("orderkey", "linenumber", "shipdate"),
        deduplicate_by_key(
            orders.select("orderkey", "custkey", "orderdate"),
            "orderkey",
            ["orderdate", "custkey"],
        ),
    )
    pairs = join_pairs(*join_inputs, "orderkey", "orderkey")
    return project_pairs(pairs, ("second", "custkey"), "first", ("second", "orderdate"))


def revenue_under_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's revenue under discount caps from 0% to 10%."""
    return supply.compute_revenue_with_discount_caps(
        read_table(spark, data_dir, "lineitem"), [0, 2, 4, 6, 8, 10]
    )


def supply_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity supplied for each combination of nation and part."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("nation", "part", "supplier", "lineitem")
    ]
    return supply.build_supply_grid(*tables)


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an association rule for each itemset of two or three brands with at least 0.3% support across orders."""
    baskets = affinities.build_brand_baskets(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )
    rules = prefix_rules(mine_itemsets(Snapshot(baskets).df, support=0.003, max_size=3))
    return rules.select(
        render_list("antecedent").alias("antecedent"),
        "consequent",
        "frequency",
        "confidence",
    )


def returned_part_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples of parts in which each pair was returned together."""
    return affinities.find_returned_part_triangles(
        read_table(spark, data_dir, "lineitem")
    )
