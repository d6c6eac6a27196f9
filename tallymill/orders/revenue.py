"""Revenue reports built from the order exports.

Exports may contain duplicate keys, in which case every matching combination of rows counts. To avoid
the join fan-out, each side is pre-aggregated per key and the aggregates are multiplied. Monetary
values are summed as decimals, so results do not depend on row order.

The ``run_`` functions read files, quarantine invalid lines in ``OUTPUT_rejected`` and return the
rejected count. Only valid lines that pass the report's filters are staged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import in_date_range, require_date
from tallymill.functions.money import discounted_price
from tallymill.operators.joins import lookup_join, shuffle_lookup_join
from tallymill.operators.relational import count_duplicates
from tallymill.orders.exports import (
    CUSTOMERS,
    LINE_ITEMS,
    NATIONS,
    ORDERS,
    REPORT_DIALECT,
    read_exports,
)
from tallymill.plans.sizing import measure_size
from tallymill.sources.delimited import write_delimited
from tallymill.sources.quarantine import run_on_accepted
from tallymill.sources.text import write_records

# Fields read by each report. Other fields are not validated, so bad values in them do not reject a line.
ORDER_REVENUE_INPUTS = (
    ORDERS.only("101000000"),  # orderkey, orderstatus
    LINE_ITEMS.only("1000010000100000"),  # orderkey, extendedprice, shipdate
)
SHIPPING_PRIORITY_INPUTS = (
    CUSTOMERS.only(["custkey", "mktsegment"]),
    ORDERS.only(["orderkey", "custkey", "orderdate", "shippriority"]),
    LINE_ITEMS.only(["orderkey", "extendedprice", "discount", "shipdate"]),
)
RETURNED_ITEM_INPUTS = (
    CUSTOMERS.only(["custkey", "name", "address", "nationkey", "acctbal"]),
    ORDERS.only(["orderkey", "custkey", "orderdate"]),
    LINE_ITEMS.only(["orderkey", "extendedprice", "discount", "returnflag"]),
    NATIONS.only(["nationkey", "name"]),
)


def order_revenue(
    orders: DataFrame,
    line_items: DataFrame,
    status: str,
    shipped_after: str | date,
    shipped_through: str | date,
) -> DataFrame:
    """Return ``orderkey, revenue`` before discounts, filtered by order status and ship date range."""
    filters = _shipped_order_filters(status, shipped_after, shipped_through)
    order_counts = count_duplicates(
        orders.where(filters[ORDERS.name]).select("orderkey")
    )
    totals = order_counts.join(
        _sum_per_order(
            line_items.where(filters[LINE_ITEMS.name]), F.col("extendedprice")
        ),
        "orderkey",
    )
    return totals.selectExpr("orderkey", "double(amount * repeats) AS revenue")


def shipping_priority(
    customers: DataFrame,
    orders: DataFrame,
    line_items: DataFrame,
    segment: str = "AUTOMOBILE",
    day: str | date = "1995-03-12",
) -> DataFrame:
    """Return ``orderkey, revenue, orderdate, shippriority`` for a segment's unshipped orders as of ``day``."""
    filters = _unshipped_order_filters(segment, day)
    unshipped_totals = _sum_per_order(
        line_items.where(filters[LINE_ITEMS.name]),
        discounted_price("extendedprice", "discount"),
    )
    customer_counts = count_duplicates(
        customers.where(filters[CUSTOMERS.name]).select("custkey")
    )
    prior_orders = orders.where(filters[ORDERS.name])
    unshipped_orders = shuffle_lookup_join(
        shuffle_lookup_join(prior_orders, unshipped_totals, "orderkey"),
        customer_counts,
        "custkey",
        skewed_like=prior_orders,
    )
    return (
        unshipped_orders.groupBy("orderkey", "orderdate", "shippriority")
        .agg(F.expr("double(sum(amount * repeats)) AS revenue"))
        .select("orderkey", "revenue", "orderdate", "shippriority")
    )


def returned_item_revenue(
    customers: DataFrame,
    orders: DataFrame,
    line_items: DataFrame,
    nations: DataFrame,
    ordered_after: str | date = "1990-12-31",
) -> DataFrame:
    """Compute revenue lost to returns as ``custkey, customer_name, address, nation_name, acctbal, revenue``."""
    filters = _returned_item_filters(ordered_after)
    returned_totals = _sum_per_order(
        line_items.where(filters[LINE_ITEMS.name]),
        discounted_price("extendedprice", "discount"),
    )
    orders_with_returns = shuffle_lookup_join(
        orders.where(filters[ORDERS.name]), returned_totals, "orderkey"
    )
    lost_revenue = orders_with_returns.groupBy("custkey").agg(
        F.expr("double(sum(amount)) AS revenue")
    )
    nation_names = measure_size(nations.selectExpr("nationkey", "name AS nation_name"))
    return lookup_join(
        shuffle_lookup_join(customers, lost_revenue, "custkey"),
        nation_names,
        "nationkey",
        skewed_like=customers,
    ).selectExpr(
        "custkey",
        "name AS customer_name",
        "address",
        "nation_name",
        "double(acctbal) AS acctbal",
        "revenue",
    )


def run_order_revenue(
    spark: SparkSession,
    orders_path: str,
    line_items_path: str,
    status: str,
    shipped_after: str,
    shipped_through: str,
    output: str,
) -> int:
    """Sum line item prices per order and write ``(orderkey,revenue)`` lines.

    Fails if the output already exists.
    """
    if not all([orders_path, line_items_path, status, output]):
        raise ValueError(
            "Both input paths, the status and the output path are required."
        )
    after = require_date(shipped_after)
    through = require_date(shipped_through)

    def write_report(*tables: DataFrame) -> None:
        write_records(
            order_revenue(*tables, status, after, through), output, separator=","
        )

    inputs = read_exports(
        spark,
        ORDER_REVENUE_INPUTS,
        [orders_path, line_items_path],
        _shipped_order_filters(status, after, through),
    )
    return run_on_accepted(write_report, inputs, output, overwrite=False)


def run_shipping_priority(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    line_items_path: str,
    output: str,
    segment: str = "AUTOMOBILE",
    day: str = "1995-03-12",
) -> int:
    """Write a segment's unshipped revenue per order as pipe-separated lines.

    Overwrites any existing output.
    """
    cutoff = require_date(day)

    def write_report(*tables: DataFrame) -> None:
        write_delimited(
            shipping_priority(*tables, segment, cutoff),
            output,
            REPORT_DIALECT,
            overwrite=True,
        )

    paths = customers_path, orders_path, line_items_path
    inputs = read_exports(
        spark,
        SHIPPING_PRIORITY_INPUTS,
        paths,
        _unshipped_order_filters(segment, cutoff),
    )
    return run_on_accepted(write_report, inputs, output, overwrite=True)


def run_returned_item_revenue(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    line_items_path: str,
    nations_path: str,
    output: str,
    ordered_after: str = "1990-12-31",
) -> int:
    """Write each customer's revenue lost to returns as pipe-separated lines.

    Overwrites any existing output.
    """
    cutoff = require_date(ordered_after)

    def write_report(*tables: DataFrame) -> None:
        write_delimited(
            returned_item_revenue(*tables, cutoff),
            output,
            REPORT_DIALECT,
            overwrite=True,
        )

    paths = customers_path, orders_path, line_items_path, nations_path
    inputs = read_exports(
        spark, RETURNED_ITEM_INPUTS, paths, _returned_item_filters(cutoff)
    )
    return run_on_accepted(write_report, inputs, output, overwrite=True)


def _shipped_order_filters(
    status: str, after: str | date, through: str | date
) -> dict[str, Column]:
    return {
        ORDERS.name: F.col("orderstatus") == status,
        LINE_ITEMS.name: in_date_range("shipdate", after, through),
    }


def _unshipped_order_filters(segment: str, day: str | date) -> dict[str, Column]:
    return {
        CUSTOMERS.name: F.col("mktsegment") == segment,
        ORDERS.name: F.col("orderdate") < require_date(day),
        LINE_ITEMS.name: F.col("shipdate") > require_date(day),
    }


def _returned_item_filters(after: str | date) -> dict[str, Column]:
    return {
        ORDERS.name: F.col("orderdate") > require_date(after),
        LINE_ITEMS.name: F.col("returnflag") == "R",
    }


def _sum_per_order(line_items: DataFrame, amount: Column) -> DataFrame:
    return line_items.groupBy("orderkey").agg(F.sum(amount).alias("amount"))
