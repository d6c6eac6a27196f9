"""Delivery reports: late suppliers and part transit periods."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.callbacks.records import Record
from tallymill.callbacks.reducing import reduce_groups
from tallymill.operators.joins import shuffle_lookup_join
from tallymill.orders.exports import LINE_ITEMS, ORDERS, REPORT_DIALECT, read_exports
from tallymill.sources.delimited import write_delimited
from tallymill.sources.quarantine import run_on_accepted

FINISHED_STATUS = "F"

LATE_SUPPLIER_INPUTS = (
    ORDERS.only(["orderkey", "orderstatus"]),
    LINE_ITEMS.only(["orderkey", "suppkey", "commitdate", "receiptdate"]),
)
TRANSIT_INPUT = LINE_ITEMS.only(["partkey", "shipdate", "receiptdate"])


def find_late_suppliers(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return ``suppkey, shared_orders, late_orders, sole_late_orders`` for finished multi-supplier orders.

    A supplier is late on an order if any of its line items was received after the commit date. Suppliers
    are compared with per-order counts instead of self-joined, so a very large order causes no row explosion.
    """
    order_suppliers = line_items.groupBy("orderkey", "suppkey").agg(
        F.expr("any(receiptdate > commitdate) AS is_late")
    )
    finished_orders = (
        orders.where(F.col("orderstatus") == FINISHED_STATUS)
        .select("orderkey")
        .distinct()
    )
    multi_supplier_orders = (
        order_suppliers.groupBy("orderkey")
        .agg(F.expr("count(*) AS n_suppliers"), F.expr("count_if(is_late) AS n_late"))
        .where("n_suppliers > 1")
        .join(finished_orders, "orderkey")
    )
    return (
        shuffle_lookup_join(
            order_suppliers, multi_supplier_orders, "orderkey", skewed_like=line_items
        )
        .groupBy("suppkey")
        .agg(
            F.expr("count(*) AS shared_orders"),
            F.expr("count_if(is_late) AS late_orders"),
            F.expr("count_if(is_late AND n_late = 1) AS sole_late_orders"),
        )
    )


def run_late_suppliers(
    spark: SparkSession, orders_path: str, line_items_path: str, output: str
) -> int:
    """Write how often each supplier was the only late one on a multi-supplier order, as pipe-delimited text.

    Fails if the output already exists. Returns the number of lines quarantined in ``OUTPUT_rejected``.
    """

    def write_report(*tables: DataFrame) -> None:
        write_delimited(find_late_suppliers(*tables), output, REPORT_DIALECT)

    paths = orders_path, line_items_path
    inputs = read_exports(
        spark,
        LATE_SUPPLIER_INPUTS,
        paths,
        {ORDERS.name: F.col("orderstatus") == FINISHED_STATUS},
    )
    return run_on_accepted(write_report, inputs, output, overwrite=False)


def compute_transit_periods(
    line_items: DataFrame, *, combinable: bool = True
) -> DataFrame:
    """Return ``partkey, first_day, last_day, n_lines`` for each period in which a part was in transit.

    Shipments that overlap by at least one day are merged into one period. Line items received before
    their ship date are excluded.
    """
    shipments = line_items.where("shipdate <= receiptdate")
    periods = shipments.selectExpr(
        "partkey", "shipdate AS first_day", "receiptdate AS last_day", "1L AS n_lines"
    )
    return reduce_groups(
        periods,
        "partkey",
        _merge_overlapping_periods,
        periods.schema,
        "first_day",
        combinable=combinable,
    )


def _merge_overlapping_periods(earliest_first: Iterator[Record]) -> Iterator[Record]:
    partkey, first_day, last_day, n_lines = next(earliest_first)
    for period in earliest_first:
        if period.first_day > last_day:
            yield partkey, first_day, last_day, n_lines
            first_day, n_lines = period.first_day, 0
        last_day = max(last_day, period.last_day)
        n_lines = n_lines + period.n_lines
    yield partkey, first_day, last_day, n_lines
