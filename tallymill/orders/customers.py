"""Report on lapsed customers, who have stopped placing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import semi_join
from tallymill.orders.exports import CUSTOMERS, ORDERS, REPORT_DIALECT, read_exports
from tallymill.sources.delimited import write_delimited
from tallymill.sources.quarantine import run_on_accepted

LAPSED_CUSTOMER_INPUTS = (
    CUSTOMERS.only(["custkey", "name", "acctbal", "mktsegment"]),
    ORDERS.only(["custkey", "orderdate"]),
)


def find_lapsed_customers(
    customers: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return ``custkey, customer_name, acctbal, mktsegment`` for each customer row whose last order was in ``year``."""
    last_orders = orders.groupBy(F.col("custkey").alias("buyer")).agg(
        F.expr("max(orderdate) AS last_day")
    )
    lapsed_customers = semi_join(
        customers, last_orders.where(F.year("last_day") == year), "custkey", "buyer"
    )
    return lapsed_customers.selectExpr(
        "custkey", "name AS customer_name", "double(acctbal) AS acctbal", "mktsegment"
    )


def run_lapsed_customers(
    spark: SparkSession, customers_path: str, orders_path: str, year: int, output: str
) -> int:
    """Write the customers whose last order was in ``year`` as pipe-delimited text.

    Fails if the output already exists. Returns the number of lines quarantined in ``OUTPUT_rejected``.
    """

    def write_report(*tables: DataFrame) -> None:
        write_delimited(find_lapsed_customers(*tables, year), output, REPORT_DIALECT)

    paths = customers_path, orders_path
    inputs = read_exports(
        spark, LAPSED_CUSTOMER_INPUTS, paths, {ORDERS.name: F.year("orderdate") >= year}
    )
    return run_on_accepted(write_report, inputs, output, overwrite=False)
