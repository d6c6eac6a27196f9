"""Column functions for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column


def discounted_price(price: str | Column, discount: str | Column) -> Column:
    """Apply a fractional discount to a price. The result is exact for decimal inputs."""
    return as_column(price) * (1 - as_column(discount))


def cents(amount: str | Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero, so that sums are order-independent."""
    return F.round(as_column(amount) * 100).cast("bigint")
