"""Column functions for itemsets, represented as arrays of distinct items in ascending order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column


def prefix(items: str | Column) -> Column:
    """Return the itemset without its last (largest) item."""
    return F.slice(items, 1, F.size(items) - 1)


def last_item(items: str | Column) -> Column:
    """Return the last (largest) item of the itemset."""
    return F.element_at(items, -1)


def is_subset(items: str | Column, superset: str | Column) -> Column:
    """Check whether every element of ``items`` is in ``superset``."""
    return F.size(F.array_except(items, superset)) == 0


def reaches_support(
    frequency: str | Column, n_baskets: int | Column, min_support: float
) -> Column:
    """Check whether a frequency is at least ``n_baskets * min_support``.

    The threshold is an unrounded double: 100 baskets at 0.07 give 7.000000000000001, so 7 does not qualify.
    """
    return as_column(frequency) >= n_baskets * float(min_support)
