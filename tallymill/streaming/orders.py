"""Revenue per order, computed from separate order and line item streams that may arrive out of order."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import in_date_range
from tallymill.orders.revenue import ORDER_REVENUE_INPUTS
from tallymill.sources.quarantine import union_rejected
from tallymill.sources.store import TableSpec
from tallymill.streaming.job import StreamingJob

logger = logging.getLogger(__name__)


class OrderRevenue(StreamingJob):
    """Compute ``orderkey, pairs, revenue`` for orders with a given status and line items shipped in a date range.

    A stream-stream join would keep every row in state indefinitely. Instead, both streams are unioned
    into one aggregation that keeps three values per order, from which the join's totals are derived.
    """

    tables = {
        "result": TableSpec(
            "orderkey bigint, pairs bigint, revenue double", key=["orderkey"]
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        status: str,
        shipped_after: str | date,
        shipped_through: str | date,
    ) -> None:
        super().__init__(spark, path)
        self._has_status = F.col("orderstatus") == status
        self._is_shipped = in_date_range("shipdate", shipped_after, shipped_through)

    def sinks(
        self, order_lines: DataFrame, item_lines: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        inputs = {
            source.name: source.parse(lines)
            for source, lines in zip(ORDER_REVENUE_INPUTS, (order_lines, item_lines))
        }
        orders, line_items = inputs.values()
        events = orders.accepted.where(self._has_status).unionByName(
            line_items.accepted.where(self._is_shipped), allowMissingColumns=True
        )
        totals = events.groupBy("orderkey").agg(
            F.expr("count(orderstatus) * count(extendedprice) AS pairs"),
            F.expr("double(count(orderstatus) * sum(extendedprice)) AS revenue"),
        )
        rejected_df = union_rejected(inputs).observe(
            "rejected", F.expr("count(*) AS n_lines")
        )
        return {
            "result": self._upserting(totals.where("pairs > 0")),
            "rejected": self._appending(rejected_df, "rejected"),
        }

    def catch_up(self, *streams: DataFrame) -> int:
        """Process all available data, then log and return the number of newly quarantined lines."""
        n_rejected_before = self.rejected().count()
        super().catch_up(*streams)
        n_newly_rejected = self.rejected().count() - n_rejected_before
        logger.info(
            "%d rejected lines were added to %s/rejected", n_newly_rejected, self.path
        )
        return n_newly_rejected

    def rejected(self) -> DataFrame:
        """Return all lines quarantined so far. Query progress reports each batch's count under "rejected"."""
        return self._appended(
            "rejected", "input string, file string, line string, reason string"
        )
