"""Load raw access logs into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import utc_day
from tallymill.logs.parsing import parse_requests
from tallymill.plans.concurrency import run_together
from tallymill.sources.quarantine import JobResult, write_quarantine
from tallymill.sources.tables import write_table


def load_requests(lines: DataFrame, table_path: str, quarantine_path: str) -> JobResult:
    """Write valid requests to a table partitioned by UTC ``day``, and quarantine malformed lines.

    ``lines`` must have ``line_id`` and ``line``; quarantined rows keep all input columns. Late-arriving
    lines are partitioned by their event time. Logs are already roughly sorted by time, so no shuffle
    is needed. Both outputs are overwritten.
    """
    parsed = parse_requests(lines, carry=["line_id"])
    requests = parsed.accepted.withColumn("day", utc_day("requested_at"))
    table, n_rejected = run_together(
        lines.sparkSession,
        lambda: write_table(requests, table_path, partition_by=["day"], overwrite=True),
        lambda: write_quarantine(parsed.rejected, quarantine_path, overwrite=True),
    )
    return JobResult(table, n_rejected)
