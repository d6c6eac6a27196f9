"""Clickstream analysis per host: sessionization and page transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import time_slot
from tallymill.operators.joins import lookup_join
from tallymill.operators.sorted_groups import with_previous_row
from tallymill.plans.snapshot import Snapshot

SESSION_GAP_SECONDS = 1800


def aggregate_bursts(
    requests: DataFrame, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate requests into ``host, started_at, ended_at, requests`` per tumbling window of ``gap_seconds``.

    A window is too short to contain a session gap, so each burst belongs to exactly one session.
    This limits skew by reducing every host to one row per window before sorting.
    """
    return (
        requests.groupBy("host", time_slot("requested_at", gap_seconds).alias("_slot"))
        .agg(
            F.expr("min(requested_at) AS started_at"),
            F.expr("max(requested_at) AS ended_at"),
            F.expr("count(*) AS requests"),
            *aggregates,
        )
        .drop("_slot")
    )


def group_into_sessions(intervals: DataFrame, gap_seconds: int) -> GroupedData:
    """Group each host's intervals (``started_at, ended_at``) that overlap or are at most ``gap_seconds`` apart."""
    host_window = Window.partitionBy("host").orderBy("started_at", "ended_at")
    max_previous_end = F.max(F.unix_seconds("ended_at")).over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_is_new", F.unix_seconds("started_at") - max_previous_end > gap_seconds
    )
    return flagged.withColumn(
        "_session", F.count_if("_is_new").over(host_window)
    ).groupBy("host", "_session")


def sessionize(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each host's requests into sessions at inactivity gaps longer than ``gap_seconds``.

    Returns ``host, started_at, ended_at, requests, n_bytes, entry_url, exit_url``. Timestamp ties
    are broken by ``line_id``.
    """
    bursts = aggregate_bursts(
        requests,
        gap_seconds,
        F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
        F.expr("min_by(url, struct(requested_at, line_id)) AS entry_url"),
        F.expr("max_by(url, struct(requested_at, line_id)) AS exit_url"),
    )
    sessions = group_into_sessions(bursts, gap_seconds).agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(requests) AS requests"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min_by(entry_url, started_at) AS entry_url"),
        F.expr("max_by(exit_url, ended_at) AS exit_url"),
    )
    return sessions.drop("_session")


def count_transitions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute ``from_url, to_url, transitions, probability`` over consecutive requests within ``gap_seconds``."""
    page_views = Snapshot(
        requests.select("host", "requested_at", "line_id", "url")
    ).df.where("url IS NOT NULL")
    lagged_views = with_previous_row(
        page_views, "host", ["requested_at", "line_id"], ["url", "requested_at"]
    )
    counts = Snapshot(
        lagged_views.where(
            f"unix_seconds(requested_at) - unix_seconds(previous.requested_at) <= {gap_seconds}"
        )
        .groupBy(F.expr("previous.url AS from_url"), F.expr("url AS to_url"))
        .agg(F.expr("count(*) AS transitions"))
    ).df
    outgoing_totals = counts.groupBy("from_url").agg(
        F.expr("sum(transitions) AS departures")
    )
    return lookup_join(counts, outgoing_totals, "from_url").selectExpr(
        "from_url", "to_url", "transitions", "transitions / departures AS probability"
    )
