"""Sessionization of a log stream, where a late event may extend a session or merge two sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.logs.parsing import parse_requests
from tallymill.logs.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_bursts,
    group_into_sessions,
)
from tallymill.operators.joins import lookup_join
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.store import DELETED, TableStore, TableSpec, WriteFn
from tallymill.streaming.job import StreamingJob


class HostSessions(StreamingJob):
    """Maintain each host's sessions, including open ones, from a stream of access log lines.

    Spark's session windows cannot retract a session superseded by a late event without emitting all
    sessions in every batch. Instead, each batch is merged with its hosts' stored sessions that end no
    earlier than one session gap before its earliest event, and only the changes are written.
    """

    tables = {
        "result": TableSpec(
            "host string, started_at timestamp, ended_at timestamp, requests bigint",
            key=["host", "started_at"],
        )
    }

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds

    def sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        requests = parse_requests(lines).accepted.select("host", "requested_at")
        return {"result": self._updating(requests, self._merge)}

    def _merge(self, requests: DataFrame, store: TableStore, write: WriteFn) -> None:
        new_bursts = Snapshot(
            aggregate_bursts(requests, self.gap_seconds),
            earliest="min(unix_seconds(started_at))",
        )
        if new_bursts.n_rows:
            prefilter = f"ended_at >= timestamp_seconds({new_bursts.metrics['earliest'] - self.gap_seconds})"
            stored_sessions = lookup_join(
                store.read("result", prefilter),
                new_bursts.select("host"),
                "host",
                "left_semi",
            )
            write("result", self._changes(new_bursts.df, stored_sessions))
        new_bursts.discard()

    def _changes(self, new_bursts: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return upserts for sessions containing new bursts, and tombstones for the stored sessions they supersede."""
        intervals = new_bursts.unionByName(
            stored_sessions.withColumn("stored_start", F.col("started_at")),
            allowMissingColumns=True,
        )
        sessions = group_into_sessions(intervals, self.gap_seconds).agg(
            F.expr("min(started_at) AS start"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(requests) AS requests"),
            F.expr("collect_list(stored_start) AS stored_starts"),
            F.expr("any(stored_start IS NULL) AS has_changed"),
        )
        changes = sessions.where("has_changed").withColumn(
            "started_at", F.expr("explode(array_union(array(start), stored_starts))")
        )
        is_superseded = f"started_at != start AS {DELETED}"
        return changes.selectExpr(
            "host", "started_at", "ended_at", "requests", is_superseded
        )
