"""Sequential pattern mining over the page views of sessions, allowing gaps between matched pages.

Sequences grow by one page per pass (Pei et al., 2001). For each frequent sequence, a session stores
only the end time of its earliest match and the time of its last request for the final page.
A longer sequence can be frequent only if it joins two sequences that differ only in their final page, or
repeats the final page of one (Zaki, 2001), so each pass generates candidates from the previous pass's output.

A session is never collected into one row or task: its requests for a page stay split by input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import time_slot
from tallymill.functions.itemsets import reaches_support
from tallymill.logs.parsing import parse_requests
from tallymill.logs.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_bursts,
    group_into_sessions,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import union_all
from tallymill.plans.filesystem import require_path_absent
from tallymill.plans.snapshot import Snapshot, create_snapshots
from tallymill.sources.delimited import Dialect, write_delimited
from tallymill.sources.line_tables import read_numbered_lines

SEQUENCES_SCHEMA = "urls string, n_steps int, frequency bigint, support double"
SEQUENCE_DIALECT = Dialect("\t")


def mine_sequences(
    requests: DataFrame, support: float = 0.01, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Mine page sequences of any length that occur in at least a ``support`` fraction of sessions.

    Returns ``urls, n_steps, frequency, support``. ``urls`` is newline-delimited and may repeat a URL.
    Requests without a URL are ignored, and timestamp ties are broken by ``line_id``.
    """
    if not support > 0:
        raise ValueError("support must be positive")
    blocks, n_sessions = _build_request_blocks(requests, support, gap_seconds)

    def find_frequent(matches: DataFrame) -> Snapshot:
        counts = matches.groupBy("urls").agg(F.expr("count(*) AS frequency"))
        return Snapshot(counts.where(reaches_support("frequency", n_sessions, support)))

    visits = blocks.df.groupBy("session", "url")
    visits = Snapshot(
        visits.agg(
            F.expr("min(array_min(times)) AS at"),
            F.expr("max(array_max(times)) AS last"),
        )
    )
    single_pages = visits.df.withColumn("urls", F.array("url"))
    levels = [find_frequent(single_pages)]
    frequent_visits = lookup_join(single_pages, levels[0], "urls", "left_semi")
    revisits, prefix_groups = create_snapshots(
        blocks.df.join(
            frequent_visits.where("last > at"), ["session", "url"], "left_semi"
        ),
        _group_by_prefix(frequent_visits),
    )
    while True:
        candidates = _extend_sequences(prefix_groups.df)
        levels.append(find_frequent(candidates))
        if not levels[-1].n_rows:
            break
        extensions = lookup_join(candidates, levels[-1], "urls", "left_semi").join(
            revisits.df, ["session", "url"], "left"
        )
        # A page with no revisits was requested only once, so fall back to its last request.
        next_view = F.expr(
            "coalesce(min(array_min(filter(times, time -> time > at))), last) AS at"
        )
        matches = extensions.groupBy("session", "url", "urls", "last").agg(next_view)
        prefix_groups = prefix_groups.replaced_by(Snapshot(_group_by_prefix(matches)))
    for snapshot in blocks, visits, revisits, prefix_groups:
        snapshot.discard()
    return union_all(*[level.df for level in levels]).selectExpr(
        r"array_join(urls, '\n') AS urls",
        "size(urls) AS n_steps",
        "frequency",
        f"frequency / {n_sessions} AS support",
    )


def run_page_sequences(
    spark: SparkSession, log_path: str, output: str, support: float = 0.01
) -> None:
    """Mine log files for frequent page sequences and write them as escaped, tab-separated lines.

    Timestamp ties across files are broken by file path. Fails if the output already exists.
    """
    require_path_absent(spark, output)
    requests = parse_requests(
        read_numbered_lines(spark, log_path), carry=["line_id"]
    ).accepted
    sequences = mine_sequences(requests, support)
    write_delimited(
        sequences.orderBy("n_steps", F.desc("frequency"), "urls"),
        output,
        SEQUENCE_DIALECT,
    )


def _group_by_prefix(matches: DataFrame) -> DataFrame:
    """Group each session's sequences that differ only in their final page into ``session, prefix, endings``.

    A row has at most one ending per frequent page. Groups with a single ending whose page is not
    requested again cannot be extended and are pruned.
    """
    groups = matches.groupBy(
        "session", F.expr("slice(urls, 1, size(urls) - 1) AS prefix")
    )
    groups = groups.agg(F.expr("collect_list(struct(url, at, last)) AS endings"))
    return groups.where("size(endings) > 1 OR endings[0].last > endings[0].at")


def _extend_sequences(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidates by extending each ending with every ``url`` in its group requested after its ``at``."""
    pairs = prefix_groups.withColumn("step", F.explode("endings")).withColumn(
        "next", F.explode("endings")
    )
    return pairs.where("next.last > step.at").selectExpr(
        "session",
        "concat(prefix, array(step.url, next.url)) AS urls",
        "step.at",
        "next.url",
        "next.last",
    )


def _build_request_blocks(
    requests: DataFrame, support: float, gap_seconds: int
) -> tuple[Snapshot, int]:
    """Return ``session, url, times`` rows, split by input partition, and the total number of sessions.

    Pages with too few requests to reach the minimum support are pruned, but only after sessionization.
    """
    requests_snapshot = Snapshot(
        requests.select("host", "requested_at", "line_id", "url")
    )
    page_views = requests_snapshot.df.where("url IS NOT NULL")
    slots = F.collect_list(time_slot("started_at", gap_seconds)).alias("slots")
    sessions = group_into_sessions(
        aggregate_bursts(page_views, gap_seconds), gap_seconds
    ).agg(slots)
    sessions = Snapshot(
        sessions.select(
            "host", "slots", F.monotonically_increasing_id().alias("session")
        )
    )

    candidate_urls = (
        page_views.groupBy("url")
        .count()
        .where(reaches_support("count", sessions.n_rows, support))
    )
    candidate_urls = Snapshot(candidate_urls.select("url"))
    page_views = page_views.withColumns(
        {
            "slot": time_slot("requested_at", gap_seconds),
            "block": F.spark_partition_id(),
        }
    )
    page_views = lookup_join(page_views, candidate_urls, "url", "left_semi")
    sessionized = lookup_join(
        page_views,
        sessions.df.selectExpr("host", "explode(slots) AS slot", "session"),
        ["host", "slot"],
    )
    times = F.expr(
        "collect_list(struct(unix_seconds(requested_at) AS second, line_id)) AS times"
    )
    blocks = Snapshot(
        sessionized.groupBy("session", "url", "block").agg(times).drop("block")
    )
    for snapshot in requests_snapshot, sessions, candidate_urls:
        snapshot.discard()
    return blocks, sessions.n_rows
