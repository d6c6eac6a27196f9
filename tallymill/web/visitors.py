"""Per-visitor metrics. Visitors are identified by source IP address."""

from __future__ import annotations

import re
from collections.abc import Sequence
from ipaddress import IPv4Network
from socket import inet_aton

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.mapping import filter_records
from tallymill.callbacks.records import Record
from tallymill.callbacks.reducing import reduce_by_key
from tallymill.functions.money import cents
from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import join_pairs, lookup_join
from tallymill.operators.ordering import top_n
from tallymill.operators.relational import count_duplicates
from tallymill.operators.sorted_groups import with_running_sums
from tallymill.plans.snapshot import Snapshot
from tallymill.web.schemas import filter_valid_visits, visit_date_starts_with_year

_IPV4 = re.compile(r"\.".join(["(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"] * 4))

# HyperLogLog sketches with 2**13 registers: at most about 4 kB each, with a standard error of 1.2%.
_SKETCH_PRECISION = 13


def build_visitor_histories(visits: DataFrame) -> DataFrame:
    """Number each visitor's visits by day, then descending duration, and add a running total of duration."""
    valid_visits = filter_valid_visits(visits, "source_ip").select(
        "source_ip", "visit_day", "duration_s", "url"
    )
    order = ["visit_day", F.desc_nulls_last("duration_s"), F.asc_nulls_last("url")]
    histories = with_running_sums(
        valid_visits,
        "source_ip",
        order,
        visit_no=F.lit(1),
        running_duration=F.col("duration_s"),
    )
    return histories.select(
        "source_ip", "visit_no", "visit_day", "duration_s", "url", "running_duration"
    )


def get_top_visitors(
    visits: DataFrame, ranks: DataFrame, year: int, n: int = 100
) -> DataFrame:
    """Return the top ``n`` visitors by revenue in a year, with the mean rank of the pages they visited.

    The top visitors are selected first, so that only their visits are joined to the ranks.
    """
    visits_in_year = filter_valid_visits(
        visits.where(visit_date_starts_with_year(year)), "source_ip"
    )
    revenue = F.coalesce(F.sum(cents("ad_revenue")), F.lit(0))
    visitor_totals = aggregate(
        visits_in_year, "source_ip", visits=F.count("*"), revenue_cents=revenue
    )
    top_visitors = Snapshot(
        top_n(visitor_totals, n, [F.desc("revenue_cents"), "source_ip"])
    )

    columns = ["place", "source_ip", "visits", "revenue_cents"]
    visit_counts = count_duplicates(
        lookup_join(visits_in_year, top_visitors, "source_ip").select(*columns, "url")
    )
    max_ranks = aggregate(ranks, "url", page_rank=F.max("page_rank"))
    mean_rank = F.expr(
        "sum(double(page_rank) * repeats) / sum(repeats) FILTER (WHERE page_rank IS NOT NULL)"
    )
    return aggregate(
        visit_counts.join(max_ranks, "url", "left"), columns, mean_rank=mean_rank
    )


def find_return_visits(visits: DataFrame) -> DataFrame:
    """Return ``source_ip, url, visit_year, visits, next_year_visits`` for pages a visitor revisited the following year."""
    group_keys = ["source_ip", "url", F.year("visit_day").alias("visit_year")]
    yearly_counts = Snapshot(
        aggregate(
            filter_valid_visits(visits, "source_ip", "url"),
            group_keys,
            visits=F.count("*"),
        )
    )
    pairs = join_pairs(
        yearly_counts,
        yearly_counts,
        ["source_ip", "url", F.col("visit_year") + 1],
        ["source_ip", "url", "visit_year"],
    )
    return pairs.selectExpr("first.*", "second.visits AS next_year_visits")


def filter_by_cidr_blocks(visits: DataFrame, cidr_blocks: Sequence[str]) -> DataFrame:
    """The visits from IPv4 blocks such as "10.16.0.0/12". Other kinds of address never match."""
    ip_ranges = [
        (network[0].packed, network[-1].packed)
        for network in map(IPv4Network, cidr_blocks)
    ]

    def is_in_any_block(source_ip: str | None) -> bool:
        if source_ip is None or not _IPV4.fullmatch(source_ip):
            return False
        address = inet_aton(source_ip)
        return any(start <= address <= end for start, end in ip_ranges)

    return filter_records(visits, is_in_any_block, "source_ip")


def combine_activity(a: Record, b: Record) -> Record:
    """Merge two activity records for the same visitor."""
    return (
        a.source_ip,
        a.visits + b.visits,
        min(a.first_day, b.first_day),
        max(a.last_day, b.last_day),
        a.month_mask | b.month_mask,
    )


def summarise_visitor_activity(visits: DataFrame) -> DataFrame:
    """Return ``source_ip, visits, first_day, last_day, month_mask`` per visitor. Bit 0 of the mask is January."""
    activity_records = filter_valid_visits(visits, "source_ip").selectExpr(
        "source_ip",
        "1L AS visits",
        "visit_day AS first_day",
        "visit_day AS last_day",
        "shiftleft(1, month(visit_day) - 1) AS month_mask",
    )
    return reduce_by_key(activity_records, "source_ip", combine_activity)


def build_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Return ``country_code, visit_year, visits, sketch``, with HyperLogLog sketches to store and merge later."""
    return aggregate(
        filter_valid_visits(visits, "source_ip", "country_code"),
        ["country_code", F.year("visit_day").alias("visit_year")],
        visits=F.count("*"),
        sketch=F.hll_sketch_agg(F.xxhash64("source_ip"), _SKETCH_PRECISION),
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge sketches into ``country_code, period, visits, estimated_visitors`` per year and for "all" years."""
    period_sketches = sketches.withColumn(
        "period", F.expr("explode(array(format_string('%04d', visit_year), 'all'))")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return aggregate(
        period_sketches,
        ["country_code", "period"],
        visits=F.sum("visits"),
        estimated_visitors=estimate,
    )
