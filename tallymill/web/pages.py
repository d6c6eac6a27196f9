"""Per-page visit metrics."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.records import Record
from tallymill.callbacks.reducing import aggregate_field, reduce_groups
from tallymill.functions.dates import parse_date
from tallymill.operators.aggregates import aggregate, deduplicate_by_key
from tallymill.operators.relational import count_duplicates
from tallymill.web.schemas import filter_valid_visits


def summarise_pages(visits: DataFrame) -> DataFrame:
    """Compute count, sum and min/max aggregates per ``url``, with the source IP and user agent of one of its visits."""
    return aggregate(
        visits.withColumn("visit_day", parse_date("visit_date")),
        "url",
        visits=F.count("*"),
        revenue=F.sum("ad_revenue"),
        min_duration=F.min("duration_s"),
        max_duration=F.max("duration_s"),
        first_day=F.min("visit_day"),
        last_day=F.max("visit_day"),
        carry=["source_ip", "user_agent"],
    )


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return the latest visit for each page, breaking ties by longest duration, then smallest ``source_ip``."""
    columns = [
        "url",
        "visit_day",
        "duration_s",
        "source_ip",
        "ad_revenue",
        "user_agent",
    ]
    order = [
        F.desc("visit_day"),
        F.desc_nulls_last("duration_s"),
        F.asc_nulls_last("source_ip"),
    ]
    return deduplicate_by_key(
        filter_valid_visits(visits, "url").select(columns), "url", order
    )


def trimmed_mean(runs: Iterator[tuple[int, int]], n_values: int) -> float:
    """Return the mean of sorted ``(value, count)`` runs, excluding the lowest and highest 10% of values."""
    start = n_values // 10
    end = n_values - n_values // 10
    total = offset = 0
    for value, count in runs:
        total += value * max(0, min(offset + count, end) - max(offset, start))
        offset += count
    return total / (end - start)


def compute_trimmed_mean_durations(visits: DataFrame) -> DataFrame:
    """Return ``url, n_values, trimmed_mean`` of visit durations, trimming outliers such as bounces and idle tabs."""
    return aggregate_field(
        visits.dropna(subset="url"),
        "url",
        "duration_s",
        trimmed_mean,
        "trimmed_mean double",
    )


def find_visit_streaks(visits: DataFrame, min_days: int = 2) -> DataFrame:
    """Return ``url, first_day, last_day, n_days, visits`` for each maximal run of consecutive days with a visit.

    Visits are pre-aggregated by day, so even the busiest page has at most one record per calendar day.
    """

    def extract_streaks(days: Iterator[Record]) -> Iterator[Record]:
        row_numbers = itertools.count()
        for _, streak in itertools.groupby(
            days, lambda day: day.visit_day.toordinal() - next(row_numbers)
        ):
            first = last = next(streak)
            n_days, n_visits = 1, first.repeats
            for last in streak:
                n_days = n_days + 1
                n_visits = n_visits + last.repeats
            if n_days >= min_days:
                yield first.url, first.visit_day, last.visit_day, n_days, n_visits

    daily_counts = count_duplicates(
        filter_valid_visits(visits, "url").select("url", "visit_day")
    )
    schema = "url string, first_day date, last_day date, n_days int, visits bigint"
    return reduce_groups(
        daily_counts, "url", extract_streaks, schema, order="visit_day"
    )
