"""Traffic and ad revenue aggregations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import require_date
from tallymill.functions.urls import network
from tallymill.operators.aggregates import aggregate, top_n_per_group
from tallymill.sources.literals import generate_sequence
from tallymill.web.schemas import filter_valid_visits


def compute_visit_totals(visits: DataFrame) -> DataFrame:
    """Compute count, sum and min/max aggregates over all visits. Empty input produces no rows."""
    return aggregate(
        visits,
        visits=F.count("*"),
        revenue=F.sum("ad_revenue"),
        min_revenue=F.min("ad_revenue"),
        max_revenue=F.max("ad_revenue"),
        total_duration=F.sum("duration_s"),
        min_duration=F.min("duration_s"),
        max_duration=F.max("duration_s"),
        min_url=F.min("url"),
        max_url=F.max("url"),
    )


def compute_revenue_by_network(visits: DataFrame) -> DataFrame:
    """Return ``network, visit_year, visits, revenue``, aggregated over visits with a valid date."""
    group_keys = [
        network("source_ip").alias("network"),
        F.year("visit_day").alias("visit_year"),
    ]
    return _aggregate_visits_and_revenue(filter_valid_visits(visits), group_keys)


def build_daily_calendar(
    visits: DataFrame, start_date: str | date, end_date: str | date
) -> DataFrame:
    """Return ``day_no, visit_day, visits, revenue`` for each day in an inclusive range, zero-filling days without visits."""
    start_date = require_date(start_date)
    end_date = require_date(end_date)
    date_spine = generate_sequence(
        visits.sparkSession, 0, (end_date - start_date).days, "day_no"
    )
    date_spine = date_spine.withColumn(
        "visit_day", F.date_add(F.lit(start_date), F.col("day_no").cast("int"))
    )
    # Group by the raw date string first so that each distinct date is parsed only once.
    daily_totals = filter_valid_visits(
        _aggregate_visits_and_revenue(visits, ["visit_date"])
    )
    joined = date_spine.join(daily_totals, "visit_day", "left")
    return joined.selectExpr(
        "day_no",
        "visit_day",
        "coalesce(visits, 0) AS visits",
        "coalesce(revenue, 0) AS revenue",
    )


def get_top_pages_per_country(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return ``country_code, place, url, visits`` for the ``n`` most visited pages per country."""
    visit_counts = aggregate(
        visits.dropna(subset=["country_code", "url"]),
        ["country_code", "url"],
        visits=F.count("*"),
    )
    top_pages = top_n_per_group(
        visit_counts, "country_code", n, [F.desc("visits"), "url"]
    )
    return top_pages.select("country_code", "place", "url", "visits")


def _aggregate_visits_and_revenue(visits: DataFrame, group_keys: list) -> DataFrame:
    return aggregate(
        visits,
        group_keys,
        visits=F.count("*"),
        revenue=F.expr("coalesce(sum(ad_revenue), 0)"),
    )
