"""Audience analytics: visit profiles by country and language, and cohort retention."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.callbacks.aggregating import (
    Aggregate,
    aggregate_with,
    max_of,
    row_count,
    sum_of,
)
from tallymill.operators.aggregates import aggregate
from tallymill.sources.tables import write_table
from tallymill.web.schemas import VISITS_SCHEMA, filter_valid_visits

Moments = tuple[int, float, float]
"""Count, mean and sum of squared deviations from the mean (M2)."""


def profile_countries(visits: DataFrame) -> DataFrame:
    """Compute visit, duration and revenue statistics per country (``scope`` "country") and overall ("all").

    ``typical_revenue`` is the geometric mean of the finite, positive revenues, which limits the effect of large outliers.
    """
    log_revenue = F.expr(
        "if(ad_revenue > 0 AND ad_revenue < double('inf'), ln(ad_revenue), NULL)"
    )
    profile = aggregate_with(
        visits,
        "country_code",
        with_total=True,
        visits=row_count(),
        total_duration=sum_of("duration_s", "bigint"),
        max_duration=max_of("duration_s", "int"),
        duration_stddev=Aggregate(
            "duration_s",
            "double",
            _compute_moments,
            _merge_moments,
            lambda m: math.sqrt(m[2] / m[0]),
        ),
        typical_revenue=Aggregate(
            log_revenue,
            "double",
            _compute_moments,
            _merge_moments,
            lambda m: math.exp(m[1]),
        ),
    )
    return profile.selectExpr(
        "if(is_total, 'all', 'country') AS scope", "* EXCEPT (is_total)"
    )


def build_audience_report(visits: DataFrame) -> DataFrame:
    """Return the number of ``visits`` and total ``seconds`` per ``audience`` (country and language)."""
    totals = aggregate(
        visits,
        ["country_code", "language_code"],
        visits=F.count("*"),
        seconds=F.sum("duration_s"),
    )
    return totals.selectExpr(
        "struct(country_code, language_code) AS audience", "visits", "seconds"
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Return ``cohort_month, months_later, visitors, cohort_size, retention``, with cohorts by month of first visit.

    Partial aggregation reduces each visitor to a set of months before the shuffle, so even a crawler is one small row.
    """
    active_months = filter_valid_visits(visits, "source_ip").groupBy("source_ip")
    active_months = active_months.agg(
        F.expr("collect_set(12 * year(visit_day) + month(visit_day) - 1) AS months")
    )
    by_cohort_and_month = active_months.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    ).groupBy("cohort", "month")
    return (
        by_cohort_and_month.agg(F.expr("count(*) AS visitors"))
        .selectExpr(
            "make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month",
            "month - cohort AS months_later",
            "visitors",
            "max(visitors) OVER (PARTITION BY cohort) AS cohort_size",
        )
        .withColumn("retention", F.expr("visitors / cohort_size"))
    )


def run_retention(spark: SparkSession, visits_path: str, output: str) -> DataFrame:
    """Read visits from Parquet and write monthly cohort retention as a Parquet table.

    Fails if the output already exists.
    """
    return write_table(
        compute_cohort_retention(spark.read.schema(VISITS_SCHEMA).parquet(visits_path)),
        output,
    )


def _compute_moments(values: pa.Array) -> Moments:
    samples = values.to_numpy().astype(np.float64)
    return len(samples), float(samples.mean()), float(samples.var() * len(samples))


def _merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge moments with the Chan-Golub-LeVeque update, which is stable when the variance is small relative to the mean."""
    n = first[0] + second[0]
    delta = second[1] - first[1]
    return (
        n,
        first[1] + delta * second[0] / n,
        first[2] + second[2] + delta**2 * first[0] * second[0] / n,
    )
