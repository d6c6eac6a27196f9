"""Schemas and shared filters for the three web datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once
from tallymill.functions.dates import parse_date

DOCUMENTS_SCHEMA = "url string, contents string"
RANKS_SCHEMA = "page_rank bigint, url string, avg_duration bigint"
VISITS_SCHEMA = (
    "source_ip string, url string, visit_date string, ad_revenue double, user_agent string, "
    "country_code string, language_code string, search_word string, duration_s int"
)


def filter_valid_visits(visits: DataFrame, *required_columns: str) -> DataFrame:
    """Parse ``visit_date`` into ``visit_day`` and drop rows with an invalid date or a null in a required column."""
    parsed_visits = visits.withColumn(
        "visit_day", evaluate_once(parse_date("visit_date"))
    )
    return parsed_visits.where(
        " AND ".join(
            f"{column} IS NOT NULL" for column in ("visit_day", *required_columns)
        )
    )


def visit_date_starts_with_year(year: int) -> Column:
    """Check whether ``visit_date`` starts with the year. Unlike a filter on the parsed date, this allows predicate pushdown."""
    return F.col("visit_date").startswith(f"{year:04d}-")
