"""Find high-ranking pages that match a set of keywords and had no visits in a given year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import contains_all
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import count_duplicates, expand_duplicates
from tallymill.sources.delimited import Dialect, read_delimited, write_delimited
from tallymill.sources.quarantine import run_on_accepted
from tallymill.web.schemas import (
    DOCUMENTS_SCHEMA,
    RANKS_SCHEMA,
    VISITS_SCHEMA,
    filter_valid_visits,
    visit_date_starts_with_year,
)


@dataclass(frozen=True)
class FilterCriteria:
    """Keyword, rank and year filters for the unvisited pages report."""

    # Defaults for the standard report. Keywords include their surrounding spaces; the rank threshold is exclusive.
    keywords: Sequence[str] = (" editors ", " oscillations ")
    rank_above: int = 40
    year: int = 2007

    def matching_urls(self, documents: DataFrame) -> DataFrame:
        """Return the ``url`` of each document that contains all keywords."""
        return documents.where(contains_all("contents", self.keywords)).select("url")

    def good_ranks(self, ranks: DataFrame) -> DataFrame:
        """Return the rows whose ``page_rank`` exceeds the threshold."""
        return ranks.where(F.col("page_rank") > self.rank_above)

    def visited_urls(self, visits: DataFrame) -> DataFrame:
        """Return each distinct ``url`` visited on a valid date in the configured year."""
        return (
            filter_valid_visits(
                visits.where(visit_date_starts_with_year(self.year)), "url"
            )
            .select("url")
            .distinct()
        )


def find_unvisited_pages(
    documents: DataFrame,
    ranks: DataFrame,
    visits: DataFrame,
    criteria: FilterCriteria = FilterCriteria(),
) -> DataFrame:
    """Return the rank rows of unvisited pages that meet ``criteria``, repeated once per matching document."""
    match_counts = count_duplicates(criteria.matching_urls(documents))
    unvisited = match_counts.join(criteria.visited_urls(visits), "url", "left_anti")
    return expand_duplicates(
        lookup_join(criteria.good_ranks(ranks), unvisited, "url")
    ).select(ranks.columns)


def run_weblog_analysis(
    spark: SparkSession,
    documents_path: str,
    ranks_path: str,
    visits_path: str,
    output: str,
    keywords: Sequence[str] = FilterCriteria.keywords,
    rank_above: int = FilterCriteria.rank_above,
    year: int = FilterCriteria.year,
    escaped: bool = False,
) -> int:
    """Find the unvisited pages in pipe-delimited files and write their rank rows in the same format.

    Empty numeric fields are read as null. Existing output is overwritten. Returns the number of lines
    quarantined in ``OUTPUT_rejected``.
    """
    criteria = FilterCriteria(keywords, rank_above, year)
    dialect = Dialect("|", escaped=escaped, empty_is_null=True)

    def write_report(*tables: DataFrame) -> None:
        write_delimited(
            find_unvisited_pages(*tables, criteria), output, dialect, overwrite=True
        )

    documents = read_delimited(spark, documents_path, DOCUMENTS_SCHEMA, dialect)
    inputs = {
        "documents": documents.keeping(contains_all("contents", keywords)),
        "ranks": read_delimited(spark, ranks_path, RANKS_SCHEMA, dialect).keeping(
            F.col("page_rank") > rank_above
        ),
        "visits": read_delimited(
            spark, visits_path, VISITS_SCHEMA, dialect, ["url", "visit_date"]
        ).keeping(visit_date_starts_with_year(year)),
    }
    return run_on_accepted(write_report, inputs, output, overwrite=True)
