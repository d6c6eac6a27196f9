"""Page rank analysis and reconciliation of ranks against visits."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.records import Record
from tallymill.callbacks.reducing import co_group, reduce_as_one_group
from tallymill.functions.urls import page_key
from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import count_duplicates


def aggregate_by_page_key(visits: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``page_key, pairs, exact_pairs, rank_seconds`` for visits and ranks that match on normalised URL.

    Sums over pairs are computed as products of per-side sums, so the many-to-many join is never
    materialised and each distinct URL is normalised only once.
    """
    visit_stats = aggregate(
        visits.dropna(subset="url"),
        "url",
        n_visits=F.count("*"),
        seconds=F.sum("duration_s"),
    )
    rank_stats = aggregate(
        ranks.dropna(subset="url"), "url", n_ranks=F.count("*"), rank=F.sum("page_rank")
    )
    page_stats = aggregate(
        visit_stats.join(rank_stats, "url", "full"),
        page_key("url").alias("page_key"),
        pairs=F.expr("sum(n_visits) * sum(n_ranks)"),
        exact_pairs=F.expr("coalesce(sum(n_visits * n_ranks), 0)"),
        rank_seconds=F.expr("coalesce(sum(rank) * sum(seconds), 0)"),
    )
    return page_stats.where("pairs > 0")


def reconcile_ranks_and_visits(ranks: DataFrame, visits: DataFrame) -> DataFrame:
    """For each URL in either table, count its rows on both sides and the visits that exceed the expected duration.

    Before the shuffle, each page's ranks are aggregated to one record and its visits to a count per duration.
    """
    limits = aggregate(
        ranks.dropna(subset="url"),
        "url",
        n=F.count("*"),
        rank=F.max("page_rank"),
        duration=F.max("avg_duration"),
    )
    durations = count_duplicates(
        visits.select("url", "duration_s").dropna(subset="url")
    )
    schema = (
        "url string, rank_rows bigint, visit_rows bigint, "
        "best_rank bigint, expected_duration bigint, longer_visits bigint"
    )
    return co_group(limits, durations, "url", "url", _reconcile_page, schema)


def _reconcile_page(
    url: str, limits: Iterator[Record], durations: Iterator[Record]
) -> Iterator[Record]:
    _, rank_rows, best_rank, expected_duration = next(limits, (url, 0, None, None))
    visit_rows = longer_visits = 0
    for _, duration, count in durations:
        visit_rows += count
        if (
            expected_duration is not None
            and duration is not None
            and duration > expected_duration
        ):
            longer_visits += count
    yield url, rank_rows, visit_rows, best_rank, expected_duration, longer_visits


def find_pareto_optimal_pages(ranks: DataFrame) -> DataFrame:
    """Return the distinct rows that are Pareto-optimal on rank and duration, ignoring rows with nulls.

    The Pareto front is computed over distinct score pairs only, regardless of how many pages share a pair.
    """
    non_null_ranks = ranks.dropna()
    scores = non_null_ranks.select("page_rank", "avg_duration").distinct()
    order = [F.desc("page_rank"), F.desc("avg_duration")]
    pareto_front = reduce_as_one_group(
        scores, _pareto_front, order=order, combinable=True
    )
    return (
        lookup_join(
            non_null_ranks, pareto_front, ["page_rank", "avg_duration"], "left_semi"
        )
        .select(ranks.columns)
        .distinct()
    )


def _pareto_front(best_ranked_first: Iterator[Record]) -> Iterator[Record]:
    max_duration = None
    for score in best_ranked_first:
        if max_duration is None or score.avg_duration > max_duration:
            max_duration = score.avg_duration
            yield score
