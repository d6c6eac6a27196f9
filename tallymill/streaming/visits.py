"""Streaming jobs that process page visits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sources.store import DELETED, TableStore, TableSpec, WriteFn
from tallymill.streaming.job import StreamingJob
from tallymill.web.schemas import filter_valid_visits
from tallymill.web.unvisited import FilterCriteria


class DistinctVisits(StreamingJob):
    """Deduplicate visits by source IP, URL and day."""

    _SCHEMA = "source_ip string, url string, visit_day date"

    def sinks(self, visits: DataFrame) -> Mapping[str, DataStreamWriter]:
        visit_keys = filter_valid_visits(visits, "source_ip", "url").select(
            "source_ip", "url", "visit_day"
        )
        # Streaming deduplication has no map-side step, so deduplicate each Arrow batch to reduce the shuffle.
        locally_deduplicated = visit_keys.mapInArrow(_deduplicate_batches, self._SCHEMA)
        return {
            "result": self._appending(locally_deduplicated.dropDuplicates(), "result")
        }

    def result(self) -> DataFrame:
        return self._appended("result", self._SCHEMA)


class UnvisitedPages(StreamingJob):
    """Track highly ranked pages that match the keywords, removing each page once it is visited.

    The first batch initializes the result from the documents and ranks; later batches only delete rows.
    """

    tables = {"result": TableSpec("url string, best_rank bigint", key=["url"])}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        documents: DataFrame,
        ranks: DataFrame,
        criteria: FilterCriteria = FilterCriteria(),
    ) -> None:
        super().__init__(spark, path)
        self.criteria = criteria
        best_ranks = (
            criteria.good_ranks(ranks)
            .groupBy("url")
            .agg(F.expr("max(page_rank) AS best_rank"))
        )
        self._pages = best_ranks.join(
            criteria.matching_urls(documents).distinct(), "url", "left_semi"
        )

    def sinks(self, visits: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "result": self._updating(
                visits.select("url", "visit_date"), self._strike_off
            )
        }

    def result(self) -> DataFrame:
        return super().result() if self._open_store().n_commits else self._pages

    def _strike_off(self, visits: DataFrame, store: TableStore, write: WriteFn) -> None:
        visited_urls = self.criteria.visited_urls(visits)
        if store.n_commits:
            write(
                "result",
                store.read("result")
                .join(visited_urls, "url", "left_semi")
                .withColumn(DELETED, F.lit(True)),
            )
        else:
            write("result", self._pages.join(visited_urls, "url", "left_anti"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
