"""Streaming aggregations over lines. Spark's state store holds the totals; each batch upserts the changed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.logs.parsing import parse_requests
from tallymill.logs.url_counts import count_urls
from tallymill.sources.store import TableSpec
from tallymill.streaming.job import StreamingJob
from tallymill.text.word_count import count_words_and_lines


class UrlCounts(StreamingJob):
    """Count hits per URL in a stream of access log lines."""

    tables = {"result": TableSpec("url string, hits bigint", key=["url"])}

    def sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"result": self._upserting(count_urls(lines))}


class WordCounts(StreamingJob):
    """Count each word's occurrences, and the lines containing it, in a stream of text lines."""

    tables = {
        "result": TableSpec(
            "word string, occurrences bigint, n_lines bigint", key=["word"]
        )
    }

    def sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"result": self._upserting(count_words_and_lines(lines))}


class HourlyTraffic(StreamingJob):
    """Aggregate requests, errors and bytes per UTC hour of request time from a stream of access log lines."""

    tables = {
        "result": TableSpec(
            "hour_start timestamp, requests bigint, errors bigint, n_bytes bigint",
            key=["hour_start"],
        )
    }

    def sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        requests_by_hour = parse_requests(lines).accepted.groupBy(
            F.window("requested_at", "1 hour")
        )
        totals = requests_by_hour.agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status >= 400) AS errors"),
            F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
        )
        return {
            "result": self._upserting(
                totals.withColumn("hour_start", F.col("window.start")).drop("window")
            )
        }
