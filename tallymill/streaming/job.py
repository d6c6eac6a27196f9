"""Base class for streaming jobs: query startup, checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.plans.filesystem import exists
from tallymill.sources.store import TableStore, TableSpec, WriteFn

BatchUpdate = Callable[[DataFrame, TableStore, WriteFn], object]


class StreamingJob(ABC):
    """A job that stores checkpoints and tables under ``path``. A new instance on the same path resumes from them."""

    tables: ClassVar[Mapping[str, TableSpec]] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers for the given input streams, keyed by sink name."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self._open_store().read("result")

    def start(
        self, *streams: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the streaming queries, triggering a micro-batch at the given interval."""
        return self._start(streams, processingTime=every)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self._start(streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger_options: str | bool
    ) -> list[StreamingQuery]:
        return [
            sink.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
            .trigger(**trigger_options)
            .start()
            for name, sink in self.sinks(*streams).items()
        ]

    def _open_store(self) -> TableStore:
        return TableStore(self.spark, f"{self.path}/tables", self.tables)

    def _updating(self, stream: DataFrame, update_fn: BatchUpdate) -> DataStreamWriter:
        """Create an idempotent sink that commits once per batch and skips the commit for a replayed batch."""
        store = self._open_store()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == store.n_commits:
                with store.commit() as write:
                    update_fn(batch_df, store, write)
            elif batch_id == store.n_commits - 1:
                # Evaluate the replayed batch anyway, or stateful operators will not save their state.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoints and tables under {self.path} do not belong together."
                )

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)

    def _upserting(self, totals: DataFrame) -> DataStreamWriter:
        """Create a sink that upserts the changed rows of a streaming aggregation into the result table."""
        return self._updating(
            totals, lambda batch_df, _, write: write("result", batch_df)
        )

    def _appending(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Create an append sink using Spark's built-in exactly-once Parquet file sink."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.path}/{name}"
        )

    def _appended(self, name: str, schema: str) -> DataFrame:
        paths = [path for path in [f"{self.path}/{name}"] if exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*paths)
