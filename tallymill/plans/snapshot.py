"""Truncate lineage with materialized snapshots that survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.plans.concurrency import run_together
from tallymill.plans.filesystem import resolve_hadoop_path
from tallymill.plans.scratch import scratch_path
from tallymill.plans.sizing import SizedDataFrame, row_size_sql

_scopes: list[set[Snapshot]] = []


class Snapshot(SizedDataFrame):
    """A DataFrame materialized to the checkpoint directory and measured in the same pass.

    ``df`` reads the written table, so its lineage is truncated and Spark has accurate size statistics.
    Each keyword argument is a SQL aggregate over the rows, whose result is stored in ``metrics``.
    """

    def __init__(self, df: DataFrame, **metrics: str) -> None:
        spark = df.sparkSession
        observation = Observation()
        metric_exprs = {
            "_n_rows": "count(*)",
            "_n_bytes": f"sum({row_size_sql(df.schema)})",
            **metrics,
        }
        observed_df = df.observe(
            observation,
            *[F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()],
        )
        self._folder = scratch_path(spark, "snapshot")
        observed_df.write.parquet(self._folder)
        materialized_df = spark.read.schema(df.schema).parquet(self._folder)
        self.metrics: dict[str, Any] = dict(observation.get)
        self.n_rows: int = self.metrics.pop("_n_rows")
        super().__init__(materialized_df, self.metrics.pop("_n_bytes") or 0)
        if _scopes:
            _scopes[-1].add(self)

    def discard(self) -> None:
        """Delete this snapshot's directory, invalidating any plans built on ``df``."""
        filesystem, hadoop_path = resolve_hadoop_path(
            self.df.sparkSession, self._folder
        )
        filesystem.delete(hadoop_path, True)
        for scope in _scopes:
            scope.discard(self)

    def replaced_by(self, successor: Snapshot) -> Snapshot:
        """Discard this snapshot and return its successor, for use in iterative algorithms."""
        self.discard()
        return successor


def create_snapshots(*tables: DataFrame) -> list[Snapshot]:
    """Snapshot independent DataFrames concurrently."""
    return run_together(
        tables[0].sparkSession, *[partial(Snapshot, table) for table in tables]
    )


def with_size_bound(n_bytes: int, df: DataFrame) -> SizedDataFrame:
    """Attach a size bound derived from an earlier measurement.

    If the bound exceeds the broadcast limit, fall back to materializing and measuring the table.
    """
    sized_df = SizedDataFrame(df, n_bytes)
    return sized_df if sized_df.fits_broadcast else Snapshot(df)


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """On exit, discard every snapshot that this process created during the block.

    Results may still depend on snapshots, so write them out inside the block.
    """
    _scopes.append(set())
    try:
        yield
    finally:
        for snapshot in _scopes.pop():
            snapshot.discard()
