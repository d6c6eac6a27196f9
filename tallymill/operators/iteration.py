"""Delta iteration: repeatedly apply a step function and upsert its changes into a keyed solution set."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import as_list
from tallymill.operators.aggregates import get_latest_per_key
from tallymill.plans.snapshot import Snapshot

Step = Callable[[DataFrame, Snapshot], tuple[DataFrame, DataFrame]]

_MAX_DELTA_LAYERS = 16


def iterate_delta(
    solution: DataFrame,
    workset: DataFrame,
    step: Step,
    key: str | Sequence[str],
    max_iterations: int | None = None,
) -> DataFrame:
    """Repeat ``step`` until the workset is empty or ``max_iterations`` is reached.

    ``step(solution, workset)`` returns ``(changes, next_workset)``, which may be the same DataFrame.
    It receives the workset as a snapshot of known size, suitable for ``lookup_join``, which remains
    readable during the next call. Changes are upserted into the solution by ``key``, which must be
    unique in both.

    Each iteration writes only its changes. These deltas are merged on read and compacted
    periodically, so query plans stay small regardless of the number of iterations.
    """
    if max_iterations is not None and max_iterations < 0:
        raise ValueError("max_iterations must not be negative")
    result = _LayeredTable(Snapshot(solution), as_list(key))
    current_workset = result.layers[0] if workset is solution else Snapshot(workset)
    tracked_snapshots = {current_workset}
    for iteration in itertools.count():
        if current_workset.n_rows == 0 or iteration == max_iterations:
            return result.merged()
        if len(result.layers) > _MAX_DELTA_LAYERS:
            result = _LayeredTable(Snapshot(result.merged()), result.key)
        changes, next_workset = step(result.merged(), current_workset)
        result.add(Snapshot(changes))
        current_workset, previous_workset = (
            result.layers[-1] if next_workset is changes else Snapshot(next_workset)
        ), current_workset
        active_snapshots = {current_workset, previous_workset, *result.layers}
        for stale_snapshot in tracked_snapshots - active_snapshots:
            stale_snapshot.discard()
        tracked_snapshots = active_snapshots


class _LayeredTable:
    """A merge-on-read table with a base snapshot and delta layers. The latest row per key takes precedence."""

    def __init__(self, base: Snapshot, key: list[str]) -> None:
        self.layers, self.key = [base], key
        self._rows = base.df.withColumn("_layer", F.lit(0))

    def add(self, changes: Snapshot) -> None:
        self._rows = self._rows.unionByName(
            changes.df.withColumn("_layer", F.lit(len(self.layers)))
        )
        self.layers.append(changes)

    def merged(self) -> DataFrame:
        return (
            get_latest_per_key(self._rows, self.key, "_layer")
            if len(self.layers) > 1
            else self.layers[0].df
        )
