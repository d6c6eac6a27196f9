"""Group linked duplicate rows into connected components, first within each task and then across the table."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from tallymill.graphs.components import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import Snapshot

_LINKS_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, vertex: int, neighbours: np.ndarray) -> None:
    """Assign the label of ``vertex`` to its neighbours and to every vertex sharing a label with them, in place."""
    neighbour_labels = labels[neighbours]
    neighbour_labels = neighbour_labels[neighbour_labels != labels[vertex]]
    if len(neighbour_labels):
        labels[np.isin(labels, neighbour_labels)] = labels[vertex]


def compute_components(links: DataFrame) -> Snapshot:
    """Return ``vertex, component`` for every link endpoint. Each component is identified by its smallest vertex id."""
    snapshot = Snapshot(links)
    # Each pass contracts the links within a partition, so fewer, larger partitions need fewer passes.
    coalesced_df = snapshot.df.coalesce(
        max(1, math.ceil(snapshot.n_rows / _LINKS_PER_TASK))
    )
    return snapshot.replaced_by(
        Snapshot(connected_components(coalesced_df).select("vertex", "component"))
    )


def with_component(df: DataFrame, components: SizedDataFrame, key: str) -> DataFrame:
    """Add ``component_id``, which defaults to the row's own key if it has no links."""
    component_lookup = components.select(f"vertex AS {key}", "component")
    joined_df = lookup_join(df, component_lookup, key, "left")
    return joined_df.selectExpr(
        *df.columns, f"coalesce(component, {key}) AS component_id"
    )
