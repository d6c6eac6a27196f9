"""Exact Viterbi decoding for sequences of any length, with at most one block of a sequence per task.

A *step* is a transition matrix holding the best score for each pair of states and the number of
marked states on that path. Consecutive steps compose into a single step of the same form. Blocks are
therefore tree-reduced until each sequence is a single block, then decoded top-down, with each block
constrained to the entry and exit states determined by its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import apply_text_kernel, with_struct_fields
from tallymill.plans.snapshot import Snapshot

ANY_STATE = -1

Steps = np.ndarray
"""Array with axes (step, 0 for scores or 1 for marks, source state, target state)."""


def decode_blocks(
    blocks: DataFrame, to_steps: Callable[[list], Steps], start_state: int, fan_in: int
) -> DataFrame:
    """Add the decoded ``states`` and cumulative ``marks`` for each step of each block.

    ``blocks`` has ``sequence, block, steps``; other columns are preserved. A sequence consists of its
    blocks in ascending order, and ``to_steps`` converts a block's ``steps`` list to matrices.
    """
    snapshot = Snapshot(blocks, is_single="min(block) <=> max(block)")
    if snapshot.metrics["is_single"]:
        bounded = snapshot.df.selectExpr(
            "*", f"{start_state} AS entry", f"{ANY_STATE} AS exit", "0L AS marks_before"
        )
    else:
        composed = apply_text_kernel(
            lambda batch: [[compose_steps(to_steps(s)).tobytes() for s in batch]],
            "step binary",
            F.col("steps"),
        )
        parents = (
            with_struct_fields(snapshot.df, composed)
            .groupBy("sequence", F.expr(f"block div {fan_in}").alias("parent"))
            .agg(F.expr("sort_array(collect_list(struct(block, step))) AS children"))
            .selectExpr(
                "sequence",
                "parent AS block",
                "children.step AS steps",
                "children.block AS children",
            )
        )
        boundary_states = (
            decode_blocks(parents, _unpack_steps, start_state, fan_in)
            .selectExpr("*", "posexplode(children) AS (place, child)")
            .selectExpr(
                "struct(sequence, child AS block) AS key",
                "if(place = 0, entry, states[place - 1]) AS entry",
                "states[place] AS exit",
                "if(place = 0, marks_before, marks[place - 1]) AS marks_before",
            )
        )
        keyed = snapshot.df.withColumn("key", F.struct("sequence", "block"))
        bounded = keyed.join(boundary_states.hint("merge"), "key").drop("key")
    input_cols = map(F.col, ["steps", "entry", "exit", "marks_before"])
    decoded = apply_text_kernel(
        partial(_decode_batch, to_steps),
        "states array<int>, marks array<bigint>",
        *input_cols,
    )
    return with_struct_fields(bounded, decoded)


def compose_steps(steps: Steps) -> np.ndarray:
    """Compose consecutive steps into one equivalent step using the max-plus matrix product."""
    scores, marks = steps[0]
    src, dst = np.indices(scores.shape)
    for next_scores, next_marks in steps[1:]:
        best_mid = (scores[:, :, None] + next_scores).argmax(axis=1)
        scores = scores[src, best_mid] + next_scores[best_mid, dst]
        marks = marks[src, best_mid] + next_marks[best_mid, dst]
    return np.stack([scores, marks])


def find_best_path(
    steps: Steps, entry_state: int, exit_state: int = ANY_STATE
) -> list[int]:
    """Return the state after each step on the best path. Ties go to the lower state, as in ``compose_steps``."""
    scores = steps[0, 0, entry_state]
    backpointers = []
    for next_scores in steps[1:, 0]:
        candidate_scores = scores[:, None] + next_scores
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax()) if exit_state == ANY_STATE else exit_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _decode_batch(to_steps: Callable[[list], Steps], *columns: list) -> Sequence:
    paths, marks = [], []
    for raw_steps, entry_state, exit_state, marks_before in zip(*columns):
        steps = to_steps(raw_steps)
        path = find_best_path(steps, entry_state, exit_state)
        paths.append(path)
        marks.append(
            marks_before
            + np.cumsum(
                steps[range(len(path)), 1, [entry_state, *path[:-1]], path],
                dtype=np.int64,
            )
        )
    return paths, marks


def _unpack_steps(packed: list[bytes]) -> Steps:
    values = np.frombuffer(b"".join(packed)).reshape(len(packed), 2, -1)
    return values.reshape(len(packed), 2, round(values.shape[2] ** 0.5), -1)
