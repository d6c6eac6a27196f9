"""Quarantine lines that fail parsing, so that malformed input is neither lost nor silently processed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.columns import quote_identifier
from tallymill.plans.concurrency import run_together
from tallymill.plans.filesystem import require_path_absent
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.tables import create_writer

REASON_COLUMN = "_reason"

logger = logging.getLogger(__name__)


class BadLineError(ValueError):
    """Raised when a strict read encounters a line that cannot be parsed."""


@dataclass(frozen=True)
class ParseResult:
    """Input lines split into two disjoint DataFrames: typed rows, and raw rejected lines with a ``reason``."""

    checked: DataFrame
    """The input lines with ``REASON_COLUMN``, which is null for valid lines."""
    fields: Sequence[str | Column]
    source_columns: Sequence[str]
    wanted: Column = field(default_factory=lambda: F.lit(True))
    n_rejected: int | None = None
    """The number of rejected lines, available after staging."""

    @property
    def accepted(self) -> DataFrame:
        """The typed fields of the valid lines."""
        return (
            self.checked.where(f"{REASON_COLUMN} IS NULL")
            .select(*self.fields)
            .where(self.wanted)
        )

    @property
    def rejected(self) -> DataFrame:
        """The raw invalid lines, with their rejection ``reason``."""
        return self.checked.where(f"{REASON_COLUMN} IS NOT NULL").selectExpr(
            *self.source_columns, f"{REASON_COLUMN} AS reason"
        )

    def keeping(self, condition: Column) -> ParseResult:
        """Filter the valid lines by a condition on their fields, so that non-matching lines are not staged."""
        return replace(self, wanted=condition)

    def staged(self) -> ParseResult:
        """Materialize the parsed result, so that reading accepted or rejected rows does not reparse the text.

        This is most useful when a job selects only a few fields from wide lines.
        """
        source_struct = F.expr(
            f"if({REASON_COLUMN} IS NULL, NULL, struct({', '.join(self.source_columns)})) AS _source"
        )
        should_stage = F.col(REASON_COLUMN).isNotNull() | self.wanted
        staging_df = self.checked.select(
            *self.fields, REASON_COLUMN, source_struct
        ).where(should_stage)
        snapshot = Snapshot(staging_df, n_rejected=f"count({REASON_COLUMN})")
        return ParseResult(
            snapshot.df,
            [quote_identifier(name) for name in staging_df.columns[:-2]],
            ["_source.*"],
            **snapshot.metrics,
        )

    def strict(self) -> DataFrame:
        """Return the accepted rows, or raise BadLineError if any line was rejected."""
        rejected_row = None if self.n_rejected == 0 else self.rejected.first()
        if rejected_row is not None:
            raise BadLineError(
                f"Rejected line ({rejected_row.reason}): {rejected_row.line!r}"
            )
        return self.accepted


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the number of input lines it quarantined."""

    rows: DataFrame
    n_rejected: int


def write_quarantine(
    rejected_df: DataFrame, path: str, *, overwrite: bool = False
) -> int:
    """Write rejected lines to a Parquet table, then log and return their count."""
    observation = Observation()
    create_writer(
        rejected_df.observe(observation, F.expr("count(*) AS n_lines")), path, overwrite
    ).parquet(path)
    n_lines = observation.get["n_lines"]
    logger.info("%d rejected lines are kept in %s", n_lines, path)
    return n_lines


def union_rejected(inputs: dict[str, ParseResult]) -> DataFrame:
    """Union the rejected lines of several inputs, adding each input's name as the ``input`` column."""
    rejected_dfs = [
        parsed.rejected.withColumn("input", F.lit(name))
        for name, parsed in inputs.items()
    ]
    return reduce(DataFrame.unionByName, rejected_dfs)


def run_on_accepted(
    job: Callable[..., None],
    inputs: dict[str, ParseResult],
    output_path: str,
    *,
    overwrite: bool,
) -> int:
    """Parse each input once, call ``job`` with the accepted rows of each, and quarantine the rejected lines.

    Rejected lines are written to ``<output_path>_rejected``. Returns the number of rejected lines.
    """
    spark = next(iter(inputs.values())).checked.sparkSession
    quarantine_path = f"{output_path.rstrip('/')}_rejected"
    if not overwrite:
        require_path_absent(spark, output_path)
        require_path_absent(spark, quarantine_path)
    staged_inputs = dict(
        zip(inputs, run_together(spark, *[parsed.staged for parsed in inputs.values()]))
    )
    _, n_rejected = run_together(
        spark,
        lambda: job(*[parsed.accepted for parsed in staged_inputs.values()]),
        lambda: write_quarantine(
            union_rejected(staged_inputs), quarantine_path, overwrite=overwrite
        ),
    )
    return n_rejected
