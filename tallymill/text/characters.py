"""Profile the characters in a corpus to detect unexpected scripts, control characters and unusual whitespace."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.mapping import map_partitions
from tallymill.callbacks.records import Record


def profile_characters(lines: DataFrame) -> DataFrame:
    """Return ``code_point, occurrences, n_lines``. Each partition is pre-aggregated to one row per character."""
    schema = "code_point int, occurrences bigint, n_lines bigint"
    partial_counts = map_partitions(lines.select("line"), _count_characters, schema)
    return partial_counts.groupBy("code_point").agg(
        F.expr("sum(occurrences) AS occurrences"), F.expr("sum(n_lines) AS n_lines")
    )


def _count_characters(lines: Iterator[str]) -> Iterator[Record]:
    char_counts, line_counts = Counter(), Counter()
    for line in filter(None, lines):
        char_counts.update(line)
        line_counts.update(set(line))
    return (
        (ord(char), count, line_counts[char]) for char, count in char_counts.items()
    )
