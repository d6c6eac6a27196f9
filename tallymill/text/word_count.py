"""Word frequency counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import words
from tallymill.sources.delimited import Dialect, write_delimited
from tallymill.sources.text import read_lines


def count_words(lines: DataFrame) -> DataFrame:
    """Count the words in the ``line`` column, returning ``occurrences, word``."""
    counts = (
        lines.select(F.explode(words("line")).alias("word")).groupBy("word").count()
    )
    return counts.selectExpr("count AS occurrences", "word")


def count_words_and_lines(
    lines: DataFrame,
    group_by: Sequence[str] = (),
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``word, occurrences, n_lines`` for a batch or stream, overall or per ``group_by`` columns.

    ``only`` is an optional predicate that selects the words to count.
    """
    filtered_words = F.filter(words("line"), only) if only else words("line")
    # Sort each line's words so that a word's first occurrence is the one that differs from the previous word.
    tokens = lines.select(*group_by, F.sort_array(filtered_words).alias("words"))
    return (
        tokens.selectExpr("*", "posexplode(words) AS (position, word)")
        .groupBy(*group_by, "word")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(
                "count_if(word IS DISTINCT FROM get(words, position - 1)) AS n_lines"
            ),
        )
    )


def run_word_count(spark: SparkSession, text_path: str, output: str) -> None:
    """Count the words in text files and write ``occurrences,word`` lines.

    Fails if the output path already exists.
    """
    write_delimited(
        count_words(read_lines(spark, text_path)), output, Dialect(escaped=False)
    )
