"""Stop word removal based on the most frequent words in the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.mapping import TaskSetupContext, map_with_context
from tallymill.callbacks.records import Record
from tallymill.functions.text import words
from tallymill.operators.ordering import first
from tallymill.text.word_count import count_words


def remove_stop_words(lines: DataFrame, n_stop_words: int = 50) -> DataFrame:
    """Remove stop words from each line, returning ``line_id, n_words, n_removed, kept_text, task_no``.

    The stop words are the ``n_stop_words`` most frequent words, with ties broken lexicographically.
    """
    stop_words = first(
        count_words(lines), n_stop_words, [F.desc("occurrences"), "word"]
    ).select("word")
    return map_with_context(
        lines.select("line_id", words("line").alias("words")),
        _make_stop_word_remover,
        "line_id bigint, n_words int, n_removed int, kept_text string, task_no int",
        side_data={"stop_words": stop_words},
    )


def _make_stop_word_remover(context: TaskSetupContext) -> Callable[[Record], Record]:
    stop_words = frozenset(context.side_data["stop_words"])

    def remove_from_record(record: Record) -> Record:
        filtered_words = [word for word in record.words if word not in stop_words]
        return (
            record.line_id,
            len(record.words),
            len(record.words) - len(filtered_words),
            " ".join(filtered_words),
            context.task_no,
        )

    return remove_from_record
