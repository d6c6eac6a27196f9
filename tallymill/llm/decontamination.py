"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Documents and benchmark texts are normalised the same way: A-Z is lower-cased, and a word is a run of
ASCII letters, digits and non-ASCII characters. The patterns are the benchmark's word n-grams. Each
document is scanned once, in the partition where it is read, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import merge_spans, lengths_to_offsets
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    broadcast_model,
    utf8,
    with_struct_fields,
)
from tallymill.plans.snapshot import Snapshot

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<first_word: int, n_words: int, start: int, end: int>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: float = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, spans, contaminated`` to each document.

    Every n-gram of ``window`` words in each ``item_texts`` column (e.g. question and answer) is a
    pattern; a shorter text is a single pattern. ``n_hit`` counts the words covered by any match. A
    document is contaminated if at least one word, and at least ``min_percent`` of its words, are matched.
    ``item_ids`` holds the distinct matched ids as sorted strings. ``spans`` holds the maximal runs of
    matched words, with zero-based, half-open character offsets into the original text.

    The automaton uses up to 500 times the size of its texts in each Python worker. A benchmark larger than
    ``automaton_bytes`` is split into shards of about that size, one pass each, without affecting the result.

    Null or empty texts have no words, in documents and benchmark alike. Items with a null id still match but
    are omitted from ``item_ids``. Duplicate items count once, and duplicate documents each keep their row.
    """
    texts = F.explode(F.array(*map(utf8, item_texts))).alias("text")
    items = benchmark.select(
        exact_column(item_id).cast("string").alias("item_id"), texts
    ).distinct()
    n_bytes = items.selectExpr("sum(octet_length(text) + 1)").first()[0] or 1
    n_shards = math.ceil(n_bytes / automaton_bytes)

    empty_matches = F.expr(
        f"struct(cast(array() AS array<string>) AS item_ids, cast(array() AS {_SPANS_TYPE}) AS spans)"
    )
    scanned_df = with_struct_fields(docs, empty_matches)
    snapshot = None
    for shard in range(n_shards):
        if shard:
            # Materialise between passes; chaining them in one stage would hold every automaton in memory at once.
            snapshot = (
                snapshot.replaced_by(Snapshot(scanned_df))
                if snapshot
                else Snapshot(scanned_df)
            )
            scanned_df = snapshot.df
        rows = items.where(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).collect()
        scanned_df = _scan_documents(
            scanned_df,
            text,
            WindowMatcher([(row.item_id, bytes(row.text)) for row in rows], window),
        )
    return scanned_df.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags with these options, leaving the rest unchanged."""
    nested_df = docs.select(
        F.struct("*").alias("document"), exact_column(text).alias("text")
    )
    return (
        find_contamination(nested_df, benchmark, **options)
        .where("NOT contaminated")
        .select("document.*")
    )


class WindowMatcher:
    """Match the word n-grams of benchmark items. The automaton is built lazily, once per worker."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self._items, self._window = list(items), window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ids_by_pattern = defaultdict(set)
        for item_id, text in self._items:
            words = text.translate(_NORMALISATION_TABLE).split()
            for start in range(max(len(words) - self._window + 1, bool(words))):
                ids_by_pattern[_pad_words(words[start : start + self._window])].add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in ids_by_pattern.items():
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(
        self, text: bytes, item_ids: list[str], spans: list[dict]
    ) -> tuple[int, int, list[str], list[dict]]:
        """Return ``n_words, n_hit, item_ids, spans`` for a text, merged with the matches from earlier passes."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        matches = (
            list(self._automaton.iter(_pad_words(words)))
            if len(self._automaton)
            else []
        )
        if matches:
            end_offsets, payloads = zip(*matches)
            ends = np.searchsorted(
                lengths_to_offsets([len(word) + 1 for word in words]), end_offsets
            )
            starts = ends - [n_words for n_words, _ in payloads]
            prior_spans = np.array(
                [(span["first_word"], span["n_words"]) for span in spans], int
            ).reshape(-1, 2)
            starts, ends = merge_spans(
                np.append(starts, prior_spans[:, 0]),
                np.append(ends, prior_spans.sum(axis=1)),
            )
            spans = _locate_spans(normalised, starts, ends)
            item_ids = sorted(
                set(item_ids).union(*{matched_ids for _, matched_ids in payloads})
            )
        return len(words), sum(span["n_words"] for span in spans), item_ids, spans


def _scan_documents(docs: DataFrame, text: str, matcher: WindowMatcher) -> DataFrame:
    matcher_bc = broadcast_model(docs.sparkSession, matcher)

    def scan_batch(*columns: list) -> Sequence:
        return list(zip(*map(matcher_bc.value.scan, *columns)))

    return with_struct_fields(
        docs,
        apply_text_kernel(
            scan_batch, _RESULT_SCHEMA, utf8(text), F.col("item_ids"), F.col("spans")
        ),
    )


def _pad_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Latin-1 keeps one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _locate_spans(
    normalised: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Convert word ranges to spans with character offsets. Relies on normalisation preserving byte positions."""
    data = np.frombuffer(normalised, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    word_boundaries -= np.searchsorted(continuation_bytes, word_boundaries)
    return [
        {
            "first_word": start,
            "n_words": end - start,
            "start": word_boundaries[2 * start],
            "end": word_boundaries[2 * end - 1],
        }
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
