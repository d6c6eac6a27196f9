"""Exact removal of every substring that is repeated in a corpus, using per-block suffix arrays.

A corpus-wide suffix array is unnecessary as long as identical windows of the minimum length land in
the same block. Each window selects an *anchor*, a shorter substring determined only by the window's
content, and consecutive windows with the same anchor form a *segment*. Then:

1. Segments whose anchor occurs once cannot contain a repeat, so their text is never shuffled.
2. Identical segments are deduplicated and counted, so duplicates and common passages cause no skew.
3. The rest are partitioned into blocks by anchor, and ``bwt.find_repeated_spans`` runs on each block.
4. An anchor with too many distinct segments for one block is split recursively: its segments are
   treated as documents, with longer anchors. At the last level each window is its own anchor, so the
   recursion terminates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.callbacks.records import read_records
from tallymill.functions.columns import quote_identifier
from tallymill.llm.arrays import (
    differs_from_previous,
    sliding_uint64_windows,
    lengths_to_offsets,
)
from tallymill.llm.bwt import MAX_BLOCK_BYTES, find_repeated_spans
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    utf8,
    with_struct_fields,
)
from tallymill.operators.joins import lookup_join, shuffle_lookup_join
from tallymill.plans.limits import shuffle_partitions
from tallymill.plans.snapshot import Snapshot

_KEY_COLUMNS = ["key1", "key2"]
_SEGMENT_KEY = ["anchor", "digest"]
_CUTS_SCHEMA = "cuts array<struct<anchor: bigint, digest: bigint, start: int, size: int, n_anchors: int>>"
_ANCHOR_LENGTH_RATIOS = (0.32, 0.92, 1)
_MAX_ANCHORS_PER_SEGMENT = 256
_BYTES_PER_TASK = 8 << 20


def remove_repeats(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_length: int = 200,
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove repeated substrings, adding ``n_bytes, n_removed, spans, kept`` to each document.

    A byte is removed if it falls in a window of ``min_length`` UTF-8 bytes that also occurs at any other
    position in the input, in the same document or another. All occurrences are removed, including the
    first. ``spans`` holds the maximal removed runs as zero-based, half-open byte offsets. ``kept`` holds
    the remaining bytes. It is binary because a run may end inside a multi-byte character; use
    ``make_valid_utf8(string(kept))`` to convert it to text.

    Null text is treated as empty. Duplicate rows count as repeats of each other. IDs are only used to
    distribute duplicate texts across tasks, and may be null or non-unique. ``block_bytes`` affects speed
    and memory usage, never results.
    """
    if not 8 <= min_length <= 2000 or not 0 < block_bytes <= MAX_BLOCK_BYTES // 3:
        raise ValueError(
            f"min_length must be 8 to 2000, and block_bytes 1 to {MAX_BLOCK_BYTES // 3}."
        )
    keys = F.xxhash64(exact_column(doc_id)).alias("key1"), F.xxhash64(utf8(text)).alias(
        "key2"
    )
    anchor_lengths = sorted(
        {max(8, round(ratio * min_length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    keyed_texts = docs.select(
        *keys, F.lit(1).cast("bigint").alias("copies"), utf8(text).alias("text")
    )
    runs = _find_repeated_runs(keyed_texts, anchor_lengths, min_length, block_bytes)
    spans = runs.groupBy(*_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )

    result_columns = ["n_bytes", "n_removed", "spans", "kept"]
    passthrough_columns = [
        f"document.{quote_identifier(name)}"
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    # Casting binary to string and back is lossless, and allows concatenation with a single array_join.
    gaps_sql = (
        "zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(data)),"
        " (first, end) -> string(substr(data, first + 1, end - first)))"
    )
    return (
        lookup_join(
            docs.select(*keys, F.struct("*").alias("document")),
            spans,
            _KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            "document",
            "coalesce(spans, array()) AS spans",
            f"coalesce(binary(document.{quote_identifier(text)}), X'') AS data",
        )
        .selectExpr(
            *passthrough_columns,
            "bigint(length(data)) AS n_bytes",
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "spans",
            f"binary(array_join({gaps_sql}, '')) AS kept",
        )
    )


def _find_repeated_runs(
    keyed_texts: DataFrame, anchor_lengths: Sequence[int], length: int, block_bytes: int
) -> DataFrame:
    """Return the maximal repeated runs of each text as ``key1, key2, start, end``."""
    candidates = _find_candidate_segments(keyed_texts, anchor_lengths[0], length)
    segments = _deduplicate_segments(keyed_texts, candidates.df)
    block_segments, recursive_runs = segments.df, []
    if len(anchor_lengths) > 1:
        anchor_sizes = segments.df.groupBy("anchor").agg(F.expr("sum(size) AS size"))
        skewed_anchors = Snapshot(
            anchor_sizes.where(f"size > {block_bytes}").select("anchor")
        )
        if skewed_anchors.n_rows:
            block_segments = lookup_join(
                segments.df, skewed_anchors, "anchor", "left_anti"
            )
            skewed_segments = lookup_join(
                segments.df, skewed_anchors, "anchor", "left_semi"
            )
            segment_texts = Snapshot(
                skewed_segments.selectExpr(
                    "anchor AS key1", "digest AS key2", "copies", "text"
                )
            )
            recursive_runs.append(
                _find_repeated_runs(
                    segment_texts.df, anchor_lengths[1:], length, block_bytes
                )
            )

    n_partitions = max(
        shuffle_partitions(keyed_texts.sparkSession),
        math.ceil(segments.n_bytes / _BYTES_PER_TASK),
    )
    blocks = (
        block_segments.select(*_SEGMENT_KEY, "copies", "text")
        .repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    search_partition = partial(_search_blocks, length=length, block_bytes=block_bytes)
    segment_spans = blocks.mapInArrow(
        search_partition, "anchor bigint, digest bigint, first int, end int"
    )
    segment_spans = segments.replaced_by(
        Snapshot(
            segment_spans.union(*recursive_runs) if recursive_runs else segment_spans
        )
    )
    joined_spans = shuffle_lookup_join(candidates.df, segment_spans.df, _SEGMENT_KEY)
    return _merged(
        joined_spans.selectExpr(
            *_KEY_COLUMNS, "start + first AS start", "start + end AS end"
        )
    )


def _find_candidate_segments(
    keyed_texts: DataFrame, anchor_length: int, length: int
) -> Snapshot:
    """Return the locations of segments whose anchor occurs more than once."""
    segments_col = apply_text_kernel(
        partial(_cut, anchor_length=anchor_length, length=length),
        _CUTS_SCHEMA,
        F.col("text"),
    )
    segments = Snapshot(
        with_struct_fields(keyed_texts, segments_col).selectExpr(
            *_KEY_COLUMNS, "copies", "inline(cuts)"
        )
    )
    anchor_counts = segments.df.groupBy("anchor").agg(
        F.expr("sum(copies * n_anchors) AS n")
    )
    candidates = lookup_join(
        segments.df.drop("n_anchors"),
        anchor_counts.where("n > 1").select("anchor"),
        "anchor",
        "left_semi",
    )
    return segments.replaced_by(Snapshot(candidates))


def _deduplicate_segments(keyed_texts: DataFrame, candidates: DataFrame) -> Snapshot:
    """Return ``anchor, digest, copies, size, text`` for each distinct segment.

    The text is read from one occurrence, chosen deterministically so that a retry picks the same one.
    """
    distinct_segments = candidates.groupBy(*_SEGMENT_KEY, "size").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("min(struct(key1, key2, start)) AS place"),
    )
    segments_by_source = distinct_segments.groupBy("place.key1", "place.key2").agg(
        F.expr(
            "collect_list(struct(anchor, digest, copies, size, place.start)) AS wanted"
        )
    )
    segments_with_text = (
        shuffle_lookup_join(
            keyed_texts.drop("copies"), segments_by_source, _KEY_COLUMNS
        )
        .selectExpr("text", "inline(wanted)")
        .selectExpr(
            *_SEGMENT_KEY, "copies", "size", "substr(text, start + 1, size) AS text"
        )
    )
    return Snapshot(segments_with_text)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into maximal runs."""
    window_prefix = "PARTITION BY key1, key2 ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.distinct()
        .selectExpr("*", f"max(end) OVER ({window_prefix} 1 PRECEDING) AS reach")
        .selectExpr(
            "*", f"count_if(start > reach) OVER ({window_prefix} CURRENT ROW) AS run"
        )
        .groupBy(*_KEY_COLUMNS, "run")
        .agg(F.expr("min(start) AS start"), F.expr("max(end) AS end"))
        .drop("run")
    )


def _cut(texts: list[bytes], anchor_length: int, length: int) -> list[pa.Array]:
    """Split each text into segments. Every window belongs to exactly one segment."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_positions = _find_minimisers(data, length - anchor_length + 1)
    is_start = differs_from_previous(anchor_positions)
    is_start[offsets[offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) - 1 + length, offsets[text_indices + 1]
    )
    starts, ends, text_indices = (
        values[ends - starts >= length] for values in (starts, ends, text_indices)
    )
    anchors = _hash_spans(
        data, anchor_positions[starts], anchor_positions[starts] + anchor_length
    )

    # Periodic text repeats the same anchor every few bytes. Merge such runs, up to a bounded size.
    indices = np.arange(len(anchors))
    is_run_start = differs_from_previous(anchors) | differs_from_previous(text_indices)
    group_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_run_start))
        % _MAX_ANCHORS_PER_SEGMENT
        == 0
    )
    n_anchors = np.diff(group_starts, append=len(anchors))
    starts, ends, text_indices = (
        starts[group_starts],
        ends[group_starts + n_anchors - 1],
        text_indices[group_starts],
    )

    int_fields = [
        values.astype(np.int32)
        for values in (starts - offsets[text_indices], ends - starts, n_anchors)
    ]
    field_names = [*_SEGMENT_KEY, "start", "size", "n_anchors"]
    segments = pa.StructArray.from_arrays(
        [anchors[group_starts], _hash_spans(data, starts, ends), *int_fields],
        field_names,
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(offsets))), segments
        )
    ]


def _find_minimisers(data: bytes, width: int) -> np.ndarray:
    """Return, for each window of ``width`` positions, the leftmost position with the smallest 8-byte hash."""
    minima = (sliding_uint64_windows(data) + 1) * 0x9E3779B97F4A7C15
    minima &= 0xFFFFFFFF00000000
    minima |= np.arange(len(data), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block, n_bytes = [], 0
    for _, segments in itertools.groupby(
        read_records(batches), lambda segment: segment.anchor
    ):
        # Deduplicate: rows with the same ID and text emit their segments once per duplicate.
        for segment in set(segments):
            block.append(segment)
            n_bytes += len(segment.text)
        if n_bytes >= block_bytes:
            yield _search_block(block, length)
            block, n_bytes = [], 0
    if block:
        yield _search_block(block, length)


def _search_block(segments: Sequence[tuple], length: int) -> pa.RecordBatch:
    anchors, digests, copies, texts = zip(*segments)
    segment_indices, starts, ends = find_repeated_spans(texts, copies, length)
    columns = [
        np.array(anchors)[segment_indices],
        np.array(digests)[segment_indices],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(columns, names=[*_SEGMENT_KEY, "first", "end"])
