"""Repeated substring detection in a block of texts, using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed by breadth-first backward extension of suffix array
intervals, which yields them in increasing order (Beller, Gog, Ohlebusch and Schnattinger, 2013). The
search stops at the minimum match length: adjacent suffixes with no LCP value by then share a prefix
at least that long.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallymill.llm.arrays import (
    differs_from_previous,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)

MAX_BLOCK_BYTES = (1 << 21) - 1

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def find_repeated_spans(
    texts: Sequence[bytes], copy_counts: Sequence[int], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``text index, start, end`` arrays for the maximal spans covered by repeated ``length``-byte substrings.

    ``copy_counts`` gives the number of identical copies that each text represents. Matches never cross
    text boundaries.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = lengths_to_offsets(sizes)
    symbols = (
        np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[offsets[1:] - 1] = _SEPARATOR
    symbols[-1] = _END

    suffix_array = build_suffix_array(symbols)
    shares_prefix = build_bounded_lcp_array(symbols[suffix_array - 1], length) == length
    is_repeated = np.repeat(np.array(copy_counts) > 1, sizes)
    is_repeated[suffix_array[shares_prefix[:-1] | shares_prefix[1:]]] = True
    starts = np.flatnonzero(
        is_repeated & (np.arange(len(symbols)) + length < np.repeat(offsets[1:], sizes))
    )
    starts, ends = merge_spans(starts, starts + length)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return text_indices, starts - offsets[text_indices], ends - offsets[text_indices]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel.

    Each sort key is packed with its position into one 64-bit integer, which limits the block size.
    """
    n = len(symbols)
    position_bits = len(symbols).bit_length()
    if n > MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} symbols.")
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    code_bits = max(1, int(codes[-1]).bit_length())
    prefix_length = (63 - position_bits) // code_bits
    padded = np.append(codes[symbols], np.zeros(prefix_length, np.int64))
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys <<= code_bits
        keys |= padded[shift : shift + n]

    ranks = np.empty(n, np.int64)
    rows = np.arange(n)
    tied_suffixes = np.arange(n)
    while len(rows):
        packed = np.sort(keys << position_bits | tied_suffixes)
        tied_suffixes = packed & ((1 << position_bits) - 1)
        is_run_start = differs_from_previous(packed >> position_bits)
        ranks[tied_suffixes] = run_ranks = np.maximum.accumulate(rows * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (
            run_ranks[unresolved] << position_bits
            | ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    suffix_array = np.empty(n, np.int64)
    suffix_array[ranks] = np.arange(n)
    return suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the LCP array from a BWT, capping values at ``limit``.

    Entry i is the length of the common prefix of sorted suffixes i - 1 and i. The first and last
    entries have only one adjacent suffix and are 0.
    """
    n = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_bucket_start = differs_from_previous(bwt[order])
    lf_mapping, previous_occurrence, next_occurrence = np.empty((3, n), np.int32)
    lf_mapping[order] = np.arange(n)
    previous_occurrence[order] = np.where(is_bucket_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_bucket_start, -1), n, np.roll(order, -1)
    )

    lcp = np.full(n + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for depth in range(limit):
        # LF-mapping a symbol's first and last row in an interval gives the interval extended by that symbol.
        # The new intervals are disjoint, so their starts and ends stay aligned when sorted independently.
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows.compress(
            previous_occurrence.take(rows) < starts.repeat(sizes)
        )
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(sizes))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_unvisited = lcp.take(ends) == limit
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp
