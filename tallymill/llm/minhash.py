"""Word shingling and MinHash signatures using one-permutation hashing with optimal densification.

A single hash function partitions a set's shingles into bins, and each bin keeps its minimum (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, 2017). Two signatures then match in a bin with probability equal to the sets' Jaccard similarity.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np

from tallymill.llm.arrays import (
    differs_from_previous,
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)

_BYTE_KINDS = bytes(not bytes([byte]).isspace() for byte in range(256))
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_PROBES_PER_BATCH = 8


def compute_shingle_sets(
    texts: Sequence[bytes], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with at least one but
    fewer than ``n_words`` words yields a single shingle.
    """
    word_hashes, offsets = hash_words([text.lower() for text in texts], _BYTE_KINDS)
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, n_words))
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n_words):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingles = splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = differs_from_previous(shingles)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a signature of ``n_bins`` hashes per set from ``compute_shingle_sets``, all zeros for an empty set."""
    signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    is_occupied = np.zeros(signatures.shape, bool)
    # Bins are hash ranges and shingles are sorted, so the first shingle in each bin is its minimum.
    flat_bins = offsets_to_parent_indices(offsets) * n_bins + (
        (shingles >> 32) * n_bins >> 32
    ).astype(np.int64)
    bin_starts = np.flatnonzero(differs_from_previous(flat_bins))
    signatures.flat[flat_bins[bin_starts]], is_occupied.flat[flat_bins[bin_starts]] = (
        shingles[bin_starts],
        True,
    )

    rows, bins = np.nonzero(~is_occupied & is_occupied.any(axis=1, keepdims=True))
    probe_seeds = np.arange(n_bins * _PROBES_PER_BATCH, dtype=np.uint64).reshape(
        n_bins, -1
    )
    while len(rows):
        probes = (splitmix64(probe_seeds) % n_bins).astype(np.int64)[bins]
        hits = is_occupied[rows[:, None], probes]
        found = hits.any(axis=1)
        signatures[rows[found], bins[found]] = signatures[
            rows[found], probes[found, hits[found].argmax(axis=1)]
        ]
        rows, bins = rows[~found], bins[~found]
        probe_seeds += probe_seeds.size
    return signatures


def band_buckets(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit LSH bucket id. Different bands use different buckets."""
    buckets = np.arange(signatures.shape[1] // band_size, dtype=np.uint64)
    for band_offset in range(band_size):
        buckets = splitmix64(
            splitmix64(buckets) + signatures[:, band_offset::band_size]
        )
    return buckets.view(np.int64)
