"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the sequence that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash_words(
    texts: Sequence[bytes], byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets of each text within it.

    ``byte_classes`` maps each byte value to a character class. A word is a run of bytes of the same
    non-zero class. The space character must map to class 0.
    """
    data = b" ".join([b"", *texts, b""])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(differs_from_previous(classes))
    is_word = classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    lengths = ends - starts
    windows = sliding_uint64_windows(data)

    hashes = splitmix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = (
        splitmix64(hashes[over_8_bytes]) ^ windows[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return splitmix64(hashes), np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
