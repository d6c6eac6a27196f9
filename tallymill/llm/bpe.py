"""Byte-pair encoding (BPE) and decoding, with merges vectorised across words in NumPy.

The symbols of all words are stored in one flat array. Each iteration finds every word's lowest-ranked
pair by binary search over the sorted pair keys and merges it; finished words are dropped from the
array. Each worker caches the token ids of recent words, so only cache misses are merged.

A pair can only be invalidated by a token built from a nearby lower-ranked pair. For very long words,
each iteration therefore also merges every pair whose rank is the minimum within the maximum token
length, which produces the same ids in far fewer iterations.

Vocabularies are byte-level BPE files in the ``tokenizers`` format. That library is used only for
normalisation and for splitting non-Latin text, where results depend on its Unicode tables.
"""

from __future__ import annotations

import itertools
import json
import re
import sys
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tallymill.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallymill.llm.columns import (
    apply_text_kernel,
    broadcast_model,
    utf8,
    with_struct_fields,
)

_ID = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int32).max
_CACHE_BYTES, _BYTES_PER_ENTRY = 64 << 20, 120

# Bytes that can start a whitespace character in UTF-8.
_MAYBE_BLANK = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
# Code points below the combining marks (U+0300) behave the same in all Unicode versions in use.
_LATIN = "".join(map(chr, range(0x300)))
_BEYOND_LATIN = re.compile("[^\x00-\u02ff]")
# Default split pattern of the byte-level pre-tokenizer, used when the tokenizer file does not define one.
_DEFAULT_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PROBE = ["It's", " a\n", "\nprobe, ", " with", " 12", " .\n  ", " End" + _LATIN]


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each document, adding ``n_tokens`` and ``token_ids`` columns without a shuffle.

    ``token_ids`` is a binary column of little-endian uint32 values, the format that trainers read. No
    special tokens are added, but any that appear literally in the text are mapped to their ids. With
    ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. Null or empty text yields
    no tokens, long text is never truncated, and duplicate rows are preserved.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode_batch(texts: list[bytes]) -> list[list]:
        packed = broadcast_codec.value.encode(texts)
        columns = [[len(ids) // _ID.itemsize for ids in packed], packed]
        return (
            [*columns, broadcast_codec.value.decode(packed)] if round_trip else columns
        )

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return with_struct_fields(docs, apply_text_kernel(encode_batch, schema, utf8(text)))


def decode_tokens(
    encoded_df: DataFrame, codec: BytePairCodec, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` column.

    Special tokens are kept, unknown ids are skipped, and null decodes to an empty string.
    """
    broadcast_codec = broadcast_model(encoded_df.sparkSession, codec)
    return with_struct_fields(
        encoded_df,
        apply_text_kernel(
            lambda ids: [broadcast_codec.value.decode(ids)],
            "decoded string",
            utf8(token_ids),
        ),
    )


class MergeTable:
    """Lookup table of BPE merge rules ``left, right -> merged`` over symbol ids, given in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._reach = _max_token_length(merges)

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain and return the resulting symbols and their word ids.

        ``word_ids`` holds the word index of each symbol and must be sorted in ascending order.
        """
        symbols = symbols.astype(np.int64)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_starts = np.flatnonzero(differs_from_previous(word_ids))
            word_lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), word_lengths)
            keep = min_ranks != _NO_MERGE
            finished.append((symbols[~keep], word_ids[~keep]))

            if word_lengths.max() > 2 * self._reach:
                min_ranks = np.maximum(
                    min_ranks, _windowed_min_rank(ranks, self._reach)
                )
            lefts = _without_overlaps(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)), ranks
            )
            symbols[lefts] = self._merged[ranks[lefts]]
            keep[lefts + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[lefts] = True
            symbols = symbols[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            is_stale = is_stale[keep]
            stale_indices = np.flatnonzero(is_stale | np.roll(is_stale, -1))
            ranks[stale_indices] = self._pair_ranks(symbols, word_ids, stale_indices)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, lefts: np.ndarray
    ) -> np.ndarray:
        rights = np.minimum(lefts + 1, len(symbols) - 1)
        keys = symbols[lefts] << 32 | symbols[rights]
        order = np.argsort(keys)
        indices = np.empty_like(keys)
        indices[order] = np.searchsorted(self._keys, keys[order])
        is_mergeable = (
            (self._keys[indices] == keys)
            & (word_ids[lefts] == word_ids[rights])
            & (lefts < rights)
        )
        return np.where(is_mergeable, self._ranks[indices], _NO_MERGE)


class PreTokenizer:
    """Applies the normaliser and pre-tokenizer defined in a tokenizer file."""

    def __init__(self, spec: dict) -> None:
        self._spec = json.dumps(
            spec
            | {"added_tokens": [], "model": spec["model"] | {"vocab": {}, "merges": []}}
        )
        first_step = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        self._word = regex.compile(
            first_step.get("pattern", {}).get("Regex", _DEFAULT_WORD)
        )
        self._byte_of = _build_byte_decoder()
        self._normalised_latin = [self._normalise(character) for character in _LATIN]
        if [
            word for segment in _PROBE for word in self.split(segment)
        ] != self._split_any("".join(_PROBE)):
            raise ValueError(
                "Unsupported tokenizer: its words are not those of one pattern between blanks."
            )

    def split(self, text: str) -> list[str]:
        """Normalise text and split it into words. The text must not contain special tokens."""
        if _BEYOND_LATIN.search(text):
            return self._split_any(text)
        return self._word.findall(text.translate(self._normalised_latin))

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._spec)

    def _normalise(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)

    def _split_any(self, text: str) -> list[str]:
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._normalise(text))
        return [
            word.translate(self._byte_of).encode("latin-1").decode()
            for word, _ in words
        ]


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Raises ValueError for unsupported options that would change the ids."""

    def __init__(self, spec: dict) -> None:
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._splitter = PreTokenizer(spec)

        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
            or b"(?!)"
        )
        self._special_parts = {
            token: np.array(token_id, _ID).tobytes()
            for token, token_id in special_ids.items()
        }
        self._cache = dict(self._special_parts)
        self._cached_bytes = 0

        byte_decoder = _build_byte_decoder()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids, self._final_ids = np.zeros((2, 256), np.int64)
        for code_point, byte in byte_decoder.items():
            self._inner_ids[byte], self._final_ids[byte] = (
                vocab[chr(code_point)],
                vocab[chr(code_point) + suffix],
            )

        # If no decoder is configured, decoding joins the raw token strings with spaces.
        is_raw = spec["decoder"] is None
        self._separator = b" " if is_raw else b""
        id_to_bytes = {
            i: t.encode() if is_raw else t.translate(byte_decoder).encode("latin-1")
            for t, i in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a tokenizer JSON file on the driver. Executors do not need access to the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = dict(self._special_parts), 0
        segments, offsets = self._cut(texts)
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = list(map(self._cache.get, unique_segments))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, segment, ids in zip(
            cache_misses,
            unique_segments[cache_misses],
            self._encode_parts(unique_segments[cache_misses]),
        ):
            packed[index] = self._cache[segment] = ids
            self._cached_bytes += _BYTES_PER_ENTRY + len(segment) + len(ids)
        return _join_pieces(
            pa.array(packed, pa.binary()).take(segments.indices), offsets, b""
        )

    def decode(self, packed: Sequence[bytes]) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        ids = np.frombuffer(b"".join(packed), _ID)
        valid_indices = np.flatnonzero(ids < len(self._spellings))
        offsets = np.searchsorted(
            valid_indices,
            lengths_to_offsets([len(row) // _ID.itemsize for row in packed]),
        )
        texts = _join_pieces(
            self._spellings.take(ids[valid_indices]), offsets, self._separator
        )
        return [text.decode(errors="replace") for text in texts]

    def _cut(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded segments and return them with per-text offsets.

        Splits fall around special tokens and before the space or newline that directly precedes a word,
        so no token crosses a segment boundary.
        """
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        for text, start in zip(texts, text_offsets):
            for match in self._special.finditer(text):
                is_boundary[start + match.start()] = is_boundary[
                    start + match.end()
                ] = True
        # Whitespace at the end of a text or before a special token does not precede a word, so it is not split.
        whitespace = np.flatnonzero(
            ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & ~is_boundary[1:-1]
        )
        is_boundary[whitespace[~_MAYBE_BLANK[data[whitespace + 1]]]] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _encode_parts(self, segments: Sequence[bytes]) -> list[bytes]:
        words_per_segment = [
            self._splitter.split(segment.decode(errors="replace"))
            for segment in segments
        ]
        words = list(map(str.encode, itertools.chain.from_iterable(words_per_segment)))
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]

        ids, word_ids = self._merges.merge(symbols, offsets_to_parent_indices(offsets))
        byte_offsets = (
            np.searchsorted(
                word_ids, lengths_to_offsets(list(map(len, words_per_segment)))
            )
            * _ID.itemsize
        )
        packed = ids.astype(_ID).tobytes()
        return [
            packed[start:end]
            for start, end in itertools.pairwise(byte_offsets.tolist())
        ]


def _join_pieces(
    pieces: pa.Array, offsets: np.ndarray, separator: bytes
) -> list[bytes]:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, pieces), separator
    ).to_pylist()


def _max_token_length(merges: Sequence[tuple[int, int, int]]) -> int:
    """Return the maximum token length in symbols, or ``sys.maxsize`` if a token is used before a merge creates it."""
    token_lengths, used_ids = {}, set()
    for left, right, merged in merges:
        used_ids.update((left, right))
        if merged in used_ids:
            return sys.maxsize
        token_lengths[merged] = max(
            token_lengths.get(merged, 0),
            token_lengths.get(left, 1) + token_lengths.get(right, 1),
        )
    return max(token_lengths.values(), default=1)


def _windowed_min_rank(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Return, for each position, the minimum rank in a window extending at least ``reach`` to either side."""
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), reach)), 1, "edge"
    )
    return np.minimum.reduce(
        [block_mins[:-2], block_mins[1:-1], block_mins[2:]]
    ).repeat(reach)[: len(ranks)]


def _without_overlaps(lefts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Drop overlapping merges by keeping every other pair in a run of equal pairs, as in "aaaa".

    Runs merge from the left, so candidates that begin partway through a run are deferred.
    """
    indices = np.arange(len(lefts))
    run_starts = np.maximum.accumulate(
        np.where(differs_from_previous(lefts - indices), indices, 0)
    )
    first_lefts = lefts[run_starts]
    return lefts[
        ((lefts - first_lefts) % 2 == 0)
        & (ranks[first_lefts - 1] != ranks[first_lefts])
    ]


def _build_byte_decoder() -> dict[int, int]:
    """Map code points to bytes: visible Latin-1 maps to itself, and other bytes use code points from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 32
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return dict(zip(visible_bytes, visible_bytes)) | dict(
        enumerate(remapped_bytes, 256)
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{option} on {token['content']}"
            for token in spec["added_tokens"]
            if token[option]
        ]
    unsupported += [
        f"a blank in {t['content']!r}"
        for t in spec["added_tokens"]
        if re.search(r"\s", t["content"])
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        unsupported.append("not byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer: {', '.join(unsupported)}.")
