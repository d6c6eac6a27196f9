"""A document quality classifier built on random-indexing word vectors (Kanerva et al., 2000).

Every word has a fixed sparse index vector of random signs. Its learned vector is the sum of its
context words' index vectors over the whole corpus, which takes one pass and no labels. Vectors
are pooled per document, and a small MLP maps the pooled features to a probability.

Tokenization preserves case and treats a run of punctuation as a word, since both help distinguish prose
from low-quality text. Words are hashed into slots, whose count scales with the vocabulary up to a memory limit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    differs_from_previous,
    hash_words,
    offsets_to_parent_indices,
    splitmix64,
)
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    broadcast_model,
    iter_text_slices,
    utf8,
    with_struct_fields,
)
from tallymill.llm.network import MLPClassifier, fit_mlp

_BYTE_KINDS = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_SIGNS_PER_INDEX_VECTOR = 2
_WORDS_POOLED_AT_ONCE = 1 << 13
_MIN_SLOTS = 1 << 15
_SLOTS_PER_WORD = 4
_MAX_TABLE_BYTES = 96 << 20
_SLOTS_PER_BLOCK = 1 << 10
_HASHES_PER_SKETCH = 1 << 12


@dataclass(frozen=True)
class QualityModel:
    """A word vector table with one row per hash slot, and the classifier trained on it."""

    vectors: np.ndarray
    network: MLPClassifier

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is high quality."""
        return self.network.probabilities(pool_word_vectors(self.vectors, texts))


def estimate_vocabulary_size(docs: DataFrame, *, text: str = "text") -> int:
    """Estimate the distinct word count with a k-minimum-values sketch: exact below 4,096, then within a few percent."""
    sketches = docs.select(utf8(text)).mapInArrow(_smallest_hashes, "hash bigint")
    min_hashes = (
        sketches.distinct()
        .orderBy("hash")
        .limit(_HASHES_PER_SKETCH)
        .toArrow()["hash"]
        .to_pylist()
    )
    return (
        len(min_hashes)
        if len(min_hashes) < _HASHES_PER_SKETCH
        else ((len(min_hashes) - 1) << 63) // min_hashes[-1]
    )


def fit_word_vectors(
    docs: DataFrame,
    *,
    text: str = "text",
    n_slots: int | None = None,
    max_table_bytes: int = _MAX_TABLE_BYTES,
    n_dimensions: int = 48,
    reach: int = 2,
) -> np.ndarray:
    """Learn unit vectors for ``n_slots`` hash slots, using a context window of ``reach`` words on each side.

    Words that hash to the same slot share a vector. The default is four slots per distinct word and at least
    32,768, capped by ``max_table_bytes`` (96 MiB holds 524,288). An explicit ``n_slots`` is used as is and
    skips the vocabulary estimation pass. Each Python worker needs about twice the table size in memory.

    Each task pre-aggregates into one table before the shuffle, so frequent words cause no skew. The sums are
    integers and do not depend on partitioning. A slot whose words have no context words stays zero.
    """
    if n_slots is None:
        target_slots = max(
            _SLOTS_PER_WORD * estimate_vocabulary_size(docs, text=text), _MIN_SLOTS
        )
        n_slots = min(
            target_slots, max_table_bytes // (n_dimensions * np.float32().nbytes)
        )
    if n_slots < 1:
        raise ValueError("The table of word vectors needs at least one slot.")
    sum_contexts = partial(
        _sum_contexts, n_slots=n_slots, n_dimensions=n_dimensions, reach=reach
    )
    vector_blocks = (
        docs.select(utf8(text))
        .mapInArrow(sum_contexts, "first bigint, n_cells bigint, sums binary")
        .repartition("first")
        .sortWithinPartitions("first")
        .mapInArrow(
            partial(_merge_and_normalise_vectors, n_dimensions=n_dimensions),
            "first bigint, vectors binary",
        )
        .toArrow()
    )
    vectors = np.zeros((n_slots, n_dimensions), np.float32)
    for start_slot, block in zip(
        vector_blocks["first"].to_pylist(), vector_blocks["vectors"]
    ):
        vectors[start_slot : start_slot + _SLOTS_PER_BLOCK] = np.frombuffer(
            block.as_py(), np.float32
        ).reshape(-1, n_dimensions)
    return vectors


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
    n_slots: int | None = None,
    max_table_bytes: int = _MAX_TABLE_BYTES,
) -> QualityModel:
    """Learn word vectors from all of ``docs``, then train the classifier on the documents labelled 0 or 1.

    At most ``max_examples`` labelled documents are sampled by hash. Other labels and null ids are
    ignored, and label rows are deduplicated. A document with both labels yields one example per class.
    If either class is missing, every text gets the same score, which is 0.5 if there are no labels.
    ``n_slots`` and ``max_table_bytes`` size the word vector table, as in ``fit_word_vectors``.
    """
    vectors = fit_word_vectors(
        docs, text=text, n_slots=n_slots, max_table_bytes=max_table_bytes
    )
    vectors_broadcast = broadcast_model(docs.sparkSession, _CompressedArray(vectors))
    doc_labels = labels.select(
        exact_column(doc_id).alias("id"),
        exact_column(label).cast("double").alias("label"),
    )
    doc_labels = (
        doc_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .withColumn("draw", F.xxhash64("id", "label"))
    )
    sampled_labels = F.broadcast(doc_labels.orderBy("draw").limit(max_examples))
    features = apply_text_kernel(
        lambda texts: [list(pool_word_vectors(vectors_broadcast.value, texts))],
        "features array<double>",
        F.col("text"),
    )
    examples = (
        with_struct_fields(
            docs.select(
                exact_column(doc_id).alias("id"), utf8(text).alias("text")
            ).join(sampled_labels, "id"),
            features,
        )
        .select("draw", "label", "features")
        .orderBy("draw", "features")
        .limit(max_examples)
        .toArrow()
    )
    vectors_broadcast.unpersist()
    n_features = pool_word_vectors(vectors, []).shape[1]
    return QualityModel(
        vectors,
        fit_mlp(
            _lists_to_matrix(examples["features"], n_features),
            examples["label"].to_numpy(),
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from each row's full text without a shuffle.

    A null text is scored as an empty string, and duplicate rows are each scored.
    """
    model_broadcast = broadcast_model(
        docs.sparkSession, replace(model, vectors=_CompressedArray(model.vectors))
    )
    return with_struct_fields(
        docs,
        apply_text_kernel(
            lambda texts: [model_broadcast.value.score(texts)],
            "score double",
            utf8(text),
        ),
    )


def pool_word_vectors(vectors: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Return a feature row per text: the mean word vector, four diversity measures and the log word count.

    The measures are the fraction of distinct vectors, the fraction that repeat one of the previous two, and
    the mean cosine similarity of all word pairs and of adjacent words. The mean alone cannot capture repetition.
    """
    slots, offsets = _hash_words_to_slots(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    squared_norms, adjacent_dot_products, n_distinct, n_repeats = np.zeros(
        (4, len(texts))
    )
    ones = np.ones(_WORDS_POOLED_AT_ONCE, np.float32)
    for row, (start, end) in enumerate(itertools.pairwise(offsets.tolist())):
        word_slots = slots[start:end]
        n_distinct[row] = differs_from_previous(np.sort(word_slots)).sum()
        n_repeats[row] = (
            (word_slots[2:] == word_slots[1:-1]) | (word_slots[2:] == word_slots[:-2])
        ).sum()
        for block_start in range(0, len(word_slots), _WORDS_POOLED_AT_ONCE):
            block_with_overlap = vectors.take(
                word_slots[block_start : block_start + _WORDS_POOLED_AT_ONCE + 1],
                axis=0,
            )
            block = block_with_overlap[:_WORDS_POOLED_AT_ONCE]
            sums[row] += ones[: len(block)] @ block
            squared_norms[row] += np.vdot(block, block)
            adjacent_dot_products[row] += np.vdot(
                block_with_overlap[1:], block_with_overlap[:-1]
            )
    n_words = np.diff(offsets).astype(float)
    means = (
        np.column_stack([sums, n_distinct, n_repeats]) / np.maximum(n_words, 1)[:, None]
    )
    mean_pairwise_cosine = ((sums**2).sum(axis=1) - squared_norms) / np.maximum(
        n_words * (n_words - 1), 1
    )
    return np.column_stack(
        [
            means,
            mean_pairwise_cosine,
            adjacent_dot_products / np.maximum(n_words - 1, 1),
            np.log1p(n_words),
        ]
    )


class _CompressedArray:
    """A wrapper that pickles an array compressed and unpickles as the original array.

    Each executor stores broadcasts on disk, and many entries in a word vector table are zero.
    """

    def __init__(self, array: np.ndarray) -> None:
        self._parts = (
            pa.compress(array.tobytes(), "zstd", asbytes=True),
            array.nbytes,
            array.dtype,
            array.shape,
        )

    def __reduce__(self) -> tuple:
        return _decompress, self._parts


def _decompress(
    data: bytes, n_bytes: int, dtype: np.dtype, shape: tuple[int, ...]
) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data, n_bytes, "zstd", asbytes=True), dtype
    ).reshape(shape)


def _hash_words_to_slots(
    texts: Sequence[bytes], n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts, _BYTE_KINDS)
    return (hashes % n_slots).astype(np.int64), offsets


def _smallest_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    min_hashes = np.zeros(0, np.int64)
    for texts in (batch.column(0) for batch in batches):
        for row_slice in iter_text_slices(texts):
            hashes = (
                hash_words(texts[row_slice].to_pylist(), _BYTE_KINDS)[0] >> 1
            ).astype(np.int64)
            if len(min_hashes) == _HASHES_PER_SKETCH:
                hashes = hashes[hashes < min_hashes[-1]]
            min_hashes = np.union1d(min_hashes, hashes)[:_HASHES_PER_SKETCH]
    yield pa.record_batch([min_hashes], names=["hash"])


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], n_slots: int, n_dimensions: int, reach: int
) -> Iterator[pa.RecordBatch]:
    random_bits = splitmix64(
        np.arange(1, _SIGNS_PER_INDEX_VECTOR * n_slots + 1, dtype=np.uint64)
    ).reshape(-1, n_slots)
    index_vectors = list(
        zip(
            (random_bits % n_dimensions).astype(np.int64),
            np.where(random_bits >> 63, 1, -1),
        )
    )
    context_sums = np.zeros((n_slots, n_dimensions), np.int64)
    for texts in (batch.column(0) for batch in batches):
        for row_slice in iter_text_slices(texts):
            slots, offsets = _hash_words_to_slots(texts[row_slice].to_pylist(), n_slots)
            text_indices = offsets_to_parent_indices(offsets)
            for distance in range(1, reach + 1):
                in_same_text = text_indices[distance:] == text_indices[:-distance]
                left_slots = slots[:-distance][in_same_text]
                right_slots = slots[distance:][in_same_text]
                for word_slots, context_slots in (left_slots, right_slots), (
                    right_slots,
                    left_slots,
                ):
                    for dimensions, signs in index_vectors:
                        np.add.at(
                            context_sums.ravel(),
                            word_slots * n_dimensions + dimensions[context_slots],
                            signs[context_slots],
                        )
    # Most of a task's partial sums are zero, so shuffle them as compressed blocks of slots.
    blocks = [
        {
            "first": start_slot,
            "n_cells": block.size,
            "sums": pa.compress(block.tobytes(), "zstd", asbytes=True),
        }
        for start_slot in range(0, n_slots, _SLOTS_PER_BLOCK)
        if (block := context_sums[start_slot : start_slot + _SLOTS_PER_BLOCK]).any()
    ]
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def _merge_and_normalise_vectors(
    batches: Iterator[pa.RecordBatch], n_dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums for each block of slots and normalise the vectors. Input must be sorted by block."""
    rows = (
        row
        for batch in batches
        for row_slice in iter_text_slices(batch.column("sums"))
        for row in batch[row_slice].to_pylist()
    )
    for (start_slot, n_cells), partial_sums in itertools.groupby(
        rows, lambda row: (row["first"], row["n_cells"])
    ):
        sums = sum(
            np.frombuffer(
                pa.decompress(partial_sum["sums"], 8 * n_cells, "zstd"), np.int64
            )
            for partial_sum in partial_sums
        )
        vectors = sums.astype(np.float32).reshape(-1, n_dimensions)
        # The signed square root dampens frequent context words, which would otherwise make all vectors similar.
        vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        yield pa.record_batch({"first": [start_slot], "vectors": [vectors.tobytes()]})


def _lists_to_matrix(list_array: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, width)
