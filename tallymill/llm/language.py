"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton built from a language's sample text recognises every substring of that sample. A document
is split greedily into the longest phrases that the automaton accepts. The number of phrases times the log
of the sample length estimates the document's cross-entropy, and the language with the lowest is predicted.

Texts are lower-cased, and runs of non-letter ASCII characters become single spaces. Texts are parsed
in full, in 256-byte lanes processed in lockstep; phrases never cross a lane boundary.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import lengths_to_offsets
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    broadcast_model,
    utf8,
    with_struct_fields,
)

UNDETERMINED = "und"

_LANE_BYTES = 256
_MAX_LANGUAGES = 1000
_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PASSAGE_PATTERN = r"(?s).{1,120}\S{0,30}"
_PADDING, _FOREIGN = 0, 1
# For a text of n bytes, the maximum ratio of cross-entropy to baseline is _MAX_ENTROPY_RATIO + _LEEWAY / sqrt(n).
_MAX_ENTROPY_RATIO, _LEEWAY = 1.4, 6
_SHORT_LANE_BYTES = 64
_HELD_OUT_PARTS = 8
# Matches hashes, keys, URLs and email addresses, which carry no language signal.
_NON_WORD_PATTERN = re.compile(r"(?<![!-~])[!-~]*?(?:[0-9@]|://|[A-Z]{16})[!-~]*+")


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = 1000,
    sample_bytes: int = 1 << 16,
) -> LanguageModel:
    """Fit a model on a bounded, deterministic sample of each language that depends only on the texts.

    Up to ``sample_documents`` distinct texts per language are sampled by hash and split into passages. Distinct
    passages are then sampled by hash until ``sample_bytes`` is reached. Each language uses about 200 times
    that much memory in each Python worker. Rows with a null language or no letters add no training text.
    Raises ValueError if there are more than 1,000 distinct labels.
    """
    df = labelled.select(
        exact_column(lang).cast("string").alias("lang"),
        exact_column(text).cast("string").alias("text"),
    )
    df = df.where("lang IS NOT NULL")
    stats_df = df.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64("text"))
    )
    stats = stats_df.limit(_MAX_LANGUAGES + 1).collect()
    counts = {name: n_rows for name, n_rows, _ in stats}
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang} has over {_MAX_LANGUAGES} values; they cannot all be languages."
        )
    if not counts:
        return LanguageModel({}, {})

    # Downsample by hash first to avoid sorting every row of a dominant language.
    # Duplicates share a hash, so the sampling rate is based on the distinct text count.
    sample_rates = F.create_map(
        *[
            F.lit(x)
            for name, _, n_texts in stats
            for x in (name, 2 * sample_documents / n_texts)
        ]
    )
    sampled_df = df.where(
        F.expr("pmod(xxhash64(text), 1000000007) / 1000000007")
        < sample_rates[F.col("lang")]
    ).distinct()
    passages = (
        sampled_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text)) AS place",
        )
        .where(f"place <= {sample_documents}")
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        .where(has_letter(F.col("passage")))
        .distinct()
        .selectExpr(
            "*",
            "sum(octet_length(passage)) OVER (PARTITION BY lang ORDER BY xxhash64(passage)) AS reach",
        )
        .where(f"reach - octet_length(passage) < {sample_bytes}")
    )
    samples = passages.groupBy("lang").agg(
        F.expr("array_join(array_sort(collect_list(passage)), ' ')")
    )
    return LanguageModel(dict(samples.collect()), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred, score, entropy`` to each document, without a shuffle.

    ``entropy`` is the predicted language's cross-entropy in bits per byte. ``score`` is its probability among
    the model's languages, times the fraction of the text's bytes that occur in its sample, so an unknown
    script scores near 0. Ties are broken by highest document count, then by language name.
    A text that is null or has no letters gets ``und``, a score of 0 and a null entropy, as does every
    text if the model has no languages. Duplicate rows each get a result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema_ddl = "lang_pred string, score double, entropy double"
    return with_struct_fields(
        docs,
        apply_text_kernel(
            lambda texts: model_bc.value.predict(texts), schema_ddl, utf8(text)
        ),
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the documents, unchanged, that are in one of the model's languages and score at least ``min_score``.

    The score only compares the model's languages, so a text is also dropped if its cross-entropy is far above their
    baseline: by 40% for a long text, and by 100% at 100 bytes. This rejects other languages in the same script and
    random letters, but can miss texts of only a few words and languages closely related to one in the model.
    Texts that mix the model's languages are kept, and hashes, keys, URLs and email addresses are not penalised.

    A language trained on less than 2 kB has no baseline cross-entropy and is filtered by score alone.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(has_letter(exact_column(text)))
    model_bc = broadcast_model(docs.sparkSession, model)
    baselines = model.usual_entropies()
    result_col = apply_text_kernel(
        lambda texts: [model_bc.value.accepts(texts, min_score, baselines)],
        "kept boolean",
        utf8("text"),
    )
    flagged_df = with_struct_fields(
        docs.select(F.struct("*").alias("document"), exact_column(text).alias("text")),
        result_col,
    )
    return flagged_df.where("kept").select("document.*")


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


class LanguageModel:
    """Sample text and a document count per language. Automata are built lazily, once per worker."""

    def __init__(
        self, samples: Mapping[str, str], n_documents: Mapping[str, int]
    ) -> None:
        self.languages = sorted(samples)
        self._samples = [normalise(samples[language]) for language in self.languages]
        self._log_priors = np.log(
            [n_documents[language] for language in self.languages]
        )

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(sample) for sample in self._samples]

    def predict(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, score and cross-entropy of each text."""
        decoded = [text.decode(errors="ignore") for text in texts]
        valid_rows = [
            row for row, text in enumerate(decoded) if any(map(str.isalpha, text))
        ]
        languages, scores, entropies = (
            np.full(len(texts), value, object) for value in (UNDETERMINED, 0.0, None)
        )
        if valid_rows and self.languages:
            predictions = self._cross_parse(
                [normalise(decoded[row]) for row in valid_rows]
            )
            languages[valid_rows], scores[valid_rows], entropies[valid_rows] = (
                predictions
            )
        return languages, scores, entropies

    def usual_entropies(self) -> dict[str, float]:
        """Return each language's baseline cross-entropy, measured on held-out labelled text."""
        return dict(zip(self.languages, map(_held_out_entropy, self._samples)))

    def accepts(
        self, texts: Sequence[bytes], min_score: float, baselines: Mapping[str, float]
    ) -> np.ndarray:
        """Return a mask of the texts that reach ``min_score`` and whose cross-entropy is not far above the baseline."""
        languages, scores, entropies = self.predict(texts)
        accepted = np.array(
            [
                entropy is not None and score >= min_score
                for score, entropy in zip(scores, entropies)
            ],
            bool,
        )
        outliers = [
            row
            for row in np.flatnonzero(accepted)
            if entropies[row] > _MAX_ENTROPY_RATIO * baselines[languages[row]]
        ]
        if outliers:
            words = [
                _extract_informative_words(texts[row].decode(errors="ignore"))
                for row in outliers
            ]
            accepted[outliers] = self._is_usual(
                words, np.array([baselines[language] for language in self.languages])
            )
        return accepted

    def _is_usual(self, texts: Sequence[bytes], baselines: np.ndarray) -> np.ndarray:
        """Check cross-entropy against the baseline of each short lane's best language, since a text may mix languages."""
        lanes, lane_offsets = _split_into_lanes(texts, _SHORT_LANE_BYTES)
        phrase_counts = np.column_stack(
            [automaton.count_phrases(lanes) for automaton in self._automata]
        )
        bits = phrase_counts * np.log2([len(sample) for sample in self._samples])
        sizes = np.array([len(text) for text in texts])
        ratios = (
            np.add.reduceat(
                bits.min(axis=1) / baselines[bits.argmin(axis=1)], lane_offsets
            )
            / sizes
        )
        return ratios <= _MAX_ENTROPY_RATIO + _LEEWAY / np.sqrt(sizes)

    def _cross_parse(
        self, texts: Sequence[bytes]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        lanes, lane_offsets = _split_into_lanes(texts, _LANE_BYTES)
        phrase_counts = [
            np.add.reduceat(automaton.count_phrases(lanes), lane_offsets)
            for automaton in self._automata
        ]
        nats = np.column_stack(phrase_counts) * np.log(
            [len(sample) for sample in self._samples]
        )
        costs = nats - self._log_priors
        best_indices = costs.argmin(axis=1)
        probability = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        coverage = [
            self._automata[index].known_share(text)
            for index, text in zip(best_indices, texts)
        ]
        bits_per_byte = (
            nats[np.arange(len(texts)), best_indices]
            / math.log(2)
            / [len(text) for text in texts]
        )
        return (
            [self.languages[index] for index in best_indices],
            probability * coverage,
            bits_per_byte,
        )


class SuffixAutomaton:
    """Automaton of all substrings of a sample, stored as a transition table in which a mismatch starts a new phrase.

    Each entry is twice the table offset of the next state, plus 1 if the byte starts a phrase.
    """

    def __init__(self, sample: bytes) -> None:
        self._alphabet = bytes(sorted(set(sample)))
        width = len(self._alphabet) + 2
        self._column_of = np.full(256, _FOREIGN, np.int32)
        self._column_of[0] = _PADDING
        self._column_of[list(self._alphabet)] = np.arange(2, width)

        transitions = _build_suffix_transitions(sample)
        edges = [
            (state, byte, target)
            for state, targets in enumerate(transitions)
            for byte, target in targets.items()
        ]
        states, symbols, targets = np.array(edges, np.int32).T
        columns = self._column_of[symbols]
        entries = 2 * width * targets
        self._between_phrases = len(transitions) * width
        restart_row = np.full(width, 2 * self._between_phrases + 1, np.int32)
        restart_row[_PADDING] -= 1
        restart_row[columns[states == 0]] = entries[states == 0] + 1
        table = np.tile(restart_row, (len(transitions) + 1, 1))
        table[states, columns] = entries
        self._table = table.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each column of ``lanes``. Zero bytes are padding."""
        states = np.full(lanes.shape[1], self._between_phrases, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for symbols in lanes:
            entries = self._table.take(states + self._column_of.take(symbols))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts

    def known_share(self, text: bytes) -> float:
        """Return the fraction of a text's non-space bytes that occur in the sample."""
        return 1 - len(text.translate(None, self._alphabet)) / (
            len(text) - text.count(b" ")
        )


def normalise(text: str) -> bytes:
    """Return the lower-cased words as UTF-8 bytes, joined and padded with single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TABLE).split(), b""]
    )


def _extract_informative_words(text: str) -> bytes:
    """Normalise a text, dropping tokens with no language signal and collapsing consecutive duplicate words."""
    words = normalise(_NON_WORD_PATTERN.sub(" ", text)).split()
    return b" ".join([b"", *[word for word, _ in itertools.groupby(words)], b""])


def _split_into_lanes(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded columns of ``width`` bytes. Return the matrix and each text's first column index."""
    padded = [text + bytes(-len(text) % width) for text in texts]
    lane_offsets = lengths_to_offsets([len(text) // width for text in padded])[:-1]
    return (
        np.ascontiguousarray(
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width).T
        ),
        lane_offsets,
    )


def _held_out_entropy(sample: bytes) -> float:
    """Return the median bits per byte of lanes held out from the sample's middle, or infinity if it is too short."""
    start = len(sample) // 2
    size = len(sample) // (_HELD_OUT_PARTS * _LANE_BYTES) * _LANE_BYTES
    if not size:
        return math.inf
    train_text = sample[:start] + sample[start + size :]
    phrase_counts = SuffixAutomaton(train_text).count_phrases(
        _split_into_lanes([sample[start : start + size]], _LANE_BYTES)[0]
    )
    return float(np.median(phrase_counts)) * math.log2(len(train_text)) / _LANE_BYTES


def _build_suffix_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton online (Blumer et al., 1985) and return each state's transitions."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
