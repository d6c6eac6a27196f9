import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.bwt import (
    build_bounded_lcp_array,
    find_repeated_spans,
    build_suffix_array,
)
from tallymill.llm.repeats import remove_repeats
from tallymill.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text, make_documents_df
from tests.support import assert_rows_equal, data_dir, make_df


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", removal_mask)], bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_spans_and_kept_bytes(df):
    return [
        ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in collect_sorted(df)
    ]


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=150)
    | st.text("ab", max_size=4).map(lambda text: text * 40),
    st.integers(1, 12),
)
def test_suffix_array_and_bwt_lcp_array_match_brute_force(text, limit):
    data = text.encode() + b"\0"
    symbols = np.frombuffer(data, np.uint8)
    sorted_suffixes = sorted(data[i:] for i in range(len(data)))
    suffix_array = build_suffix_array(symbols)
    assert [data[i:] for i in suffix_array] == sorted_suffixes
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in itertools.pairwise(sorted_suffixes)
    ]
    assert build_bounded_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("a \0", max_size=14), min_size=1, max_size=5), st.integers(1, 5)
)
def test_matches_within_block_do_not_cross_text_boundaries(texts, length):
    actual = zip(
        *find_repeated_spans(
            [text.encode() for text in texts], [1] * len(texts), length
        )
    )
    assert list(actual) == [
        (i, *span)
        for i, (spans, _) in enumerate(brute_force_remove_repeats(texts, length))
        for span in spans
    ]


def test_matches_brute_force_when_frequent_anchors_exceed_block_size(spark, any_scale):
    rng = random.Random(0)
    passages = [
        generate_text(seed, n, "bb") for seed, n in enumerate([3, 5, 6, 8, 30])
    ] + ["ab" * 25, "é" * 21]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng.random(), 4)])
            for _ in range(rng.randint(0, 5))
        )
        + generate_text(seed, 3)
        for seed in range(150)
    ]
    texts += [texts[0]] * 50 + [None, "", "z" * 39, "y" * 40, "x" * 41, "w" * 3000]
    result_df = remove_repeats(
        make_documents_df(spark, texts), min_length=40, block_bytes=300
    )
    assert collect_spans_and_kept_bytes(result_df) == list(
        brute_force_remove_repeats(texts, 40)
    )


def test_handles_duplicate_and_null_ids_column_name_conflicts_and_long_texts(spark):
    long_text = generate_text(1, 400_000)
    duplicated_text = generate_text(2, 60)
    unique_text = generate_text(3, 60)
    rows = [
        (1, long_text),
        (1, f"é{long_text[-200:]}"),
        (2, duplicated_text),
        (2, duplicated_text),
        (None, unique_text),
        (None, f"#{unique_text[:199]}"),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"SPANS": F.lit(0), "data": F.lit("mine")}
    )
    expected = [
        (1, 200),
        (1, 200),
        (2, len(duplicated_text)),
        (2, len(duplicated_text)),
        (None, 0),
        (None, 0),
    ]
    assert_rows_equal(
        remove_repeats(docs_df).where("data = 'mine'").select("doc_id", "n_removed"),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert_rows_equal(remove_repeats(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError):
        remove_repeats(make_documents_df(spark, []), min_length=3)


def test_sample_document_digests_match_brute_force(spark):
    docs = collect_sorted(read_table(spark, data_dir("sf0.001"), "documents"))
    expected = []
    for row, (spans, kept_bytes) in zip(
        docs, brute_force_remove_repeats([row["text"] for row in docs], 200)
    ):
        n_bytes = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, data_dir("sf0.001")), expected)
