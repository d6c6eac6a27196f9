import hashlib
import itertools
import json
import os
import random
import string
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm import bpe, queries
from tallymill.llm.bpe import BytePairCodec, MergeTable, decode_tokens, encode_texts
from tallymill.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text, make_documents_df
from tests.support import assert_rows_equal, data_dir, make_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sa1.İΣß́😀中\0",
    "  ",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|",
    "aaa",
]


def vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    return BytePairCodec.from_file(vocabulary_path(request.param)), Tokenizer.from_file(
        str(vocabulary_path(request.param))
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    encoded = codec.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected
    assert codec.decode(encoded) == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_merges_apply_by_rank_then_left_to_right_within_word_boundaries():
    table = MergeTable([(1, 1, 5), (2, 1, 6), (5, 5, 7)])
    symbols, word_ids = table.merge(
        np.array([2, 1, 1, 1, 1, 1, 1, 2, 2, 1]),
        np.array([0, 0, 0, 0, 0, 0, 1, 1, 2, 2]),
    )
    assert (symbols.tolist(), word_ids.tolist()) == (
        [2, 7, 1, 1, 2, 6],
        [0, 0, 0, 1, 1, 2],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_random_texts_match_reference_tokenizer(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_trailing_whitespace_is_independent_of_next_text_or_special_token(both):
    assert_matches_reference_tokenizer(
        both, ["\n\n", "'", "end\n\n", "start", "end\n\n<|endoftext|>start", ""]
    )


def test_unicode_and_very_long_words_match_reference_tokenizer(both):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 61),
        *range(0xE000, sys.maxunicode, 211),
    ]
    texts = [f"a{c} {c}{c}1 .{c}" for c in map(chr, code_points)]
    assert_matches_reference_tokenizer(
        both, [*texts, "a" * 20_001, generate_text(1, 3000).replace(" ", "")]
    )


def reference_bpe_merge(merges, symbols):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(symbols))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[rank][2], *symbols[pos + 2 :]]
    return symbols


def test_words_much_longer_than_any_token_match_sequential_merging():
    for seed in range(300):
        rng, pair_to_id = random.Random(seed), {}
        for _ in range(rng.randint(1, 12)):
            pair_to_id.setdefault(
                tuple(rng.choices(range(3 + len(pair_to_id)), k=2)), 3 + len(pair_to_id)
            )
        merges = [(*pair, merged) for pair, merged in pair_to_id.items()]
        words = [
            np.repeat(
                rng.choices(range(3), k=n), rng.choices([1, 1, 2, 19], k=n)
            ).tolist()
            for n in (2, 40, 9)
        ]
        word_ids = np.repeat(range(len(words)), list(map(len, words)))
        symbols, word_ids = MergeTable(merges).merge(np.concatenate(words), word_ids)
        for word_id, word in enumerate(words):
            assert symbols[word_ids == word_id].tolist() == reference_bpe_merge(
                merges, word
            )


def test_single_long_word_needs_few_merge_rounds(both, monkeypatch):
    calls, original_fn = [], bpe._without_overlaps
    monkeypatch.setattr(
        bpe, "_without_overlaps", lambda *args: calls.append(1) or original_fn(*args)
    )
    assert_matches_reference_tokenizer(
        both, ["".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))]
    )
    assert len(calls) < 500


def test_cache_eviction_does_not_change_results(both, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 10)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            both, [generate_text(seed, 30) + "<|endoftext|>"]
        )


def test_rejects_unsupported_options_that_affect_token_ids():
    spec = json.loads(vocabulary_path("byte_bpe_50k").read_text())
    for override in {"model": spec["model"] | {"dropout": 0.1}}, {
        "pre_tokenizer": {"type": "Whitespace"}
    }:
        with pytest.raises(ValueError, match="Unsupported"):
            BytePairCodec(spec | override)
    with pytest.raises(ValueError, match="Unsupported"):
        BytePairCodec(
            spec | {"pre_tokenizer": spec["pre_tokenizer"] | {"add_prefix_space": True}}
        )


def test_encode_decode_round_trip_handles_edge_cases(spark):
    codec = BytePairCodec.from_file(vocabulary_path("byte_bpe_50k"))
    texts = [None, "", " É\n\n😀 ", " É\n\n😀 ", generate_text(1, 300_000)]
    docs_df = make_documents_df(spark, texts).withColumn("N_TOKENS", F.lit("mine"))
    actual = collect_sorted(
        decode_tokens(encode_texts(docs_df, codec).drop("text"), codec)
    )
    assert [row["decoded"] for row in actual] == [text or "" for text in texts]
    assert [row["n_tokens"] for row in actual[:2]] == [0, 0]
    assert_rows_equal(encode_texts(docs_df.limit(0), codec), [])
    invalid_tokens_df = make_df(
        spark,
        [(None,), (np.array([64, 999_999, 65], "<u4").tobytes(),)],
        "token_ids binary",
    )
    assert_rows_equal(
        decode_tokens(invalid_tokens_df, codec).select("decoded"), [("",), ("ab",)]
    )


def test_sample_document_digests_match_reference_tokenizer(spark):
    reference = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k")))
    expected = []
    for row in collect_sorted(read_table(spark, data_dir("sf0.001"), "documents")):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows_equal(queries.token_digests(spark, data_dir("sf0.001")), expected)
