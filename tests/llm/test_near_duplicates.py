import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import near_duplicates
from tallymill.llm.minhash import compute_shingle_sets, compute_signatures
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    generate_text,
    generate_words,
    make_documents_df,
    reference_connected_components,
)
from tests.support import assert_rows_equal, make_df

WORDS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "a\0",
    "x" * 9,
    "x" * 10,
    "y" * 8 + "1" + "y" * 8,
    "y" * 17,
    "\xa0",
]


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def brute_force_near_duplicates(texts, n):
    shingle_sets = [get_shingles(text, n) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = reference_connected_components(len(shingle_sets), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def generate_near_duplicates(n_clusters, cluster_size):
    """Generate clusters of texts by successive word edits, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(0), []
    for cluster_id in range(n_clusters):
        variants = [generate_words(cluster_id, rng.randint(30, 120))]
        while len(variants) < cluster_size:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*WORDS, "\n", "\t\x0b"]), max_size=7).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    shingles, offsets = compute_shingle_sets([text.encode() for text in texts], 3)
    hashed_sets = [
        set(shingles[start:end]) for start, end in itertools.pairwise(offsets)
    ]
    exact_sets = [get_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, exact_sets))
    assert [len(hashed_sets[0] & other) for other in hashed_sets] == [
        len(exact_sets[0] & other) for other in exact_sets
    ]


@pytest.mark.parametrize("n_words", [5, 50, 1000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    lengths = n_words, n_words * 4 // 5
    texts = [
        " ".join(f"w{pair}.{i}" for i in range(n)).encode()
        for pair in range(200)
        for n in lengths
    ]
    signatures = compute_signatures(*compute_shingle_sets(texts, 1), 160)
    assert signatures.all() and (
        signatures[::2] == signatures[1::2]
    ).mean() == pytest.approx(0.8, abs=0.01)


def test_matches_brute_force(spark, any_scale):
    boilerplate = [
        f"{generate_text(77, 60)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 160)
    ]
    boundary_cases = [
        "a b c d e f g h",
        "A b c d e f g",
        "a b c d e",
        "a  b",
        "A\tB",
        "é",
        "É",
    ]
    texts = [
        *generate_near_duplicates(6, 40),
        *boilerplate,
        *boundary_cases,
        *[generate_text(5, 9)] * 100,
        None,
        None,
        "",
        " ",
    ]
    assert_rows_equal(
        group_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(shingle_words=4)
        ),
        brute_force_near_duplicates(texts, 4),
    )


def test_matches_brute_force_when_all_documents_share_one_lsh_bucket(
    spark, cluster_scale, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "band_buckets",
        lambda signatures, _: np.zeros((len(signatures), 1), np.int64),
    )
    texts = generate_near_duplicates(8, 6)
    assert_rows_equal(
        group_near_duplicates(make_documents_df(spark, texts)),
        brute_force_near_duplicates(texts, 5),
    )


def test_keeps_one_document_per_group_regardless_of_ids_and_extra_columns(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 50)
    shared_prefix_text = f"{long_text[:300_000]} {generate_text(3, 100_000)}"
    retained_rows = [
        (1, long_text),
        (3, shared_prefix_text),
        (4, short_text),
        (None, short_text),
        (5, None),
        (6, None),
    ]
    docs_df = make_df(
        spark,
        [*retained_rows, (2, long_text + " more"), (4, short_text), (None, short_text)],
        "doc_id bigint, text string",
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumns({"kept": F.lit("mine"), "document": F.lit(1)})
    )
    assert_rows_equal(deduplicated_df, [(*row, "mine", 1) for row in retained_rows])


def test_handles_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(make_documents_df(spark, [])), [])
