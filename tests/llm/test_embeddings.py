import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.embeddings import QuantisedVectors, group_similar_vectors
from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def generate_clusters(dim, n_vectors=300):
    """Generate clusters with cosine similarities near 0.9 and one large component that makes quantisation coarse."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(6, dim)) * ([4] + [1] * (dim - 1))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(6, size=n_vectors)] + rng.normal(
        0, 0.38 / math.sqrt(dim), (n_vectors, dim)
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_similarity_bound_keeps_all_matches_and_prunes_dissimilar_pairs(width):
    vectors = generate_clusters(width)
    is_candidate = np.zeros((len(vectors),) * 2, bool)
    for row, candidates in QuantisedVectors.of(vectors).possible_partners(
        QuantisedVectors.of(vectors), 0.9
    ):
        is_candidate[row, candidates] = True
    assert (
        is_candidate[cosine_similarity_matrix(vectors) >= 0.9].all()
        and not is_candidate[cosine_similarity_matrix(vectors) < 0.84].any()
    )


def test_matches_brute_force_across_tiles(spark, any_scale):
    vectors = generate_clusters(32)
    vectors = np.concatenate(
        [vectors, vectors[:20], np.repeat(vectors[7:8], 100, axis=0)]
    )
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    roots = reference_connected_components(len(vectors), np.argwhere(adjacency))
    result_df = group_similar_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), tile_bytes=64 * 32
    )
    assert_rows_equal(
        result_df,
        [
            (i, int(adjacency[i].sum()) - 1, root, i == root)
            for i, root in enumerate(roots)
        ],
    )


def test_handles_edge_case_vectors_and_applies_threshold_at_full_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [1.0],
    ]
    rows = [
        (0, [1e-300, 0.0]),
        (1, make_unit_vector(0.9 + 1e-12, 1)),
        (2, make_unit_vector(0.9 - 1e-12, -1)),
        *[(3, [-1e300, 0.0])] * 2,
    ]
    vectors_df = make_df(
        spark,
        [*rows, (None, [1.0, 0.0]), *enumerate(unmatched_vectors, 10)],
        VECTORS_SCHEMA,
    )
    assert_rows_equal(
        group_similar_vectors(
            vectors_df.withColumns({"vector": F.lit(0), "n_links": F.lit("mine")})
        ),
        [
            (0, 1, 0, True),
            (1, 1, 0, False),
            (2, 0, 2, True),
            *[(3, 1, 3, True)] * 2,
            (None, 0, None, True),
        ]
        + [(i, 0, i, True) for i in range(10, 19)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(group_similar_vectors(make_df(spark, [], VECTORS_SCHEMA)), [])
