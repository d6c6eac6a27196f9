import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import quality, queries
from tallymill.llm.network import fit_mlp, fit_temperature
from tallymill.llm.quality import (
    fit_quality_model,
    fit_word_vectors,
    pool_word_vectors,
    score_quality,
)
from tallymill.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text, make_documents_df
from tests.support import assert_rows_equal, data_dir, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_recall_per_class(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = (
        queries.quality_scores(spark, input_dir)
        .where("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    recall = dict(
        predictions_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.85


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, ["the cat sat down", "the dog sat down", "buy pills now online", None]
    )
    vectors = fit_word_vectors(docs_df.coalesce(1))
    cat, dog, pills = pool_word_vectors(vectors, [b"cat", b"dog", b"pills"])[
        :, : vectors.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ pills < 0.5
    assert np.array_equal(vectors, fit_word_vectors(docs_df.repartition(3)))


def test_vector_table_scales_with_vocabulary_up_to_size_limit(spark):
    docs_df = make_documents_df(
        spark, [" ".join(f"w{i}x{j}" for j in range(5000)) for i in range(10)] * 2
    ).coalesce(2)
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    assert len(fit_quality_model(docs_df, labels_df).vectors) == pytest.approx(
        4 * 50_000, rel=0.05
    )
    capped_vectors = fit_quality_model(
        docs_df, labels_df, max_table_bytes=40_000 * 48 * 4
    ).vectors
    assert capped_vectors.shape == (40_000, 48)
    assert np.array_equal(
        capped_vectors, fit_quality_model(docs_df, labels_df, n_slots=40_000).vectors
    )


def test_batched_pooling_matches_unbatched_pooling(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(64, 4)).astype("f")
    texts = [generate_text(1, 100).encode(), b""]
    unbatched = pool_word_vectors(vectors, texts)
    monkeypatch.setattr(quality, "_WORDS_POOLED_AT_ONCE", 7)
    assert pool_word_vectors(vectors, texts) == pytest.approx(unbatched, abs=1e-5)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    predicted = (
        fit_mlp(features[:1000], labels[:1000]).probabilities(features[1000:]) > 0.5
    )
    assert (predicted == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_documents_and_labels(spark):
    texts = [
        generate_text(i, 60).replace(" ", " " if i % 2 else " $$$ ") for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(60)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (999, 1),
    ]
    model = fit_quality_model(
        make_documents_df(spark, texts),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=50,
    )
    clean_text = generate_text(100, 60)
    spam_text = generate_text(101, 60).replace(" ", " $$$ ")
    docs_df = make_documents_df(
        spark, [None, "", clean_text, clean_text, spam_text, generate_text(1, 300_000)]
    ).withColumn("score", F.lit("mine"))
    scores = [row["score"] for row in collect_sorted(score_quality(docs_df, model))]
    assert scores[0] == scores[1] and scores[2] == scores[3] > 0.7 > 0.3 > scores[4]
    assert all(0 <= score <= 1 for score in scores)
    assert_rows_equal(score_quality(docs_df.limit(0), model), [])


def test_scores_are_constant_when_training_data_lacks_a_class(spark):
    docs_df = make_documents_df(spark, ["a b", "c"])
    untrained_model = fit_quality_model(
        docs_df.limit(0), make_df(spark, [], LABELS_SCHEMA)
    )
    single_class_model = fit_quality_model(
        docs_df, make_df(spark, [(0, 1), (1, 1)], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(docs_df, untrained_model).select("score"), [(0.5,), (0.5,)]
    )
    assert_rows_equal(
        score_quality(docs_df, single_class_model).select("score"), [(0.75,), (0.75,)]
    )
