import random
import string

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallymill.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text, make_documents_df
from tests.support import assert_rows_equal, data_dir, make_df


def count_greedy_phrases(text, sample):
    start = n_phrases = 0
    while start < len(text):
        match_length = max(
            n for n in range(len(text) - start + 1) if text[start : start + n] in sample
        )
        start, n_phrases = start + max(match_length, 1), n_phrases + 1
    return n_phrases


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_phrase_count_matches_greedy_parsing(sample, text):
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton(sample.encode()).count_phrases(padded_bytes) == [
        count_greedy_phrases(text, sample)
    ]


def test_breaks_ties_by_language_frequency_then_order():
    samples = {"x": "la la", "y": "la la", "z": "la la"}
    languages, scores, _ = LanguageModel(samples, {"x": 1, "y": 2, "z": 2}).predict(
        [b"la"]
    )
    assert (languages[0], round(scores[0], 6)) == ("y", 0.4)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = queries.predicted_languages(spark, input_dir).join(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    metrics = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "min(score)", "max(score)")
        .first()
    )
    assert metrics[0] >= 0.99 and 0 <= metrics[1] <= metrics[2] <= 1


def test_duplicate_texts_do_not_skew_training_sample(spark):
    distinct_df = make_df(
        spark,
        [(generate_text(i, 10), "aa") for i in range(200)],
        "text string, lang string",
    )
    duplicates_df = spark.range(200_000).select(
        F.lit(generate_text(0, 10)), F.lit("aa")
    )
    texts = [generate_text(i, 10).encode() for i in range(200)]
    baseline, with_duplicates = (
        fit_language_model(df).predict(texts)
        for df in (distinct_df, distinct_df.union(duplicates_df))
    )
    assert np.array_equal(baseline, with_duplicates)


def test_language_identification_handles_edge_cases(spark):
    examples = [
        (generate_text(i, 50, lang), lang) for i in range(20) for lang in ("aa", "bb")
    ]
    examples += [(None, "cc"), ("123", "cc"), ("ignored", None), *examples[:3]]
    model = fit_language_model(make_df(spark, examples, "text string, lang string"))
    mixed_language_text = f"{generate_text(1, 2000)} {generate_text(2, 300_000, 'bb')}"
    texts = [
        None,
        "",
        "12 + 3 …",
        generate_text(99, 9).upper(),
        mixed_language_text,
        "это другой язык",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", F.lit("mine"))

    actual = collect_sorted(identify_languages(docs_df, model))
    assert model.languages == ["aa", "bb"]
    assert [row["lang_pred"] for row in actual[:5]] == ["und", "und", "und", "aa", "bb"]
    assert [round(row["score"]) for row in actual] == [0, 0, 0, 1, 1, 0]
    assert_rows_equal(
        filter_by_language(docs_df.union(docs_df), model).drop("text"),
        [(3, "mine"), (4, "mine")] * 2,
    )
    assert_rows_equal(identify_languages(docs_df.limit(0), model), [])


def test_rejects_unknown_languages_and_random_letters_in_known_script(spark):
    corpus_df = read_table(spark, data_dir("sf0.01"), "documents")
    rng = random.Random(0)
    model = fit_language_model(corpus_df)
    rows = collect_sorted(corpus_df.where("n_chars > 1000"))
    samples = [
        next(row["text"] for row in rows if row["lang"] == lang)
        for lang in model.languages
    ]
    # The unknown-language texts and the credentials are synthetic test data.
    unknown_texts = [
        generate_text(1, 80),
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=300)),
    ]
    token = "".join(rng.choices(string.hexdigits, k=400))
    known_texts = [
        *samples,
        " ".join(text[:200] for text in samples),
        f"{samples[0][:100]} token={token}",
    ]
    known_texts += ["And " * 800, "The AKIA" + "QZTMXWLPDRKBVJFG of the"]
    assert_rows_equal(
        filter_by_language(
            make_documents_df(spark, known_texts + unknown_texts), model
        ),
        enumerate(known_texts),
    )
    assert (
        filter_by_language(corpus_df, model).count()
        == identify_languages(corpus_df, model).where("score >= 0.4").count()
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(make_df(spark, [], "text string, lang string"))
    docs_df = make_documents_df(spark, ["a", "1", None])
    assert_rows_equal(
        identify_languages(docs_df, model).select("lang_pred", "score"),
        [("und", 0.0)] * 3,
    )
    assert_rows_equal(filter_by_language(docs_df, model), [(0, "a")])
