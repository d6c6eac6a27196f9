import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.llm.queries import load_word_codec
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows_equal, make_df

BENCHMARK_ITEM = generate_text(500, 20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, folder):
    clean_texts = {
        i: generate_text(i, 100_000 if i == 9 else 120, "aa" if i % 2 else "bb")
        for i in range(10)
    }
    clean_texts[10] = f"{generate_text(10, 600)} {BENCHMARK_ITEM}"
    # The password is a fake test value.
    secret_template = generate_text(11, 50) + " password={} end"
    dropped_texts = [
        None,
        "",
        "12 34",
        clean_texts[1],
        clean_texts[3].upper() + " more",
        f"{generate_text(12, 100)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (i, text, None if i == 5 else "aa" if i % 2 else "bb", None, None)
        for i, text in clean_texts.items()
    ]
    rows += [rows[0], (11, secret_template.format("7c1e94b0d2f5a6c3"), "aa", None, 1)]
    rows += [(i, text, "aa", "web", 0) for i, text in enumerate(dropped_texts, 20)]
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "contaminated", "redacted", "n_tokens", "document"],
        F.lit("mine"),
    )
    make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{folder}/documents.parquet")

    retained_texts = clean_texts | {11: secret_template.format("[SECRET]")}
    expected = zip(
        retained_texts,
        load_word_codec().encode([text.encode() for text in retained_texts.values()]),
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


def test_stages_preserve_schema_and_accept_empty_input(spark, folder):
    docs_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    results = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4
    assert [result.collect() for result in results] == [[]] * 5
