import random
import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import collect_sorted, generate_text, make_documents_df
from tests.support import assert_rows_equal, get_executed_plan, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return [
        word.lower()
        for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force_contamination(text, items, window):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        n = min(window, len(item))
        ngrams = [item[i : i + n] for i in range(len(item) - n + 1) if n]
        for start in range(len(words)):
            if words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "ab", "É", "é", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(i, random_text(rng.randint(2, 7))) for i in range(12)] + [
        (None, "ab ab"),
        (3, None),
        (4, "?!"),
    ]
    texts = [random_text(rng.randint(0, 60)) for _ in range(60)] + [None, ""]
    benchmark_df = make_df(spark, items + items[:2], ITEMS_SCHEMA)
    actual = collect_sorted(
        find_contamination(
            make_documents_df(spark, texts),
            benchmark_df,
            window=3,
            automaton_bytes=automaton_bytes,
        )
    )
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in actual] == [
        brute_force_contamination(t, items, 3) for t in texts
    ]


def test_question_and_answer_spans_are_offsets_into_original_text(spark):
    text = "Été 😀: WHAT is\n2+2?! Somewhat is 2 2. It's «four», it is four."
    benchmark_df = make_df(
        spark,
        [(10, "What is 2 + 2?", "It is four")],
        "item_id int, question string, answer string",
    )
    (row,) = collect_sorted(
        find_contamination(
            make_documents_df(spark, [text]),
            benchmark_df,
            item_texts=["question", "answer"],
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHAT is\n2+2",
        "it is four",
    ]


def test_flags_five_percent_overlap_and_fully_scans_long_texts(spark):
    item = generate_text(0, 13, "bb")
    texts = [f"{generate_text(1, n)} {item}" for n in (247, 248, 400_000)]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    expected = [(260, 13, True), (261, 13, False), (400_013, 13, False)]
    assert_rows_equal(result_df.select("n_words", "n_hit", "contaminated"), expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_column_name_conflicts_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents_df(spark, ["x y", "z", None]).withColumns(
        {"spans": F.lit(1), "CONTAMINATED": F.lit("mine")}
    )
    benchmark_df = make_df(spark, [(1, "x y")], ITEMS_SCHEMA)
    assert_rows_equal(
        drop_contaminated(docs_df.union(docs_df), benchmark_df),
        [(1, "z", 1, "mine"), (2, None, 1, "mine")] * 2,
    )
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df.limit(0)).select(
            "n_hit", "contaminated"
        ),
        [(0, False)] * 3,
    )
    assert_rows_equal(find_contamination(docs_df.limit(0), benchmark_df), [])
