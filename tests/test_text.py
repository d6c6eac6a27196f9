from collections import Counter

import pytest

from tallymill.text import queries
from tallymill.text.characters import profile_characters
from tallymill.text.inverted_index import InvertedIndex
from tallymill.text.stop_words import remove_stop_words
from tallymill.text.word_count import count_words_and_lines, run_word_count
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_lines_df,
    get_executed_plan,
    rows,
    run_sql,
    make_df,
    write_text_file,
    read_output_lines,
)


def test_word_count_job(spark, tmp_path):
    input_path = write_text_file(
        tmp_path / "text", "Hello\tworld", "", 'hello\N{NO-BREAK SPACE}HELLO "car,"'
    )
    run_word_count(spark, input_path, f"{tmp_path}/out")
    assert sorted(read_output_lines(tmp_path / "out")) == [
        '1,"car,"',
        "1,world",
        "3,hello",
    ]
    with pytest.raises(FileExistsError):
        run_word_count(spark, input_path, f"{tmp_path}/out")


def test_each_line_is_counted_once_per_word(spark):
    assert rows(
        count_words_and_lines(make_lines_df(spark, ["a b A", "a b A", " ", "b"]))
    ) == [("a", 4, 2), ("b", 3, 3)]


def test_profile_characters_counts_code_points(spark):
    lines = make_lines_df(spark, ["🌿e\N{COMBINING ACUTE ACCENT}🌿", "e", ""])
    assert_rows_equal(
        profile_characters(lines), [(0x1F33F, 2, 1), (0x65, 2, 2), (0x301, 1, 1)]
    )


def test_stop_word_ties_are_broken_lexicographically(spark):
    result = remove_stop_words(
        make_lines_df(spark, ["c B a  c", "", "C"]), n_stop_words=2
    )
    assert rows(result.drop("task_no")) == [
        (0, 4, 3, "b"),
        (1, 0, 0, ""),
        (2, 1, 1, ""),
    ]


def test_removes_stop_words_from_sample_corpus(spark):
    tokens = {
        i: line.lower().split()
        for i, line in rows(run_sql("FROM text_lines", data_dir("sf0.01")))
    }
    counts = Counter(word for words in tokens.values() for word in words)
    stop_words = sorted(counts, key=lambda word: (-counts[word], word))[:50]
    filtered = {
        i: [word for word in words if word not in stop_words]
        for i, words in tokens.items()
    }
    expected = [
        (i, len(tokens[i]), len(tokens[i]) - len(filtered[i]), " ".join(filtered[i]))
        for i in tokens
    ]
    assert_rows_equal(
        queries.lines_without_stop_words(spark, data_dir("sf0.01")).drop("task_no"),
        expected,
    )


def test_inverted_index_deduplicates_documents_and_prunes_partitions(
    spark, tmp_path, any_scale
):
    pages = [
        ("u", "A b a"),
        ("u", "A b a"),
        ("u", "a"),
        ("v", "b c"),
        (None, "a"),
        ("w", None),
        ("x", ""),
    ]
    InvertedIndex.build(
        make_df(spark, pages, "url string, contents string"), f"{tmp_path}/index", 5
    )
    index = InvertedIndex.open(spark, f"{tmp_path}/index")
    assert rows(index.entries()) == [
        ("a", "u", 3, 1),
        ("b", "u", 1, 2),
        ("b", "v", 1, 2),
        ("c", "v", 1, 1),
    ]
    assert (
        rows(index.search(["A", "b", "a"])) == [("u", 4)]
        and rows(index.search(["a", "zzz"])) == []
    )
    assert (
        "bucket_no"
        in get_executed_plan(index.postings_of(["c"]))
        .split("PartitionFilters")[1]
        .split("]")[0]
    )
