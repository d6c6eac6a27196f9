"""Match search terms against the contents of the visited pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.mapping import map_pairs
from tallymill.callbacks.records import Record
from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import join_pairs, lookup_join
from tallymill.plans.snapshot import Snapshot, with_size_bound, create_snapshots
from tallymill.text.word_count import count_words_and_lines


def score_exact_matches(search: Record, word: Record) -> tuple[int, int]:
    """Return the number of matching visit-document pairs and the word's total occurrences across them."""
    return search.n_visits * word.n_documents, search.n_visits * word.occurrences


def match_searches(
    visits: DataFrame,
    documents: DataFrame,
    score_fn: Callable[[Record, Record], tuple[int, int]] = score_exact_matches,
) -> DataFrame:
    """Return ``url, search_term, pairs, matched_pairs, occurrences`` over visits joined to documents on URL.

    A page may have many visits and many documents, so each side is pre-aggregated by page and word.
    ``score_fn`` receives each search (``url, search_term, n_visits``) and the matching word from its page
    (``url, word, occurrences, n_documents``). Cost scales with the input size, not the number of pairs.
    """
    key_columns = ["url", "search_term"]
    search_visits = visits.where("search_word != ''").withColumn(
        "search_term", F.lower("search_word")
    )
    pages = documents.selectExpr("url", "contents AS line").dropna()
    searches, document_counts = create_snapshots(
        aggregate(search_visits, key_columns, n_visits=F.count("*")),
        aggregate(pages, "url", n_documents=F.count("*")),
    )
    word_counts = Snapshot(_count_candidate_words(pages, searches))
    matches = map_pairs(
        join_pairs(word_counts, searches, ["url", "word"], key_columns),
        lambda word, search: (search.url, search.search_term, *score_fn(search, word)),
        "url string, search_term string, matched_pairs bigint, occurrences bigint",
    )
    pair_counts = lookup_join(searches.df, document_counts, "url").selectExpr(
        *key_columns, "n_visits * n_documents AS pairs"
    )
    return pair_counts.join(matches, key_columns, "left").fillna(0)


def _count_candidate_words(pages: DataFrame, searches: Snapshot) -> DataFrame:
    """Count the words of each page that pass a 64-bit Bloom filter of its search terms."""

    def hash_to_bitmask(word: str | Column) -> Column:
        return F.call_function("shiftleft", F.expr("1L"), F.hash(word))

    bloom_filters = aggregate(
        searches.df, "url", terms=F.bit_or(hash_to_bitmask("search_term"))
    )
    pages = lookup_join(pages, with_size_bound(searches.n_bytes, bloom_filters), "url")
    counts = count_words_and_lines(
        pages,
        ["url"],
        only=lambda word: hash_to_bitmask(word).bitwiseAND(F.col("terms")) != 0,
    )
    return counts.withColumnRenamed("n_lines", "n_documents")
