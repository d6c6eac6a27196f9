"""Queries over the ``text_lines`` table (``line_id, line``) in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.line_tables import LINE_TABLE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.text.characters import profile_characters
from tallymill.text.stop_words import remove_stop_words
from tallymill.text.word_count import count_words


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", LINE_TABLE_SCHEMA)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return count_words(_read_text_lines(spark, data_dir))


def lines_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50 most frequent words in the corpus from every line."""
    return remove_stop_words(_read_text_lines(spark, data_dir))


def character_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code point's occurrences and the lines containing it."""
    return profile_characters(_read_text_lines(spark, data_dir))
