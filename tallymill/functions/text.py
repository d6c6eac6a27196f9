"""Column functions for tokenisation and keyword matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of, as_column

# Matches a run of characters other than Unicode whitespace and the ASCII separators U+001C to U+001F.
_WORD_PATTERN = r"[^\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85]+"


def words(text: str | Column) -> Column:
    """Tokenise text into lowercase words, in order. Punctuation is kept and no other normalisation is applied."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def contains_all(text: str | Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains every keyword as a case-sensitive substring. Null text never matches."""
    text = as_column(text)
    return all_of([text.isNotNull(), *(text.contains(keyword) for keyword in keywords)])
