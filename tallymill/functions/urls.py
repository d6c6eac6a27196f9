"""Column functions for parsing URLs and client IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an access-log request. Groups: opening quote and method, request target, start of the protocol.
REQUEST_PATTERN = r'("\w+\s+)(.+?)(\s+HTTP)'


def request_url(line: str | Column) -> Column:
    """Extract the raw URL of the first request in a log line, or an empty string if there is none."""
    return F.regexp_extract(line, REQUEST_PATTERN, 2)


def page_key(url: str | Column) -> Column:
    """Normalise a URL by removing the query string and fragment, trimming spaces and lowercasing."""
    return F.lower(F.trim(F.substring_index(F.substring_index(url, "?", 1), "#", 1)))


def network(address: str | Column) -> Column:
    """Extract the address prefix before the second dot, or "other" if there are fewer than two dots."""
    return F.coalesce(
        F.regexp_substr(address, F.lit(r"\A[^.]*\.[^.]*(?=\.)")), F.lit("other")
    )
