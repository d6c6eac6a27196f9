"""Strict ``yyyy-MM-dd`` date parsing, and time bucketing independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_SECONDS_PER_DAY = 86_400


def parse_date(text: str | Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def require_date(value: str | date) -> date:
    """Parse a job parameter with the same rules as ``parse_date``, raising ValueError if it is invalid."""
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"Expected a date as yyyy-MM-dd, got {value!r}.")
    return date.fromisoformat(value)


def in_date_range(date_col: str | Column, start: str | date, end: str | date) -> Column:
    """Check ``start < date_col <= end``. The start is exclusive so that consecutive ranges never overlap."""
    date_col = as_column(date_col)
    return (date_col > require_date(start)) & (date_col <= require_date(end))


def time_slot(timestamp: str | Column, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, _SECONDS_PER_DAY).cast("int"))
