"""Parse access log lines in the Common Log Format.

10.1.2.3 - - [22/Feb/2011:06:19:05 +0530] "GET /a?x=1 HTTP/1.1" 200 7886
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once
from tallymill.functions.urls import request_url
from tallymill.sources.quarantine import REASON_COLUMN, ParseResult

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_TIMESTAMP_PATTERN = (
    rf"\d\d/(?:{_MONTHS})/(?!0000)\d{{4}}:{_TIME_PATTERN} {_UTC_OFFSET_PATTERN}"
)
# (?d) enables UNIX_LINES mode, so the dot matches any character except a line feed.
_LINE_PATTERN = (
    rf'(?d)\A\S+ \S+ \S+ \[({_TIMESTAMP_PATTERN})\] ".*" \d{{3}} (?:\d{{1,12}}|-)\z'
)

# Reformat the fixed-width timestamp as ISO 8601 so the cast validates the date and applies the UTC offset.
_TIMESTAMP_SQL = f"""try_cast(concat(
    substr(_stamp, 8, 4), '-', (instr('{_MONTHS}', substr(_stamp, 4, 3)) + 3) DIV 4, '-',
    substr(_stamp, 1, 2), 'T', substr(_stamp, 13, 8), substr(_stamp, 22, 3), ':', substr(_stamp, 25, 2)
) AS timestamp)"""


def extract_urls(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Extract the ``url`` from each line that has one, even if the line is otherwise malformed."""
    return lines.select(*carry, evaluate_once(request_url("line")).alias("url")).where(
        "url != ''"
    )


def parse_requests(lines: DataFrame, carry: Sequence[str] = ()) -> ParseResult:
    """Parse a batch or stream of log lines into typed columns, rejecting malformed lines.

    Accepted rows have the columns in ``carry``, then ``host, requested_at, url, status, n_bytes``.
    ``url`` is null if the request has no protocol, and ``n_bytes`` is null if the size is "-".
    """
    parsed = lines.withColumn(
        "_stamp", evaluate_once(F.regexp_extract("line", _LINE_PATTERN, 1))
    )
    parsed = parsed.withColumn("requested_at", evaluate_once(F.expr(_TIMESTAMP_SQL)))
    reject_reason = F.expr(
        "CASE WHEN requested_at IS NULL THEN if(_stamp != '', 'no_such_day', 'malformed') END"
    )
    fields = [
        *carry,
        F.expr("substring_index(line, ' ', 1) AS host"),
        "requested_at",
        F.nullif(request_url("line"), F.lit("")).alias("url"),
        F.expr("try_cast(left(substring_index(line, ' ', -2), 3) AS int) AS status"),
        F.expr(
            "try_cast(nullif(substring_index(line, ' ', -1), '-') AS bigint) AS n_bytes"
        ),
    ]
    return ParseResult(
        parsed.withColumn(REASON_COLUMN, reject_reason), fields, lines.columns
    )
