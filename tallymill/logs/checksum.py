"""A checksum for comparing copies of a log, independent of line order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.callbacks.records import Record
from tallymill.callbacks.reducing import reduce_all


def combine_checksums(a: Record, b: Record) -> Record:
    """Merge two partial checksums."""
    return a[0] + b[0], a[1] + b[1], a[2] ^ b[2], (a[3] + b[3]) % 2**32


def compute_checksum(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines, n_bytes, crc_xor, crc_sum`` using per-line CRC-32. Empty input returns no rows."""
    line_checksums = lines.selectExpr(
        "1L AS n_lines",
        "bigint(octet_length(line)) AS n_bytes",
        "crc32(binary(line)) AS crc_xor",
        "crc32(binary(line)) AS crc_sum",
    )
    return reduce_all(line_checksums, combine_checksums)
