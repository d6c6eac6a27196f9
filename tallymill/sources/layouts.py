"""Read-optimized Parquet layouts: globally sorted or bucketed by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, resolve_key
from tallymill.operators.joins import lookup_join
from tallymill.operators.partitioning import hash_bucket, range_partition_and_sort
from tallymill.sources.tables import write_table

_MAX_FILES_PER_TASK = 32


def write_sorted(
    df: DataFrame,
    path: str,
    order_by: Fields,
    n_files: int,
    *,
    tiebreak: Fields = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write ``n_files`` files that are globally sorted when read in name order, and return the table.

    Fewer files are written only if there are too few distinct rows. See ``range_partition_and_sort``
    for how ties are distributed across files.
    """
    return write_table(
        range_partition_and_sort(df, order_by, n_files, tiebreak),
        path,
        overwrite=overwrite,
    )


def with_file_positions(table: DataFrame) -> DataFrame:
    """Add ``file_no`` (0-based, in file name order) and ``row_no`` (1-based, across all files).

    ``table`` must read Parquet files directly. Only one row per file is shuffled.
    """
    rows = table.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_window = Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    file_offsets = (
        rows.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.row_number().over(file_window) - 1).alias("file_no"),
            (F.sum("count").over(file_window) - F.col("count")).alias("_rows_before"),
        )
    )
    numbered_df = lookup_join(rows, file_offsets, "_file").withColumn(
        "row_no", F.expr("_rows_before + _row + 1")
    )
    return numbered_df.select("row_no", *table.columns, "file_no")


def write_buckets(
    df: DataFrame,
    path: str,
    key: Fields,
    n_buckets: int,
    *,
    sort_by_key: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Hash-bucket rows by key, write one directory per ``bucket_no``, and return the table.

    The bucket depends only on the key. Up to ``_MAX_FILES_PER_TASK`` buckets, each task writes directly
    to every bucket without a shuffle. Above that, rows are rebalanced by bucket first to avoid small
    files; a bucket containing a hot key is still written by multiple tasks.
    """
    key_columns = resolve_key(df, key)
    bucketed_df = df.withColumn("bucket_no", hash_bucket(key_columns, n_buckets))
    if n_buckets > _MAX_FILES_PER_TASK:
        bucketed_df = bucketed_df.hint("rebalance", "bucket_no")
    if sort_by_key:
        bucketed_df = bucketed_df.sortWithinPartitions("bucket_no", *key_columns)
    return write_table(
        bucketed_df, path, partition_by=["bucket_no"], overwrite=overwrite
    )


def build_range_filter(
    keys: DataFrame, column: str, low: int | None, high: int | None, n_ranges: int = 32
) -> str:
    """Build a SQL predicate of up to ``n_ranges`` ranges covering the given integer keys.

    The predicate is pushed down to the scan, enabling data skipping on a table sorted by the key.
    Keys must lie between ``low`` and ``high``. That interval is split into at most 4096 bins, and the
    widest gaps between non-empty bins are excluded.
    """
    if low is None:
        return "false"
    bin_id = F.shiftright(column, max(0, (high - low).bit_length() - 12))
    bin_ranges = sorted(
        row[1:]
        for row in keys.groupBy(bin_id).agg(F.min(column), F.max(column)).collect()
    )
    gaps_by_width = sorted(
        range(1, len(bin_ranges)), key=lambda i: bin_ranges[i - 1][1] - bin_ranges[i][0]
    )
    split_indices = [0, *sorted(gaps_by_width[: n_ranges - 1]), len(bin_ranges)]
    bounds = [
        (bin_ranges[start][0], bin_ranges[end - 1][1])
        for start, end in zip(split_indices, split_indices[1:])
    ]
    return " OR ".join(
        f"{column} >= {lower}L AND {column} <= {upper}L" for lower, upper in bounds
    )
