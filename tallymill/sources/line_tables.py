"""Archive text files as tables with one row per line, used as input to the load and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import with_partition_position, zip_with_index
from tallymill.sources.tables import write_table

LINE_TABLE_SCHEMA = "line_id bigint, line string"

_IDS_PER_SPLIT = 2**33


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, log_file, line``, where ``log_file`` is the full path.

    IDs are unique and monotonically increasing across files in path order, but not consecutive. Each ID
    combines the input split's rank with the line's position in its partition, so lines are not shuffled.
    """
    split_keys = ["log_file", "start"]
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS log_file",
        "_metadata.file_block_start AS start",
        "value AS line",
    )
    split_ranks = zip_with_index(
        lines.select(split_keys).distinct(), split_keys, index="rank"
    )
    numbered_df = lookup_join(with_partition_position(lines), split_ranks, split_keys)
    return numbered_df.selectExpr(
        f"rank * {_IDS_PER_SPLIT} + row_no AS line_id", "log_file", "line"
    )


def run_import_lines(spark: SparkSession, text_path: str, output: str) -> None:
    """Archive text files as a Parquet table of numbered lines.

    Fails if the output already exists.
    """
    write_table(read_numbered_lines(spark, text_path), output)
