"""Size thresholds that select an execution strategy. They never affect the rows of a result.

Three operations have no fallback and raise ValueError above their limit: passing side data to a
user-defined function, running a function on a whole table in one task, and cross joining two large tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallymill.broadcastBytes"
HOT_KEY_ROWS = "spark.tallymill.hotKeyRows"
SINGLE_TASK_BYTES = "spark.tallymill.singleTaskBytes"
TILE_SIZE = "spark.tallymill.tileSize"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def single_task_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of partial results merged in a single final task."""
    return int(spark.conf.get(SINGLE_TASK_BYTES, str(256 * 1024 * 1024)))


def tile_size(spark: SparkSession) -> int:
    """Return the number of group members packed into one row for pairwise operations."""
    return int(spark.conf.get(TILE_SIZE, "512"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
