"""Repartitioning strategies and partition skew profiling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, resolve, resolve_key
from tallymill.plans.limits import shuffle_partitions

# Bytes of rows a task buffers before packing: large enough to compress well, small enough to hold in memory.
_PACK_BYTES = 32 * 1024 * 1024


def hash_bucket(key: Sequence[Column], n_buckets: int) -> Column:
    """Return a key's 0-based hash bucket, which matches the partition ``partition_by_hash`` assigns it to."""
    if n_buckets < 1:
        raise ValueError("There must be at least one bucket.")
    return F.pmod(F.hash(*key), F.lit(n_buckets))


def partition_by_hash(
    df: DataFrame, key: Fields, n_partitions: int | None = None, *, packed: bool = False
) -> DataFrame:
    """Hash-partition rows by key. Use ``profile_key_distribution`` to check the resulting skew.

    A single task has to fetch all rows of a hot key. With ``packed``, rows are shuffled as compressed columnar
    blocks, which gives the same partitions with fewer shuffle bytes. This pays off when there are few partitions.
    """
    n_partitions = n_partitions or shuffle_partitions(df.sparkSession)
    key = resolve_key(df, key)
    if not packed:
        return df.repartition(n_partitions, *key)
    rows = df.select(
        F.struct(*key), F.struct("*"), hash_bucket(key, n_partitions)
    ).toDF("key", "row", "bucket")
    blocks = rows.mapInArrow(
        _pack_blocks, rows.selectExpr("key", "binary(NULL) AS _block").schema
    ).select("key.*", "_block")
    blocks = blocks.repartition(n_partitions, *resolve(blocks, range(len(key))))
    return (
        blocks.select("_block")
        .mapInArrow(_unpack_blocks, rows.select("row").schema)
        .select("row.*")
    )


def rebalance(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition round-robin, so partitions are balanced regardless of key skew."""
    return df.repartition(n_partitions or shuffle_partitions(df.sparkSession))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits to keep the cores busy, before expensive per-row work.

    This applies to inputs with only a few gzip files or Parquet row groups. Larger inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 3 * df.rdd.getNumPartitions() < n_cores else df


def range_partition_and_sort(
    df: DataFrame, order: Fields, n_partitions: int | None = None, tiebreak: Fields = ()
) -> DataFrame:
    """Sort globally by range-partitioning on ``order`` and sorting within each partition.

    Unlike with ``orderBy``, many rows with the same sort key can span partitions: ties are broken by
    source partition ID and then by ``tiebreak``, which must be deterministic across task retries.
    """
    order = resolve_key(df, order)
    tiebreakers = {
        f"_tie_{i}": column
        for i, column in enumerate([F.spark_partition_id(), *resolve(df, tiebreak)])
    }
    n_partitions = (
        shuffle_partitions(df.sparkSession) if n_partitions is None else n_partitions
    )
    partitioned_df = df.withColumns(tiebreakers).repartitionByRange(
        n_partitions, *order, *tiebreakers
    )
    return partitioned_df.drop(*tiebreakers).sortWithinPartitions(*order)


def count_per_partition(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return ``partition_no, n_rows, total_rows`` for every partition, including empty ones.

    Pass ``n_partitions``, if known, to avoid the cost of determining it.
    """
    counts = df.selectExpr("spark_partition_id() AS partition_no").groupBy(
        "partition_no"
    )
    counts = counts.agg(F.expr("count(*) AS rows"))
    return _fill_empty_partitions(
        counts, df.rdd.getNumPartitions() if n_partitions is None else n_partitions
    )


def profile_key_distribution(
    df: DataFrame, key: Fields, n_partitions: int
) -> DataFrame:
    """Return the row and distinct key counts per partition under ``partition_by_hash``, with their totals.

    Only counts are shuffled, so this also works for keys that are too skewed to partition by.
    """
    key = [field.alias(f"_key_{i}") for i, field in enumerate(resolve_key(df, key))]
    key_counts = df.groupBy(key).count()
    partition_no = hash_bucket(
        resolve(key_counts, key_counts.columns[:-1]), n_partitions
    ).alias("partition_no")
    counts = key_counts.groupBy(partition_no).agg(
        F.expr("sum(count) AS rows"), F.expr("count(*) AS keys")
    )
    return _fill_empty_partitions(counts, n_partitions)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into compressed Parquet blocks, grouped by hash bucket.

    Each block is routed by its first key, since all of its keys hash to the same partition.
    """
    for table in _chunk_batches(batches):
        sorted_table, start = table.sort_by("bucket"), 0
        for end in pc.run_end_encode(
            sorted_table["bucket"].combine_chunks()
        ).run_ends.to_pylist():
            rows = sorted_table[start:end]
            block = pa.BufferOutputStream()
            start = end
            pq.write_table(
                rows.select(["row"]), block, compression="zstd", write_statistics=False
            )
            routing_key = rows.select(["key"]).take([0])
            yield from routing_key.append_column(
                "_block", pa.array([block.getvalue().to_pybytes()])
            ).to_batches()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _PACK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["_block"]:
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(
                use_threads=False
            )


def _fill_empty_partitions(counts: DataFrame, n_partitions: int) -> DataFrame:
    """Add zero counts for empty partitions and append totals. The global window sees only one row per partition."""
    metrics = counts.columns[1:]
    partition_ids = counts.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
        "int(id) AS partition_no"
    )
    return partition_ids.join(counts, "partition_no", "left").selectExpr(
        "partition_no",
        *[f"coalesce({metric}, 0) AS n_{metric}" for metric in metrics],
        *[
            f"coalesce(sum({metric}) OVER (), 0) AS total_{metric}"
            for metric in metrics
        ],
    )
