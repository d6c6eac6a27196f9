"""Handle data skew by detecting hot keys and salting their rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of, quote_identifier
from tallymill.plans.limits import hot_key_rows, shuffle_partitions

SALT_COUNT_COLUMN = "_parts"

_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more than half the rows of an average shuffle partition, or None.

    ``SALT_COUNT_COLUMN`` holds the number of salt values for each key. With P shuffle partitions there
    are always fewer than 2P hot keys, so the result is safe to broadcast. Row counts are estimated
    from a sample; sampling error can unbalance tasks but does not affect correctness.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows(spark))
    n_partitions = shuffle_partitions(spark)
    quoted_keys = [quote_identifier(key) for key in keys]
    min_sampled_rows = hot_key_rows(spark) * fraction
    top_counts = (
        df.select(*quoted_keys)
        .sample(fraction, seed=0)
        .groupingSets([quoted_keys, []], *quoted_keys)
        .agg(F.expr("count(*) AS _size"), F.expr("grouping_id() = 0 AS _is_key"))
        .where(f"_size > {min_sampled_rows}")
        .orderBy(F.desc("_size"), "_is_key")
        .limit(2 * n_partitions)
    )
    # The first row holds the total row count of the sample.
    counts_table = top_counts.toArrow()
    counts = counts_table["_size"].to_pylist()
    if len(counts) < 2 or counts[1] <= counts[0] / (2 * n_partitions):
        return None
    rows_per_salt = max(counts[0] / (2 * n_partitions), min_sampled_rows)
    hot_keys = spark.createDataFrame(counts_table, top_counts.schema).where(
        f"_is_key AND _size > {rows_per_salt}"
    )
    return hot_keys.selectExpr(
        *quoted_keys, f"int(ceil(_size / {rows_per_salt})) AS {SALT_COUNT_COLUMN}"
    )


def join_hot_key_metadata(
    df: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join ``metadata`` using null-safe key equality.

    ``metadata`` should have only a few rows per shuffle partition.
    """
    key_aliases = {key: f"_hot_{position}" for position, key in enumerate(keys)}
    join_condition = all_of(
        F.expr(f"{quote_identifier(key)} <=> {alias}")
        for key, alias in key_aliases.items()
    )
    broadcast_metadata = F.broadcast(metadata.withColumnsRenamed(key_aliases))
    return df.join(broadcast_metadata, join_condition, "left").drop(
        *key_aliases.values()
    )


def salt_hot_rows(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Assign each row of a hot key one of that key's salt values, stored in ``salt_column``.

    The salt is derived from the row's values and source partition, so unlike a random salt it is
    stable across task retries. Only identical rows in the same partition always share a salt.
    """
    hashable_columns = [
        quote_identifier(name)
        for name, data_type in df.dtypes
        if not re.search(r"\b(map<|variant\b)", data_type)
    ]
    hash_sql = f"bigint(spark_partition_id()) + hash({', '.join(hashable_columns)})"
    salt = F.expr(
        f"if({SALT_COUNT_COLUMN} IS NULL, 0, int(pmod({hash_sql}, {SALT_COUNT_COLUMN})))"
    )
    return (
        join_hot_key_metadata(df, hot_keys, keys)
        .withColumn(salt_column, salt)
        .drop(SALT_COUNT_COLUMN)
    )


def replicate_hot_rows(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt value, for joining with the output of ``salt_hot_rows``."""
    exploded_salts = F.expr(
        f"explode(sequence(0, coalesce({SALT_COUNT_COLUMN}, 1) - 1))"
    )
    return (
        join_hot_key_metadata(df, hot_keys, keys)
        .withColumn(salt_column, exploded_salts)
        .drop(SALT_COUNT_COLUMN)
    )
