"""Parquet table I/O and the write modes shared by all sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallymill.plans.filesystem import require_path_absent


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory. Passing a schema avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_writer(df: DataFrame, path: str, overwrite: bool) -> DataFrameWriter:
    """Create a writer for ``path``. Raise FileExistsError if the path exists and ``overwrite`` is false."""
    if overwrite:
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    require_path_absent(df.sparkSession, path)
    return df.write


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it."""
    create_writer(df, path, overwrite).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
