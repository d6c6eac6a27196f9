"""Streaming sources that read new files from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the files under a directory or glob, processing each file once."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of incoming text files with its source ``file``."""
    stream_df = read_file_stream(spark, path, "value string", "text", files_per_batch)
    return stream_df.selectExpr("_metadata.file_path AS file", "value AS line")
