"""Request counts per URL, computed in full or updated incrementally as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.logs.parsing import extract_urls
from tallymill.operators.joins import lookup_join
from tallymill.plans.concurrency import run_together
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.store import TableStore, TableSpec
from tallymill.sources.text import read_lines, write_records

_FILES_PER_COMMIT = 10_000
_TABLES = {
    "counts": TableSpec(
        "url string, hits bigint, n_files bigint", key=["url"], additive=True
    ),
    "loaded_files": TableSpec("log_file string"),
}


def count_urls(lines: DataFrame) -> DataFrame:
    """Return ``url, hits`` for a batch or stream of log lines. URLs are not normalized."""
    return extract_urls(lines).groupBy("url").agg(F.expr("count(*) AS hits"))


def run_url_counts(spark: SparkSession, log_path: str, output: str) -> None:
    """Count the URLs in log files and write ``(url,hits)`` lines in descending order of hits.

    Fails if the output already exists.
    """
    counts = count_urls(read_lines(spark, log_path))
    write_records(counts.orderBy(F.desc("hits"), "url"), output, separator=",")


def merge_url_counts(lines: DataFrame, store_path: str) -> int:
    """Merge URL counts from ``lines`` (``log_file, line``) into the stored counts table.

    Skips previously loaded files and returns the number of new ones. The counts and the list of
    loaded files are committed atomically, so an interrupted run is safe to retry.
    """
    spark = lines.sparkSession
    store = TableStore(spark, store_path, _TABLES)
    input_files = lines.select("log_file").distinct()
    new_files = Snapshot(
        input_files.join(store.read("loaded_files"), "log_file", "left_anti")
    )
    if new_files.n_rows:
        urls = extract_urls(
            lookup_join(lines, new_files, "log_file", "left_semi"), carry=["log_file"]
        )
        counts = urls.groupBy("url").agg(
            F.expr("count(*) AS hits"), F.expr("count(DISTINCT log_file) AS n_files")
        )
        with store.commit() as write:
            run_together(
                spark,
                lambda: write("counts", counts),
                lambda: write("loaded_files", new_files.df),
            )
    new_files.discard()
    return new_files.n_rows


def run_url_counts_merge(spark: SparkSession, log_path: str, store_path: str) -> int:
    """Incrementally load new log files into the stored counts table.

    Files are identified by full path, so servers may share log names, and previously loaded files are
    never opened. A backlog is committed in batches of bounded size. Returns the number of new files.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(log_path)
        .selectExpr("path", "_metadata.file_path AS log_file")
    )
    backlog = Snapshot(
        listing.join(
            TableStore(spark, store_path, _TABLES).read("loaded_files"),
            "log_file",
            "left_anti",
        )
    )
    n_loaded, paths = 0, [""]
    for _ in range(0, backlog.n_rows, _FILES_PER_COMMIT):
        remaining = backlog.df.where(F.col("path") > paths[-1])
        paths = [row.path for row in remaining.orderBy("path").take(_FILES_PER_COMMIT)]
        n_loaded += merge_url_counts(
            read_lines(spark, paths).withColumnRenamed("file", "log_file"), store_path
        )
    backlog.discard()
    return n_loaded


def read_url_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Read ``url, hits, n_files`` aggregated over all log files merged so far."""
    return TableStore(spark, store_path, _TABLES).read("counts")
