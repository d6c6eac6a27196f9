"""Queries over the ``access_log`` table (``line_id, log_file, line``) in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.baskets.mining import mine_itemsets
from tallymill.functions.dates import utc_day
from tallymill.logs import estimates, sequences, sessions, targets
from tallymill.logs.checksum import compute_checksum
from tallymill.logs.loading import load_requests
from tallymill.logs.parsing import parse_requests
from tallymill.logs.url_counts import count_urls
from tallymill.operators import ordering
from tallymill.operators.partitioning import ensure_min_parallelism
from tallymill.plans.scratch import scratch_path
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.tables import read_table


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "access_log", "line_id bigint, log_file string, line string"
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(
        ensure_min_parallelism(_read_log_lines(spark, data_dir)), carry=["line_id"]
    ).accepted


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL."""
    return count_urls(_read_log_lines(spark, data_dir))


def loaded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a typed table partitioned by day, and return its rows."""
    temp_dir = scratch_path(spark, "requests")
    return load_requests(
        _read_log_lines(spark, data_dir), f"{temp_dir}/table", f"{temp_dir}/quarantine"
    ).rows.drop("day")


def preview(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return ``count`` arbitrary log lines. Use ``print_records`` to display them."""
    return ordering.first(_read_log_lines(spark, data_dir), count).select(
        "line_id", "log_file", "line"
    )


def indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a consecutive index in source order."""
    lines = _read_log_lines(spark, data_dir).select("line_id", "line")
    return ordering.zip_with_index(lines, "line_id").select(
        "line_id", "row_index", "line"
    )


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's sessions with their entry and exit pages."""
    return sessions.sessionize(_read_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive URLs."""
    return sessions.count_transitions(_read_requests(spark, data_dir))


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to three URLs at 1% minimum support, with one basket per host and day."""
    basket_id = F.struct("host", utc_day("requested_at").alias("day")).alias("bid")
    page_views = Snapshot(
        _read_requests(spark, data_dir).select(basket_id, F.expr("url AS item"))
    ).df
    return mine_itemsets(page_views, support=0.01, max_size=3).df.select(
        F.array_join("items", "\n").alias("urls"),
        F.expr("size(items) AS set_size"),
        "frequency",
    )


def decoded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent-decoded path of each request."""
    return targets.decode_paths(_read_log_lines(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per route template."""
    return targets.count_routes(_read_log_lines(spark, data_dir))


def query_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query string parameters of each request."""
    return targets.extract_query_parameters(_read_log_lines(spark, data_dir))


def log_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent checksum of the whole log."""
    return compute_checksum(_read_log_lines(spark, data_dir))


def heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with at least 0.2% of all hits using a frequent-items sketch."""
    return estimates.estimate_frequent_urls(_read_log_lines(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 response size per status code."""
    return estimates.estimate_size_percentiles(_read_requests(spark, data_dir))


def page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine page sequences that occur in at least 1% of sessions."""
    return sequences.mine_sequences(_read_requests(spark, data_dir), support=0.01)
