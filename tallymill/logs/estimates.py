"""Single-pass estimates from fixed-size sketches, for logs too large to count or sort exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.logs.parsing import extract_urls

_MERGE_GROUPS = 256


def estimate_frequent_urls(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``url, estimated_hits, total_hits`` for every URL with at least ``min_share`` of all hits.

    URLs below half that share are never returned. A frequent-items sketch with k counters has an
    error of at most 3.5/k of the total, so it is sized to keep the error under ``min_share / 4``,
    and the threshold is set to ``0.75 * min_share``. Sketches are merged in two stages.
    """
    n_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        extract_urls(lines)
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {n_counters}) AS sketch"),
            F.expr("count(*) AS hits"),
        )
    )
    # Group by a constant instead of aggregating globally: Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.expr("sum(hits) AS total_hits"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (url, estimated_hits)",
        "total_hits",
    )
    return estimates.where(
        F.col("estimated_hits") >= F.col("total_hits") * (0.75 * min_share)
    )


def estimate_size_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate response size percentiles within ``rank_error``, as ``status, percentile_no, n_values, n_bytes``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    size_percentiles = F.percentile_approx(
        "n_bytes", quantiles, math.ceil(1 / rank_error)
    )
    return (
        requests.groupBy("status")
        .agg(F.expr("count(n_bytes) AS n_values"), size_percentiles.alias("n_bytes"))
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .selectExpr("status", "n_values", "inline(arrays_zip(percentile_no, n_bytes))")
        .select("status", "percentile_no", "n_values", "n_bytes")
    )
