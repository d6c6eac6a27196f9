"""Co-occurrence analysis of ordered and returned items, based on the typed ``lineitem`` and ``part`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import Graph
from tallymill.graphs.triangles import weighted_triangles
from tallymill.operators.co_occurrence import count_co_occurrences
from tallymill.operators.joins import lookup_join
from tallymill.plans.sizing import measure_size

_BRAND_PATTERN = r"\ABrand#([0-9]{1,9})\z"


def build_brand_baskets(line_items: DataFrame, parts: DataFrame) -> DataFrame:
    """Return orders as baskets (``bid, item``) of brand numbers, skipping parts without a valid brand number."""
    brand_number = F.regexp_extract("p_brand", _BRAND_PATTERN, 1).try_cast("int")
    brands = parts.select(
        F.col("p_partkey").alias("l_partkey"), brand_number.alias("item")
    ).dropna()
    return lookup_join(line_items, measure_size(brands), "l_partkey").selectExpr(
        "l_orderkey AS bid", "item"
    )


def find_returned_part_triangles(line_items: DataFrame) -> DataFrame:
    """Find triples ``part_a < part_b < part_c`` in which each pair was returned together in some order.

    ``min_weight`` is the number of such orders for the least frequent of the three pairs.
    """
    returned_items = (
        line_items.where("l_returnflag = 'R'")
        .select("l_orderkey", "l_partkey")
        .dropna()
    )
    edges = count_co_occurrences(returned_items, "l_orderkey", "l_partkey").toDF(
        "v1", "v2", "weight"
    )
    return weighted_triangles(Graph(edges)).selectExpr(
        "least(apex, lo) AS part_a",
        "greatest(lo, least(apex, hi)) AS part_b",
        "greatest(apex, hi) AS part_c",
        "min_weight",
    )
