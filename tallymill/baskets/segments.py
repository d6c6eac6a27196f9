"""Basket segmentation using k-means on binary frequent-item vectors."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.baskets.grouping import drop_null_rows
from tallymill.functions.itemsets import reaches_support
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segment:
    """A cluster's basket count and centroid (the fraction of its baskets containing each feature)."""

    size: int
    mean: Sequence[float]


@dataclass(frozen=True)
class SegmentModel:
    """A k-means model: feature items in descending frequency order, and segments indexed by ID."""

    features: Sequence[int]
    segments: Sequence[Segment]

    @classmethod
    def fit(
        cls,
        basket_items: DataFrame,
        n_splits: int = 3,
        support: float = 0.05,
        max_iterations: int | None = None,
    ) -> SegmentModel:
        """Fit up to ``2 ** n_splits`` segments, using the items that meet the minimum ``support`` as features.

        Clusters are initialised by grouping baskets on which of the ``n_splits`` most frequent items
        they contain. Lloyd's iterations can only improve on that assignment, and the model is
        deterministic because all distributed sums are integers. Each iteration scans every distinct
        vector once. Fitting runs until convergence, or logs a warning if ``max_iterations`` stops it early.
        """
        valid_df = drop_null_rows(basket_items)
        features = _select_feature_items(valid_df, support)
        vectors = Snapshot(
            _build_feature_vectors(valid_df, features)
            .groupBy("ones")
            .agg(F.expr("count(*) AS weight"))
        )
        initial_assignment = F.expr(
            f"aggregate(ones, 0, (bits, one) -> bits + if(one < {n_splits}, shiftleft(1, one), 0))"
        )
        segments = _summarise_segments(vectors.df, initial_assignment, len(features))
        history = []
        while segments not in history:
            if len(history) == max_iterations:
                logger.warning(
                    "Segments were still moving when the limit of %d iterations was reached.",
                    len(history),
                )
                break
            history.append(segments)
            segments = _summarise_segments(
                vectors.df, _nearest_segment(segments), len(features)
            )
        vectors.discard()
        return cls(features, segments)

    def assign(self, basket_items: DataFrame) -> DataFrame:
        """Assign each basket, including unseen ones, to the nearest centroid. Returns ``bid, n_features, segment``."""
        vectors = _build_feature_vectors(drop_null_rows(basket_items), self.features)
        return vectors.select(
            "bid",
            F.expr("size(ones) AS n_features"),
            _nearest_segment(self.segments).alias("segment"),
        )

    def save(self, spark: SparkSession, path: str, *, overwrite: bool = False) -> None:
        """Write the model as one row per segment: ``segment, size, features, mean``."""
        rows = [
            {
                "segment": segment_id,
                "size": segment.size,
                "features": self.features,
                "mean": segment.mean,
            }
            for segment_id, segment in enumerate(self.segments)
        ]
        row_type = "struct<segment: int, size: bigint, features: array<bigint>, mean: array<double>>"
        write_table(
            spark.sql(
                f"SELECT inline({_nested_literal_sql(rows, f'array<{row_type}>')})"
            ),
            path,
            overwrite=overwrite,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load a model written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            rows[0].features if rows else [],
            [Segment(row.size, row.mean) for row in rows],
        )


def _select_feature_items(basket_items: DataFrame, support: float) -> list[int]:
    """Collect the frequent items, most frequent first. There are at most (mean basket size / support)."""
    item_counts = basket_items.distinct().groupBy("item").count()
    frequent_items = item_counts.where(
        reaches_support(
            "count", basket_items.agg(F.count_distinct("bid")).scalar(), support
        )
    )
    return [
        item
        for item, _ in sorted(
            frequent_items.collect(), key=lambda row: (-row["count"], row.item)
        )
    ]


def _build_feature_vectors(
    basket_items: DataFrame, features: Sequence[int]
) -> DataFrame:
    """Encode baskets as sparse binary vectors: ``bid, ones``, where ``ones`` lists the non-zero feature indices."""
    feature_index_sql = f"int(nullif(array_position({_nested_literal_sql(features, 'array<bigint>')}, item), 0)) - 1"
    return basket_items.groupBy("bid").agg(
        F.expr(f"sort_array(collect_set({feature_index_sql})) AS ones")
    )


def _nearest_segment(segments: Sequence[Segment]) -> Column:
    """Return a column with the ID of the nearest centroid.

    The squared distance from a binary vector to centroid m is |m|^2 plus 1 - 2 m[i] for each non-zero index i.
    """
    centroids = [{"norm": sum(x * x for x in s.mean), "mean": s.mean} for s in segments]
    return F.expr(f"""array_min(transform(
        {_nested_literal_sql(centroids, "array<struct<norm: double, mean: array<double>>>")},
        (centre, number) -> struct(
            aggregate(ones, centre.norm, (total, one) -> total + 1 - 2 * centre.mean[one]), number AS segment
        )
    )).segment""")


def _summarise_segments(
    vectors: DataFrame, assignment: Column, n_features: int
) -> list[Segment]:
    """Compute the size and centroid of each non-empty segment. The sentinel index -1 holds the basket count."""
    exploded_df = vectors.withColumn("segment", assignment).selectExpr(
        "segment", "weight", "explode(array_append(ones, -1)) AS one"
    )
    sums = {
        (segment_id, index): n
        for segment_id, index, n in exploded_df.groupBy("segment", "one")
        .sum("weight")
        .collect()
    }
    sizes = {
        segment_id: n for (segment_id, index), n in sorted(sums.items()) if index == -1
    }
    return [
        Segment(
            size,
            [sums.get((segment_id, index), 0) / size for index in range(n_features)],
        )
        for segment_id, size in sizes.items()
    ]


def _nested_literal_sql(values: Sequence, data_type: str) -> str:
    """Build SQL for a nested literal. Spark constant-folds it, so generated code is the same in every iteration."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"
