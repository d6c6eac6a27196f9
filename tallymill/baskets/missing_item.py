"""Predict the item missing from a basket and evaluate the predictions on held-out baskets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.baskets.grouping import drop_null_rows
from tallymill.baskets.neighbours import item_neighbours
from tallymill.operators.aggregates import top_n_per_group
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import zip_with_index
from tallymill.plans.concurrency import run_together
from tallymill.plans.sizing import SizedDataFrame, measure_size
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.tables import write_table

logger = logging.getLogger(__name__)

# Scale votes to integers so that sums and ties do not depend on summation order.
_VOTE_SCALE = 10**9


@dataclass(frozen=True)
class Evaluation:
    """Results per test basket (``bid, hidden_item, suggestions, is_hit``), with model and baseline hit rates."""

    cases: DataFrame
    hit_rate: float | None
    baseline_hit_rate: float | None


@dataclass(frozen=True)
class MissingItemModel:
    """Item-based kNN recommender: each basket item votes for its nearest neighbours, weighted by similarity."""

    neighbours: SizedDataFrame
    popularity: SizedDataFrame

    @classmethod
    def fit(
        cls, basket_items: DataFrame, path: str, n_neighbours: int = 20
    ) -> MissingItemModel:
        """Fit the model on the baskets and save it under ``path``."""

        def write_neighbours() -> SizedDataFrame:
            similarities = item_neighbours(basket_items, n_neighbours)
            votes = similarities.selectExpr(
                "item", "neighbour", f"ceil(score * {_VOTE_SCALE}) AS votes"
            )
            return measure_size(write_table(votes, f"{path}/neighbours"))

        def write_popularity() -> SizedDataFrame:
            counts = drop_null_rows(basket_items).distinct().groupBy("item").count()
            ranks = zip_with_index(
                counts, [F.desc("count"), "item"], index="n_more_popular"
            )
            return measure_size(write_table(ranks.drop("count"), f"{path}/popularity"))

        return cls(
            *run_together(basket_items.sparkSession, write_neighbours, write_popularity)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MissingItemModel:
        """Load a model that ``fit`` saved under ``path``."""
        return cls(
            *[
                measure_size(spark.read.parquet(f"{path}/{name}"))
                for name in ("neighbours", "popularity")
            ]
        )

    def suggest(self, basket_items: DataFrame, count: int = 5) -> DataFrame:
        """Return ``bid, suggestions`` with up to ``count`` items not already in the basket, highest score first.

        Baskets with no suggestions are omitted.
        """
        existing_items = drop_null_rows(basket_items).distinct()
        votes = lookup_join(
            existing_items, self.neighbours, "item", skewed_like=basket_items
        )
        scores = (
            votes.selectExpr("bid", "neighbour AS item", "votes", "false AS is_held")
            .union(existing_items.selectExpr("bid", "item", "0L", "true"))
            .groupBy("bid", "item")
            .agg(F.expr("sum(votes) AS votes"), F.expr("any(is_held) AS is_held"))
        )
        top_items = top_n_per_group(
            scores.where("NOT is_held"), "bid", count, [F.desc("votes"), "item"]
        )
        return top_items.groupBy("bid").agg(
            F.expr("sort_array(collect_list(struct(place, item))).item AS suggestions")
        )

    def evaluate(self, basket_items: DataFrame, count: int = 5) -> Evaluation:
        """Run a leave-one-out evaluation, hiding the largest item of each basket with at least two items.

        The baseline suggests the most popular items not among the basket's visible items. Both hit
        rates are logged.
        """
        rows = drop_null_rows(basket_items).distinct()
        rows = Snapshot(
            lookup_join(rows, self.popularity, "item", "left", skewed_like=basket_items)
        ).df
        hidden_items = rows.groupBy("bid").agg(
            F.expr("max(item) AS hidden_item"),
            F.expr("max_by(n_more_popular, item) AS n_ahead"),
        )
        visible_items = lookup_join(rows, hidden_items, "bid").where(
            "item != hidden_item"
        )
        baseline = visible_items.groupBy("bid", "hidden_item", "n_ahead").agg(
            F.expr(
                f"(n_ahead - count_if(n_more_popular < n_ahead) < {count}) IS TRUE AS is_baseline_hit"
            )
        )
        cases = Snapshot(
            baseline.join(self.suggest(visible_items, count), "bid", "left")
            .withColumn("suggestions", F.expr("coalesce(suggestions, array())"))
            .withColumn("is_hit", F.expr("array_contains(suggestions, hidden_item)")),
            hit_rate="avg(int(is_hit))",
            baseline_hit_rate="avg(int(is_baseline_hit))",
        )
        logger.info(
            "Hit rate %(hit_rate)s, against %(baseline_hit_rate)s for the baseline",
            cases.metrics,
        )
        return Evaluation(
            cases.df.select("bid", "hidden_item", "suggestions", "is_hit"),
            **cases.metrics,
        )
