"""Set containment joins and support counting between baskets and itemsets.

Baskets have ``bid`` and ``items`` columns; itemsets have a non-empty ``items`` column. Each task
matches its partition of baskets against the broadcast itemsets using bitmaps, so baskets are not
shuffled. If the measured size of the itemsets exceeds the broadcast limit, they are split into
slices under that limit, with one scan of the baskets per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallymill.baskets.grouping import group_into_baskets, drop_null_rows
from tallymill.functions.itemsets import reaches_support
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import union_all
from tallymill.plans.limits import broadcast_bytes
from tallymill.plans.sizing import SizedDataFrame, as_dataframe
from tallymill.plans.snapshot import Snapshot, with_size_bound, create_snapshots

_ITEMSETS_PER_CHUNK = 128
_MIN_SLICE_BYTES = 1 << 18


def match_itemsets(
    baskets: DataFrame, itemsets: DataFrame | SizedDataFrame
) -> DataFrame:
    """Join each basket to the itemsets it contains, returning all columns of both sides except ``items``."""
    basket_schema = baskets.drop("items").schema
    itemset_schema = as_dataframe(itemsets).drop("items").schema

    def match_partition(
        itemset_table: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matcher = _BitmapMatcher(itemset_table["items"].combine_chunks())
        itemset_columns = [
            itemset_table[name].combine_chunks() for name in itemset_schema.names
        ]
        for batch in batches:
            for basket_indices, itemset_indices in matcher.matches(batch["items"]):
                left = [
                    batch[name].take(basket_indices) for name in basket_schema.names
                ]
                right = [column.take(itemset_indices) for column in itemset_columns]
                yield pa.record_batch(
                    left + right, names=basket_schema.names + itemset_schema.names
                )

    return _scan_baskets(
        baskets,
        itemsets,
        match_partition,
        StructType([*basket_schema, *itemset_schema]),
    )


def count_support(
    baskets: DataFrame, itemsets: DataFrame | SizedDataFrame
) -> DataFrame:
    """Return ``items, frequency`` for each itemset contained in at least one basket.

    ``itemsets`` must be distinct. Each basket row represents ``weight`` identical baskets.
    """

    def count_partition(
        itemset_table: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items = itemset_table["items"].combine_chunks()
        matcher = _BitmapMatcher(items)
        totals = np.zeros(len(items), np.int64)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for basket_indices, itemset_indices in matcher.matches(batch["items"]):
                np.add.at(totals, itemset_indices, weights[basket_indices])
        yield pa.record_batch([items, totals], names=["items", "frequency"]).filter(
            totals > 0
        )

    schema = StructType(
        [as_dataframe(itemsets).schema["items"], StructField("frequency", LongType())]
    )
    partial_counts = _scan_baskets(
        baskets.select("items", "weight"), itemsets, count_partition, schema
    )
    return partial_counts.groupBy("items").agg(F.expr("sum(frequency) AS frequency"))


def containment_join(basket_items: DataFrame, set_members: DataFrame) -> DataFrame:
    """Return ``bid, set_id, set_size, basket_size`` for each basket and each itemset it contains.

    ``set_members`` defines the itemsets as ``set_id, item`` rows.
    """
    itemsets, target_items = _snapshot_sets_and_items(set_members)
    flagged = lookup_join(
        drop_null_rows(basket_items).distinct(),
        target_items,
        "item",
        "left",
        skewed_like=basket_items,
    )
    baskets = flagged.groupBy("bid").agg(
        F.expr("int(count(*)) AS basket_size"),
        F.expr("collect_list(if(is_wanted, item, NULL)) AS items"),
    )
    return match_itemsets(baskets, itemsets).select(
        "bid", "set_id", "set_size", "basket_size"
    )


def support_of_sets(
    basket_items: DataFrame, set_members: DataFrame, support: float = 0.05
) -> DataFrame:
    """Return ``set_id, items, frequency, is_frequent`` for every itemset, including those with zero frequency.

    ``set_members`` defines the itemsets as ``set_id, item`` rows.
    """
    itemsets, target_items = _snapshot_sets_and_items(set_members)
    baskets = group_into_baskets(basket_items, target_items).withColumn(
        "weight", F.expr("1L")
    )
    counts = count_support(
        baskets,
        with_size_bound(itemsets.n_bytes, itemsets.df.select("items").distinct()),
    )
    n_baskets = drop_null_rows(basket_items).agg(F.count_distinct("bid")).scalar()
    return (
        lookup_join(
            itemsets.df, with_size_bound(itemsets.n_bytes, counts), "items", "left"
        )
        .selectExpr("set_id", "items", "coalesce(frequency, 0) AS frequency")
        .withColumn("is_frequent", reaches_support("frequency", n_baskets, support))
    )


def _snapshot_sets_and_items(set_members: DataFrame) -> list[Snapshot]:
    members = set_members.select("set_id", "item").dropna()
    itemsets = members.groupBy("set_id").agg(
        F.expr("sort_array(collect_set(item)) AS items")
    )
    return create_snapshots(
        itemsets.withColumn("set_size", F.size("items")),
        members.selectExpr("item", "true AS is_wanted").distinct(),
    )


def _scan_baskets(
    baskets: DataFrame,
    itemsets: DataFrame | SizedDataFrame,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Apply ``func(itemset_table, batches)`` to each basket partition, once per broadcast-sized slice of itemsets."""

    def map_with_broadcast(
        df: DataFrame, itemset_slice: DataFrame
    ) -> tuple[DataFrame, Broadcast]:
        broadcast = df.sparkSession.sparkContext.broadcast(itemset_slice.toArrow())
        return (
            df.mapInArrow(lambda batches: func(broadcast.value, batches), schema),
            broadcast,
        )

    itemsets = itemsets if isinstance(itemsets, SizedDataFrame) else Snapshot(itemsets)
    n_slices = math.ceil(
        itemsets.n_bytes / max(broadcast_bytes(baskets.sparkSession), _MIN_SLICE_BYTES)
    )
    if n_slices <= 1:
        return map_with_broadcast(baskets, itemsets.df)[0]

    snapshot, results = Snapshot(baskets), []
    for slice_id in range(n_slices):
        result, broadcast = map_with_broadcast(
            snapshot.df,
            itemsets.df.where(f"pmod(xxhash64(*), {n_slices}) = {slice_id}"),
        )
        results.append(Snapshot(result).df)
        broadcast.destroy()
    snapshot.discard()
    return union_all(*results)


class _BitmapMatcher:
    """Matches a batch of baskets against all itemsets using a bitmap index from item to baskets."""

    def __init__(self, itemsets: pa.ListArray) -> None:
        encoded = itemsets.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._starts = np.concatenate(
            [[0], itemsets.value_lengths().to_numpy().cumsum()]
        )

    def matches(self, baskets: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of baskets and of the itemsets they contain, one chunk of itemsets at a time."""
        bitmaps, code_to_row = self._bitmaps(baskets)
        for chunk_start in range(0, len(self._starts) - 1, _ITEMSETS_PER_CHUNK):
            offsets = self._starts[chunk_start : chunk_start + _ITEMSETS_PER_CHUNK + 1]
            starts, sizes = offsets[:-1], np.diff(offsets)
            match_bitmaps = bitmaps[code_to_row[self._codes[starts]]]
            for position in range(1, sizes.max()):
                active_indices = np.flatnonzero(sizes > position)
                match_bitmaps[active_indices] &= bitmaps[
                    code_to_row[self._codes[starts[active_indices] + position]]
                ]
            itemset_indices, byte_indices = np.nonzero(match_bitmaps)
            bits = np.flatnonzero(
                np.unpackbits(
                    match_bitmaps[itemset_indices, byte_indices], bitorder="little"
                )
            )
            yield byte_indices[bits >> 3] * 8 + (
                bits & 7
            ), chunk_start + itemset_indices[bits >> 3]

    def _bitmaps(self, baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Build the batch's item bitmaps and a mapping from item code to bitmap row.

        Items absent from the batch map to row 0, which is all zeros.
        """
        codes = pc.index_in(baskets.flatten(), self._vocabulary)
        basket_indices = (
            pc.list_parent_indices(baskets).filter(codes.is_valid()).to_numpy()
        )
        codes = codes.drop_null().to_numpy()
        is_present = np.bincount(codes, minlength=len(self._vocabulary)) > 0
        code_to_row = is_present.cumsum() * is_present
        bitmaps = np.zeros((is_present.sum() + 1, len(baskets) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            bitmaps,
            (code_to_row[codes], basket_indices >> 3),
            (1 << (basket_indices & 7)).astype(np.uint8),
        )
        return bitmaps, code_to_row
