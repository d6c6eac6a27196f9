"""Near-duplicate document detection using MinHash LSH and star-shaped candidate graphs.

1. Documents with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Each bucket's members are compared with a single centre (a star graph), which is linear in bucket size.
3. Members left in different components may still be similar. Those outside their bucket's largest
   component become centres in a second pass, so no edge within a bucket is missed.

All comparisons use full shingle sets and run inside tasks, in tiles of bounded size. Candidate pairs
are never materialised as rows: a tile returns at most one edge per document.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallymill.callbacks.records import read_records, write_batches
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    utf8,
    with_struct_fields,
)
from tallymill.llm.linking import compute_components, merge_labels, with_component
from tallymill.llm.minhash import band_buckets, compute_shingle_sets, compute_signatures
from tallymill.operators.joins import lookup_join
from tallymill.plans.limits import shuffle_partitions, tile_size
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import Snapshot

_SHINGLES_PER_TILE_MEMBER = 256
_SHINGLES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair at exactly 80% similarity is about 1 in 100,000.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_size: int = 5


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row. Ids are integers.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept.

    A null text or one without words has no shingles and no edges. A row with a null id has no edges and a
    null component, and is kept. Rows that share an id are treated as one document with the edges of all
    their texts. Other input columns are ignored.
    """
    texts = docs.select(
        exact_column(doc_id).cast("bigint").alias("doc_id"), utf8(text).alias("text")
    )
    lsh_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    hashed_docs = Snapshot(
        with_struct_fields(
            texts,
            apply_text_kernel(
                partial(_compute_lsh_buckets, similarity), lsh_schema, F.col("text")
            ),
        ).drop("text")
    ).df
    valid_docs = hashed_docs.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = Snapshot(
        valid_docs.groupBy("digest", "n_shingles").agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS copies"),
            F.expr("any_value(buckets) AS buckets"),
        )
    )
    star_edges = _assign_bucket_centres(distinct_sets.df)
    # This is the only join against the full corpus; all comparisons read the much smaller candidate set.
    candidate_ids = star_edges.df.selectExpr(
        "explode(array(centre, doc_id)) AS doc_id"
    ).distinct()
    candidates = Snapshot(lookup_join(texts, candidate_ids, "doc_id", "left_semi"))
    initial_components = compute_components(
        _compare_groups(_build_initial_groups(star_edges.df), candidates.df, similarity)
    )
    remaining_edges = _compare_groups(
        _build_remaining_groups(
            star_edges.df, initial_components, candidates.df, similarity
        ),
        candidates.df,
        similarity,
    )
    representatives = distinct_sets.df.where("copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    exact_duplicate_edges = lookup_join(valid_docs, representatives, "digest").select(
        "doc_id", "original"
    )
    components = compute_components(
        initial_components.df.union(remaining_edges).union(exact_duplicate_edges)
    )
    for snapshot in distinct_sets, star_edges, candidates, initial_components:
        snapshot.discard()
    grouped = with_component(
        hashed_docs.select("doc_id", "n_shingles"), components, "doc_id"
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    groups = group_near_duplicates(docs, similarity, doc_id=doc_id, text=text)
    duplicate_ids = Snapshot(
        groups.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count"),
        n_repeated_ids="count_if(kept)",
    )
    packed_docs = docs.select(
        exact_column(doc_id).cast("bigint").alias("doc_id"),
        F.struct("*").alias("document"),
    )
    flagged_docs = lookup_join(packed_docs, duplicate_ids, "doc_id", "left")
    if not duplicate_ids.metrics["n_repeated_ids"]:
        return flagged_docs.where("kept IS NULL").select("document.*")
    repeated_id_groups = flagged_docs.where("kept OR doc_id IS NULL").groupBy(
        "doc_id", F.col("document")[text]
    )
    deduplicated = repeated_id_groups.agg(
        F.expr("any_value(document) AS document")
    ).select("document.*")
    return (
        flagged_docs.where("kept IS NULL AND doc_id IS NOT NULL")
        .select("document.*")
        .union(deduplicated)
    )


def _assign_bucket_centres(distinct_sets: DataFrame) -> Snapshot:
    """Return ``bucket, centre, doc_id, n_shingles`` for each non-centre member of each bucket.

    The centre is the member with the most LSH collisions across all buckets. It is the most representative
    member and usually the same in all of a cluster's buckets, which keeps the number of distinct edges low.
    """
    bucket_entries = distinct_sets.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles"
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().where("count > 1")
    collision_count_expr = "sum(count - 1) OVER (PARTITION BY doc_id) AS mates"
    members = Snapshot(
        lookup_join(bucket_entries, shared_buckets, "bucket").selectExpr(
            "bucket", "doc_id", "n_shingles", collision_count_expr
        )
    )
    centres = members.df.groupBy("bucket").agg(
        F.expr("min(struct(-mates, doc_id)).doc_id AS centre")
    )
    return members.replaced_by(
        Snapshot(
            lookup_join(members.df, centres, "bucket")
            .where("doc_id != centre")
            .drop("mates")
        )
    )


def _build_initial_groups(star_edges: DataFrame) -> DataFrame:
    """Build one comparison group per centre, containing the centre and its candidates from all buckets."""
    columns = "(group, doc_id, n_shingles, is_centre)"
    endpoints = star_edges.selectExpr(
        f"stack(2, centre, doc_id, n_shingles, false, centre, centre, 0L, true) AS {columns}"
    )
    return endpoints.distinct().withColumn("component_id", F.col("doc_id"))


def _build_remaining_groups(
    star_edges: DataFrame,
    components: SizedDataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build one comparison group per distinct set of non-centre members that share a bucket but not yet a component."""
    members = _find_unresolved_members(
        with_component(star_edges.drop("centre"), components, "doc_id")
    )
    exclusive_counts = _count_exclusive_shingles(
        lookup_join(texts, members.df.select("doc_id").distinct(), "doc_id"), similarity
    )
    # Documents that only share a passage can fill buckets by the million. A shingle exclusive to one document
    # cannot be in any intersection, so an upper bound on similarity prunes them without a comparison.
    pruned_members = (
        lookup_join(members.df, exclusive_counts, "doc_id")
        .selectExpr("*", "n_shingles - n_private AS n_shared")
        .where(
            f"100 * n_shared >= {similarity.min_percent} * (n_private + greatest(n_shared, smallest_set))"
        )
    )
    remaining = members.replaced_by(
        _find_unresolved_members(
            pruned_members.select("bucket", "doc_id", "n_shingles", "component_id")
        )
    )
    is_centre_expr = "component_id != largest_component AS is_centre"
    return remaining.df.selectExpr(
        "group", "doc_id", "n_shingles", is_centre_expr, "component_id"
    ).distinct()


def _find_unresolved_members(members: DataFrame) -> Snapshot:
    """Return the members of buckets that span multiple components. Buckets with identical members share a ``group``."""
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.expr("count(*) AS size"),
        F.expr("min(n_shingles) AS smallest"),
        F.expr("bit_xor(xxhash64(doc_id)) AS ids"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("count(*) AS n_components"),
        F.expr("max_by(component_id, size) AS largest_component"),
        F.expr("min(smallest) AS smallest_set"),
        F.expr("bit_xor(ids) AS group"),
    )
    return Snapshot(
        lookup_join(
            members,
            bucket_stats.where("n_components > 1").drop("n_components"),
            "bucket",
        )
    )


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, n_private``: a lower bound on the shingles in each of its texts that no other input text has."""

    def compute_shingle_lists(batch: list[bytes]) -> list[pa.Array]:
        shingles, offsets = compute_shingle_sets(batch, similarity.shingle_words)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    shingle_sets = with_struct_fields(
        texts,
        apply_text_kernel(
            compute_shingle_lists, "shingles array<bigint>", F.col("text")
        ),
    )
    doc_frequencies = (
        shingle_sets.selectExpr("explode(shingles) AS shingle", "doc_id")
        .groupBy("shingle")
        .agg(F.expr("count(*) AS n_holders"), F.expr("min(doc_id) AS doc_id"))
    )
    exclusive_shingles = doc_frequencies.where("n_holders = 1").selectExpr(
        "doc_id", "1 AS n_private", "0 AS n_texts"
    )
    counts_by_doc = exclusive_shingles.union(
        texts.selectExpr("doc_id", "0", "1")
    ).groupBy("doc_id")
    return counts_by_doc.agg(
        F.expr("if(sum(n_texts) = 1, sum(n_private), 0) AS n_private")
    )


def _compare_groups(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's centres with all of its members and return the edges between components.

    A large group is split into a grid of tiles: each centre is replicated across one row and each member
    across one column.
    """
    spark = groups.sparkSession
    groups_snapshot = Snapshot(groups)
    tile_fraction_expr = (
        f"greatest(n_shingles / {_SHINGLES_PER_TILE_MEMBER}, 2) / {tile_size(spark)}"
    )
    grid_sizes = groups_snapshot.df.groupBy("group").agg(
        F.expr(
            f"ceil(sum(if(is_centre, least({tile_fraction_expr}, 0.5), 0))) AS height"
        ),
        F.expr(f"ceil(sum(least({tile_fraction_expr}, 0.5))) AS width"),
    )
    row_tiles_expr = (
        "if(is_centre, sequence(row * width, row * width + width - 1), array())"
    )
    column_tiles_expr = (
        "sequence(pmod(xxhash64(doc_id), width), height * width - 1, width)"
    )
    tiled_members = (
        lookup_join(groups_snapshot.df, grid_sizes.where("width > 1"), "group", "left")
        .fillna(1, ["height", "width"])
        .selectExpr("*", "pmod(xxhash64(doc_id), height) AS row")
        .selectExpr(
            "*", f"explode(array_union({column_tiles_expr}, {row_tiles_expr})) AS tile"
        )
        .withColumn("is_centre", F.expr("is_centre AND tile div width = row"))
        .drop("height", "width", "row")
    )
    tile_assignments = groups_snapshot.replaced_by(
        Snapshot(tiled_members, n_shingles="coalesce(sum(n_shingles), 0)")
    )
    n_partitions = max(
        shuffle_partitions(spark),
        math.ceil(tile_assignments.metrics["n_shingles"] / _SHINGLES_PER_TASK),
    )
    tiles = (
        lookup_join(texts, tile_assignments, "doc_id")
        .repartition(n_partitions, "group", "tile")
        .sortWithinPartitions("group", "tile")
    )
    tiles = tiles.select("group", "tile", "component_id", "is_centre", "text")
    return tiles.mapInArrow(
        partial(_link_tiles, similarity), "vertex bigint, component bigint"
    )


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: list[bytes]) -> Sequence:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(
        shingles, offsets, similarity.n_bands * similarity.band_size
    )
    digests = [
        xxh3_128_digest(shingles[start:end])
        for start, end in itertools.pairwise(offsets.tolist())
    ]
    return (
        np.diff(offsets),
        digests,
        list(band_buckets(signatures, similarity.band_size)),
    )


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = itertools.groupby(read_records(batches), lambda row: row[:2])
    edges = (
        edge
        for _, rows in tiles
        for edge in _link_tile(similarity, *zip(*{row[2:] for row in rows}))
    )
    return write_batches(
        edges, pa.schema([("vertex", pa.int64()), ("component", pa.int64())])
    )


def _link_tile(
    similarity: SimilarityConfig,
    component_ids: Sequence[int],
    is_centre: Sequence[bool],
    texts: Sequence[bytes],
) -> set[tuple[int, int]]:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    set_sizes = np.diff(offsets)
    labels = np.array(component_ids)
    for centre in np.flatnonzero(is_centre):
        if (labels == labels[centre]).all():
            break
        centre_mask = np.zeros(len(distinct_shingles), np.int32)
        centre_mask[shingle_ids[offsets[centre] : offsets[centre + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            centre_mask.take(shingle_ids), offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        merge_labels(
            labels,
            centre,
            100 * intersection_sizes
            >= similarity.min_percent
            * (set_sizes + set_sizes[centre] - intersection_sizes),
        )
    return {edge for edge in zip(component_ids, labels.tolist()) if edge[0] != edge[1]}
